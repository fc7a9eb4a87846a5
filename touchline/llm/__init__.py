"""Jobs that prepare text for training language models. Nothing else in Touchline depends on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
