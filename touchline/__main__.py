"""Run a job from the command line: ``python -m touchline standings --data DIR --save-to DIR``.

Job parameters are exposed as command-line options. The result is written to ``--save-to`` as Parquet.
If that option is omitted, the first rows are printed instead.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import (
    betting,
    fixtures,
    forecasts,
    leagues,
    models,
    neighbours,
    quality,
    ratings,
    standings,
    teams,
)
from touchline.plans import dashboard, history, publish, repair, updates
from touchline.sources import catalog, store
from touchline.streaming import live

ANALYSIS_MODULES = [
    leagues,
    standings,
    teams,
    fixtures,
    betting,
    forecasts,
    ratings,
    models,
    neighbours,
    quality,
]
MAINTENANCE_MODULES = [
    store,
    catalog,
    publish,
    updates,
    history,
    repair,
    dashboard,
    live,
]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each function that takes a SparkSession and returns a DataFrame."""
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for module in ANALYSIS_MODULES + MAINTENANCE_MODULES:
        for name, job in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(job)
            is_job = (
                "spark" in signature.parameters
                and signature.return_annotation is DataFrame
            )
            if not is_job or job.__module__ != module.__name__:
                continue

            subparser = subparsers.add_parser(
                name, help=job.__doc__.splitlines()[0], description=job.__doc__
            )
            subparser.set_defaults(job=job)
            for parameter in list(signature.parameters.values())[1:]:
                flag = f"--{parameter.name.replace('_', '-')}"
                default = parameter.default
                if parameter.name == "data":
                    subparser.add_argument(
                        "--data",
                        "--data-dir",
                        required=True,
                        help="a folder, or catalog:DATABASE",
                    )
                elif default is inspect.Parameter.empty or default is None:
                    subparser.add_argument(flag, required=default is not None)
                elif default is False:
                    subparser.add_argument(flag, action="store_true")
                elif isinstance(default, tuple):
                    subparser.add_argument(
                        flag,
                        nargs="+",
                        type=type(default[0]),
                        default=default,
                        help="%(default)s",
                    )
                else:
                    subparser.add_argument(
                        flag, type=type(default), default=default, help="(%(default)s)"
                    )
            subparser.add_argument("--save-to", help="a new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)

    spark = (
        SparkSession.builder.appName(f"touchline {job.__name__}")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .getOrCreate()
    )
    result = job(spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()


if __name__ == "__main__":
    main()
