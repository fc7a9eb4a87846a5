import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.messy import generate_messy_tables
from tests.support import collect_shuffle_row_counts, write_tables
from touchline.functions.skew import LAZY_RANKS_CONF_KEY
from touchline.sources.folders import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        # The tests run thousands of tiny queries, so codegen and plan descriptions dominate the runtime.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone far from UTC to expose accidental date-to-timestamp conversions.
        .config("spark.sql.session.timeZone", "Pacific/Apia")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def spread_out(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def shuffled_rows(spark, monkeypatch, spread_out):
    """Return a list that records the row count of every shuffle upstream of a checkpoint or Parquet write."""
    dataframe_class = type(spark.range(0))
    row_counts = []
    original_checkpoint = dataframe_class.checkpoint
    original_write = DataFrameWriter.parquet

    def count_and_checkpoint(df):
        row_counts.extend(collect_shuffle_row_counts(df.select("*")))
        return original_checkpoint(df)

    def count_and_write(writer, *args, **kwargs):
        row_counts.extend(collect_shuffle_row_counts(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(dataframe_class, "checkpoint", count_and_checkpoint)
    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return row_counts


@pytest.fixture
def lazy_ranks(spark):
    """Rank without checkpoints so the query plan keeps its full lineage back to the scans."""
    with session_settings(spark, {LAZY_RANKS_CONF_KEY: "true"}):
        yield


@pytest.fixture(params=["false", "true"], ids=["stored", "lazy"])
def either_ranks(spark, request):
    with session_settings(spark, {LAZY_RANKS_CONF_KEY: request.param}):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )
