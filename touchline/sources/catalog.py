"""Save the datasets as catalog tables, with a layout optimised for dashboard queries.

Tables are partitioned by season, so single-season queries benefit from partition pruning, and the
catalog preserves the season column's string type. The two tables with one row per team and game are
also bucketed by league and team. Each team's season is then stored in one file and can be aggregated
without a shuffle, while a large league is still distributed across all buckets.
"""

import math
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.folders import (
    mark_complete,
    get_next_version_path,
    new_scratch_path,
    map_concurrently,
)
from touchline.sources.schemas import DATASET_SCHEMAS, TABLE_SCHEMAS
from touchline.sources.tables import Source, validate_source, read_table

# Maps each bucketed table to the column that sorts a team's rows.
BUCKETED_TABLE_SORT_COLUMNS = {"team_games": "match_day", "game_sides": "game_number"}
BUCKET_KEY = ["league", "team"]
ROWS_PER_BUCKET = 20_000_000


def save_to_catalog(
    spark: SparkSession,
    data: Source,
    database: str = "touchline",
    output_dir: str | None = None,
) -> DataFrame:
    """Save the four datasets and ``game_sides`` to a database that any job can read as ``catalog:<database>``.

    Rows are written unchanged, including duplicates, so jobs return the same results as on ``data``.
    Each run writes a new release in ``output_dir`` as new external tables. Readers query views named
    after the datasets, which are repointed to the new tables once all writes have completed.

    Returns row and league counts per table and season, read back from the new tables.
    """
    validate_source(spark, data, list(DATASET_SCHEMAS))
    output_dir = output_dir or new_scratch_path(spark, "save_to_catalog")
    release_path = get_next_version_path(spark, output_dir)
    run_id = uuid.uuid4().hex[:12]
    n_rows = read_table(spark, data, "team_games").count()
    n_buckets = max(
        math.ceil(n_rows / ROWS_PER_BUCKET), spark.sparkContext.defaultParallelism
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{folder}}",
        folder=output_dir,
    )

    def save_table(name: str) -> str:
        """Write one table and return the view query that exposes it with its declared schema."""
        df = read_table(spark, data, name)
        table_name = f"{database}.{name}_{run_id}"
        partition_columns = [column for column in df.columns if column == "season"]
        if name in BUCKETED_TABLE_SORT_COLUMNS:
            # Repartitioning and bucketing use the same hash, so each task writes one file per season.
            writer = df.repartition(n_buckets, *BUCKET_KEY).write.bucketBy(
                n_buckets, *BUCKET_KEY
            )
            writer = writer.sortBy(*BUCKET_KEY, BUCKETED_TABLE_SORT_COLUMNS[name])
        else:
            writer = (
                df.hint("rebalance", *partition_columns)
                .sortWithinPartitions(*partition_columns, "league")
                .write
            )
        writer.saveAsTable(
            table_name,
            "parquet",
            partitionBy=partition_columns or None,
            path=f"{release_path}/{name}.parquet",
        )
        select_exprs = [
            "coalesce(season, '') AS season" if column == "season" else column
            for column in TABLE_SCHEMAS[name].names
        ]
        return f"SELECT {', '.join(select_exprs)} FROM {table_name}"

    dataset_names = [*DATASET_SCHEMAS, "game_sides"]
    view_queries = dict(
        zip(dataset_names, map_concurrently(spark, save_table, dataset_names))
    )
    mark_complete(spark, release_path)
    table_dfs = []
    for name, query in view_queries.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
        season = (
            F.col("season")
            if "season" in TABLE_SCHEMAS[name].names
            else F.lit(None).cast("string")
        )
        table_dfs.append(
            spark.sql(query).select(
                F.lit(name).alias("table_name"), season.alias("season"), "league"
            )
        )
    return (
        reduce(DataFrame.union, table_dfs)
        .groupBy("table_name", "season")
        .agg(
            F.count("*").alias("row_count"), F.count_distinct("league").alias("leagues")
        )
    )
