"""Resolve a job's input tables from its ``data`` argument, which can be:

- a data directory that stores each table as ``<name>.parquet``, unpartitioned or partitioned by ``season``;
- ``"catalog:<database>"``, for catalog tables or views, such as those created by ``save_to_catalog``;
  ``"catalog:"`` alone refers to temporary views or the current database;
- a mapping from table names to DataFrames, or the result of ``load_datasets``;
- a ``FilteredSource``, which filters any of these by league or season.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.football import explode_team_sides
from touchline.sources.schemas import (
    TABLE_SCHEMAS,
    DatasetError,
    validate_columns,
    validate_tables,
)

CATALOG_PREFIX = "catalog:"


@dataclass
class LoadedDataset:
    """A dataset's rows, errors for skipped files, declared columns missing from every file, and manifest."""

    rows: DataFrame
    skipped_files: dict[str, str]
    absent_columns: list[str]
    manifest: DataFrame


@dataclass(frozen=True)
class FilteredSource:
    """A source filtered by league, by season (such as "2023/2024"), or both.

    Filters are pushed down to the scans. Tables without a season column are filtered by league only.
    """

    data: "Source"
    league: str | None = None
    season_label: str | None = None


Source = str | Mapping[str, DataFrame | LoadedDataset] | FilteredSource


def read_table(spark: SparkSession, data: Source, name: str) -> DataFrame:
    """Lazily read a table listed in ``TABLE_SCHEMAS``, selecting only its declared columns.

    ``game_sides`` is derived from ``game_statistics`` unless the catalog or mapping already provides it.
    """
    schema = TABLE_SCHEMAS[name]
    if isinstance(data, FilteredSource):
        df = read_table(spark, data.data, name)
        if data.league is not None:
            df = df.filter(F.col("league") == data.league)
        if data.season_label is not None and "season" in schema.names:
            df = df.filter(F.col("season") == data.season_label.split("/")[-1])
        return df

    if _is_folder(data) and name != "game_sides":
        df = spark.read.schema(schema).parquet(f"{data}/{name}.parquet")
        # Spark puts partition columns last and reads empty partition values as null.
        return (
            df
            if df.columns == schema.names
            else df.fillna("", ["season"]).select(*schema.names)
        )

    df = _find_table(spark, data, name)
    if df is None and name == "game_sides":
        df = explode_team_sides(read_table(spark, data, "game_statistics"))
    if df is None:
        raise DatasetError(
            f"{name}: no such table in {data if isinstance(data, str) else sorted(data)}"
        )
    validate_columns(name, dict(df.dtypes), schema)
    return df.select(*schema.names)


def validate_source(spark: SparkSession, data: Source, table_names: list[str]) -> None:
    """Raise ``DatasetError`` unless each named table exists with its declared columns. Call before writing output."""
    if isinstance(data, FilteredSource):
        validate_source(spark, data.data, table_names)
    elif _is_folder(data):
        validate_tables(
            spark, data, {name: TABLE_SCHEMAS[name] for name in table_names}
        )
    else:
        for name in table_names:
            read_table(spark, data, name)


def _is_folder(data: Source) -> bool:
    return not isinstance(data, Mapping) and not str(data).startswith(CATALOG_PREFIX)


def _find_table(spark: SparkSession, data: Source, name: str) -> DataFrame | None:
    """Look up a table in a mapping or catalog, returning None if it is not found."""
    if isinstance(data, Mapping):
        table = data.get(name)
        return table.rows if isinstance(table, LoadedDataset) else table
    if _is_folder(data):
        return None
    table_name = f"{data.removeprefix(CATALOG_PREFIX)}.{name}".lstrip(".")
    return spark.table(table_name) if spark.catalog.tableExists(table_name) else None
