"""Declared schemas of the four dashboard datasets, the raw report feeds and the chart requests.

A data directory stores each table as ``<name>.parquet``, either a single file or a directory of files.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from touchline.sources.folders import find_paths

# Mean goals scored (s) and conceded (c) by the home team at home (hh) and the away team away (aa).
VENUE_AVERAGE_COLUMNS = ["avg_goal_shh", "avg_goal_chh", "avg_goal_saa", "avg_goal_caa"]

# (home, away) columns for each metric's rolling mean over the team's previous four games.
PREVIOUS_FOUR_COLUMN_PAIRS = {
    "scored": ("hpkgs", "apkgs"),
    "conceded": ("hpkgc", "apkgc"),
    "shots_on_target": ("hpkst", "apkst"),
    "corners": ("hpkc", "apkc"),
}
PREVIOUS_FOUR_COLUMNS = [
    column for pair in PREVIOUS_FOUR_COLUMN_PAIRS.values() for column in pair
]

# Attack and defence strength of the home (ht) and away (at) team, relative to the league.
STRENGTH_COLUMNS = [
    "ht_att_strength",
    "ht_def_strength",
    "at_att_strength",
    "at_def_strength",
]

# Forecast percentages; "win" is a home win and "loose" an away win.
FORECAST_MARKETS = ["win", "loose", "draw", "both_score", "over_2_5", "over_3_5"]

# One row per team and played game. res is 3, 1 or 0; gs and gc are the game's goals scored and
# conceded, st and c its shots on target and corners; pts, gscum, gccum and gd are running totals.
# Rows with the same league, season, team and match_day are duplicates.
TEAM_GAMES_SCHEMA = StructType(
    [
        *[StructField(name, StringType()) for name in ("league", "season", "team")],
        *[StructField(name, LongType()) for name in ("game_number", "match_day")],
        *[StructField(name, IntegerType()) for name in ("res", "gs", "gc")],
        *[StructField(name, LongType()) for name in ("pts", "gscum", "gccum", "gd")],
        StructField("form", DoubleType()),
        *[StructField(name, IntegerType()) for name in ("st", "c")],
    ]
)

# One row per played game; fthg and ftag are the full-time goals. Rows with the same game_id are duplicates.
GAME_STATISTICS_SCHEMA = StructType(
    [
        StructField("game_id", LongType()),
        *[StructField(name, StringType()) for name in ("league", "season")],
        StructField("game_number", LongType()),
        StructField("game_date", DateType()),
        *[StructField(name, StringType()) for name in ("home_team", "away_team")],
        *[StructField(name, IntegerType()) for name in ("fthg", "ftag")],
        *[
            StructField(name, DoubleType())
            for name in VENUE_AVERAGE_COLUMNS + PREVIOUS_FOUR_COLUMNS
        ],
    ]
)

# One row per scheduled game. Rows with the same game_id are duplicates.
FIXTURES_SCHEMA = StructType(
    [
        StructField("game_id", LongType()),
        *[StructField(name, StringType()) for name in ("league", "season")],
        StructField("game_date", DateType()),
        *[StructField(name, StringType()) for name in ("home_team", "away_team")],
        StructField("played", BooleanType()),
    ]
)

# Forecasts for unplayed pairings. If a pairing has multiple rows, the first takes precedence.
PROBABILITIES_SCHEMA = StructType(
    [
        StructField("forecast_id", LongType()),
        *[
            StructField(name, StringType())
            for name in ("league", "home_team", "away_team")
        ],
        *[
            StructField(name, DoubleType())
            for name in STRENGTH_COLUMNS + FORECAST_MARKETS
        ],
    ]
)

# The raw match_reports and result_updates feeds. For each game, the highest report_id takes precedence.
# hst, ast, hc and ac are home and away shots on target and corners, -1 when unknown.
REPORTS_SCHEMA = StructType(
    [
        *[StructField(name, LongType()) for name in ("report_id", "game_id")],
        StructField("reported_at", TimestampNTZType()),
        *[StructField(name, StringType()) for name in ("league", "season")],
        StructField("game_date", DateType()),
        *[StructField(name, StringType()) for name in ("home_team", "away_team")],
        StructField("played", BooleanType()),
        *[
            StructField(name, IntegerType())
            for name in ("fthg", "ftag", "hst", "ast", "hc", "ac")
        ],
        StructField("note", StringType()),
    ]
)

# User selections from the dashboard's filters.
CHART_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        *[
            StructField(name, StringType())
            for name in ("league", "season_label", "stat")
        ],
        StructField("teams", ArrayType(StringType())),
    ]
)

DATASET_SCHEMAS = {
    "team_games": TEAM_GAMES_SCHEMA,
    "game_statistics": GAME_STATISTICS_SCHEMA,
    "fixtures": FIXTURES_SCHEMA,
    "poisson_probabilities": PROBABILITIES_SCHEMA,
}

# The venue averages from game_statistics, with one row per game and team. venue is "home" or "away".
GAME_SIDES_SCHEMA = StructType(
    [
        *[
            StructField(name, StringType())
            for name in ("league", "season", "team", "venue")
        ],
        *[StructField(name, LongType()) for name in ("game_number", "game_id")],
        *[StructField(name, DoubleType()) for name in VENUE_AVERAGE_COLUMNS],
    ]
)

TABLE_SCHEMAS = DATASET_SCHEMAS | {
    "game_sides": GAME_SIDES_SCHEMA,
    "match_reports": REPORTS_SCHEMA,
    "result_updates": REPORTS_SCHEMA,
    "chart_requests": CHART_REQUESTS_SCHEMA,
}


class DatasetError(ValueError):
    """Raised when a table is missing, unreadable or does not match its schema. The message names the table."""


def validate_tables(
    spark: SparkSession, data_dir: str, schemas: dict[str, StructType]
) -> None:
    """Raise ``DatasetError`` unless every table in ``schemas`` exists with the expected columns and types.

    Reading with an explicit schema silently fills missing columns with nulls, so jobs
    validate their inputs before writing. Extra columns are allowed.
    """
    for name, expected_schema in schemas.items():
        try:
            actual_types = dict(spark.read.parquet(f"{data_dir}/{name}.parquet").dtypes)
        except AnalysisException as error:
            raise DatasetError(f"{name}: no Parquet data in {data_dir}") from error
        if actual_types.get("season") != "string" and find_paths(
            spark, f"{data_dir}/{name}.parquet/season=*"
        ):
            # Spark infers a numeric type for the partition column; the declared schema reads it as a string.
            actual_types["season"] = "string"
        validate_columns(name, actual_types, expected_schema)


def validate_columns(
    name: str, actual_types: dict[str, str], expected_schema: StructType
) -> None:
    """Raise ``DatasetError`` if an expected column is missing from ``actual_types`` or has a different type."""
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise DatasetError(f"{name}: {'; '.join(mismatches)}")
