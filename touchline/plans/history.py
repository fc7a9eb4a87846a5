"""Slowly changing dimension (SCD Type 2) history of game reports, for point-in-time queries.

Each game has one row per *version*: a run of consecutive reports, ordered by ``report_id``, with
identical state. The row also lists those reports, so a late-arriving report can be inserted in order
even if it splits a version. Each batch writes the full history of only the games with new reports
to a new version directory, and readers take each game from the latest directory that contains it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.skew import materialise_distinct_keys
from touchline.plans.publish import FEEDS
from touchline.plans.updates import read_updated
from touchline.sources.folders import (
    get_current_version_path,
    get_next_version_path,
    new_scratch_path,
)
from touchline.sources.tables import Source, read_table

GAME_KEY = ["feed", "game_id"]

# The reported game state; a change in any of these columns starts a new version.
STATE_COLUMNS = [
    "league",
    "season",
    "game_date",
    "home_team",
    "away_team",
    "played",
    "fthg",
    "ftag",
]


def report_history(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge both raw feeds into the history in ``output_dir`` and return the stored history."""
    output_dir = output_dir or new_scratch_path(spark, "report_history")
    for feed in FEEDS:
        append_reports(
            read_table(spark, data, feed).withColumn("feed", F.lit(feed)), output_dir
        )
    return read_history(spark, output_dir)


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """Read all versions of every game, with their validity intervals and change types."""
    return read_updated(spark, history_dir, GAME_KEY).drop("report_times")


def games_as_of(spark: SparkSession, history_dir: str, moment: str) -> DataFrame:
    """Return each reported game's state per feed as of a UTC timestamp, such as "2024-01-16 12:00:00"."""
    moment = F.lit(moment).cast("timestamp_ntz")
    not_expired = F.col("valid_to").isNull() | (moment < F.col("valid_to"))
    return read_history(spark, history_dir).filter(
        (F.col("valid_from") <= moment) & not_expired
    )


def append_reports(reports: DataFrame, history_dir: str) -> None:
    """Merge a batch of reports, each tagged with its ``feed``. Reports already stored are ignored.

    A version's ``valid_from`` is the running maximum of ``reported_at`` at its first report, so
    validity intervals stay monotonic even if timestamps are out of order.
    """
    report_cols = [*GAME_KEY, "report_id", "reported_at", *STATE_COLUMNS]
    reports = reports.select(*report_cols, F.lit(True).alias("is_new"))
    if get_current_version_path(reports.sparkSession, history_dir):
        history = read_updated(
            reports.sparkSession,
            history_dir,
            GAME_KEY,
            only=materialise_distinct_keys(reports, GAME_KEY),
        )
        existing = history.select(
            *GAME_KEY,
            F.inline("report_times"),
            *STATE_COLUMNS,
            F.lit(False).alias("is_new")
        )
        reports = reports.unionByName(existing)

    game_window = Window.partitionBy(*GAME_KEY)
    report_window = game_window.orderBy("report_id")
    version_window = game_window.orderBy("version")
    is_played = F.col("played")
    was_played = F.lag("played").over(version_window)
    change_kind = (
        F.when(F.col("version") == 1, "first")
        .when(is_played & ~was_played, "result")
        .when(~is_played & was_played, "annulled")
        .when(is_played, "corrected")
        .otherwise("replanned")
    )
    versions = (
        reports.groupBy(*report_cols)
        .agg(F.every("is_new").alias("is_new"))
        .withColumn("has_news", F.bool_or("is_new").over(game_window))
        .withColumn(
            "opens",
            ~F.lag(F.struct(*STATE_COLUMNS))
            .over(report_window)
            .eqNullSafe(F.struct(*STATE_COLUMNS)),
        )
        .filter(F.col("has_news"))
        .withColumns(
            {
                "version": F.count_if("opens").over(report_window),
                "latest": F.max("reported_at").over(report_window),
            }
        )
        .groupBy(*GAME_KEY, "version", *STATE_COLUMNS)
        .agg(
            F.min("report_id").alias("report_id"),
            F.count("*").alias("reports"),
            F.min("latest").alias("valid_from"),
            F.collect_list(F.struct("report_id", "reported_at")).alias("report_times"),
        )
        .withColumns(
            {
                "valid_to": F.lead("valid_from").over(version_window),
                "change_kind": change_kind,
            }
        )
    )
    columns = [
        *GAME_KEY,
        "version",
        "report_id",
        *STATE_COLUMNS,
        "reports",
        "valid_from",
        "valid_to",
        "change_kind",
    ]
    versions.select(*columns, "report_times").write.parquet(
        get_next_version_path(reports.sparkSession, history_dir)
    )
