"""Repair the published datasets: standardise team names and backfill missing match days and totals.

Each job writes a new release in ``output_dir`` (see ``touchline.sources.folders``), so its input
and earlier releases stay readable. Jobs are idempotent: rerunning one on its output changes nothing.
"""

import logging
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.copies import distinct_in_order, merge_hot_copies
from touchline.functions.football import (
    LEAGUE_SEASON_KEY,
    TEAM_SEASON_KEY,
    has_result,
    points_for,
    explode_team_sides,
)
from touchline.sources.folders import (
    ensure_checkpoint_dir,
    mark_complete,
    get_next_version_path,
    new_scratch_path,
)
from touchline.sources.schemas import DATASET_SCHEMAS, TEAM_GAMES_SCHEMA
from touchline.sources.tables import Source, validate_source, read_table

logger = logging.getLogger(__name__)

TEAM_COLUMNS = ["team", "home_team", "away_team"]

# Maps each running total to the per-game column it sums.
CUMULATIVE_COLUMN_SOURCES = {"pts": "res", "gscum": "gs", "gccum": "gc"}


def merge_team_name_variants(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the four datasets using the canonical spelling of each team name within its league.

    Names are variants if they differ only in case, Unicode composition, or leading, trailing or
    repeated spaces. The canonical spelling is the most frequent across all four datasets, with ties
    broken by code point. Other columns are unchanged and no rows are dropped.

    Returns each team's ``mentions`` per dataset, read back from the release, along with how many
    were ``renamed`` and the number of original ``spellings``.
    """
    validate_source(spark, data, list(DATASET_SCHEMAS))
    ensure_checkpoint_dir(spark)
    release_path = get_next_version_path(
        spark, output_dir or new_scratch_path(spark, "merge_team_name_variants")
    )

    @F.pandas_udf("string")
    def normalise_names(names: pd.Series) -> pd.Series:
        nfc_names = names.map(lambda name: unicodedata.normalize("NFC", name))
        return nfc_names.str.lower().str.strip(" ").str.replace(" +", " ", regex=True)

    def count_mentions(source: Source) -> DataFrame:
        mention_dfs = [
            read_table(spark, source, name)
            .withColumn(
                "team",
                F.explode(
                    F.array(
                        *[column for column in TEAM_COLUMNS if column in schema.names]
                    )
                ),
            )
            .select(F.lit(name).alias("dataset"), "league", "team")
            for name, schema in DATASET_SCHEMAS.items()
        ]
        return (
            reduce(DataFrame.union, mention_dfs)
            .groupBy("dataset", "league", "team")
            .agg(F.count("*").alias("mentions"))
        )

    input_mentions = count_mentions(data).checkpoint()
    frequency_window = Window.partitionBy("league", "folded").orderBy(
        F.desc("mentions"), "team"
    )
    name_mapping = (
        input_mentions.groupBy("league", "team")
        .agg(F.sum("mentions").alias("mentions"))
        .withColumn("folded", normalise_names("team"))
        .select("league", "team", F.first("team").over(frequency_window).alias("usual"))
        .where(F.col("team") != F.col("usual"))
        .checkpoint()
    )

    for name, schema in DATASET_SCHEMAS.items():
        df = read_table(spark, data, name)
        for column in TEAM_COLUMNS:
            if column in schema.names:
                df = df.join(
                    name_mapping.withColumnRenamed("team", column),
                    ["league", column],
                    "left",
                )
                df = df.withColumn(column, F.coalesce("usual", column)).select(
                    *schema.names
                )
        df.write.parquet(f"{release_path}/{name}.parquet")
    mark_complete(spark, release_path)

    rename_counts = (
        input_mentions.join(name_mapping, ["league", "team"], "left")
        .groupBy("dataset", "league", F.coalesce("usual", "team").alias("team"))
        .agg(
            F.sum(F.nvl2("usual", "mentions", F.lit(0))).alias("renamed"),
            F.count("*").alias("spellings"),
        )
    )
    return count_mentions(release_path).join(
        rename_counts, ["dataset", "league", "team"]
    )


def repair_team_games(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing match days in team_games from game_statistics, and fill null running totals.

    A gap is filled only if the number of the team's results between the neighbouring rows' game
    numbers equals the number of missing match days. A null total is then set to the previous match
    day's total plus the current game's value, if both are known. Existing values are never
    overwritten, and duplicate rows are removed.

    The release contains the repaired ``team_games`` and the ``unfilled_gaps``. Returns all rows, read
    back from the release; the ``repair`` column marks each as "restored", "filled" or "kept".
    """
    team_games = read_table(spark, data, "team_games")
    games = read_table(spark, data, "game_statistics")
    ensure_checkpoint_dir(spark)
    release_path = get_next_version_path(
        spark, output_dir or new_scratch_path(spark, "repair_team_games")
    )

    # Duplicates don't create gaps, so full deduplication is deferred until rows are partitioned by team.
    team_games = merge_hot_copies(team_games, [*TEAM_SEASON_KEY, "match_day"])
    match_day = F.col("match_day")
    game_number = F.col("game_number")
    team_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy(match_day)
    gaps = (
        team_games.withColumn(
            "first_missing", F.lag(match_day, default=0).over(team_window) + 1
        )
        .withColumn("number_before", F.lag(game_number).over(team_window))
        .withColumns({"last_missing": match_day - 1, "number_after": game_number})
        .select(
            *TEAM_SEASON_KEY,
            "first_missing",
            "last_missing",
            "number_before",
            "number_after",
        )
        .where(F.col("first_missing") <= F.col("last_missing"))
    )
    results = games.where(has_result()).select(
        "game_id",
        *LEAGUE_SEASON_KEY,
        "game_number",
        "home_team",
        "away_team",
        "fthg",
        "ftag",
    )
    is_in_gap = F.coalesce(game_number > F.col("number_before"), F.lit(True)) & (
        game_number < F.col("number_after")
    )
    points = points_for(F.col("gs"), F.col("gc")).alias("res")
    # Include opponent and venue so the struct fully describes the game and collect_set drops only true duplicates.
    candidate = F.struct(
        game_number, "game_id", points, "gs", "gc", "opponent", "at_home"
    )
    sides = (
        explode_team_sides(merge_hot_copies(results, ["game_id"]))
        .withColumnsRenamed({"scored": "gs", "conceded": "gc"})
        .withColumn("at_home", F.col("venue") == "home")
    )
    gaps = (
        gaps.join(sides, TEAM_SEASON_KEY, "left")
        .groupBy(*TEAM_SEASON_KEY, "first_missing", "last_missing")
        .agg(
            F.sort_array(F.collect_set(F.when(is_in_gap, candidate))).alias(
                "candidates"
            )
        )
        .checkpoint()
    )
    is_fillable = (
        F.size("candidates") == F.col("last_missing") - F.col("first_missing") + 1
    )
    restored_games = (
        gaps.where(is_fillable)
        .select(
            *TEAM_SEASON_KEY,
            "first_missing",
            F.posexplode("candidates").alias("index", "game"),
        )
        .select(
            *TEAM_SEASON_KEY,
            (F.col("first_missing") + F.col("index")).alias("match_day"),
            "game.*",
        )
        .drop("opponent", "at_home")
    )

    totals = F.struct(*CUMULATIVE_COLUMN_SOURCES, "gd")
    df = team_games.unionByName(restored_games, allowMissingColumns=True)
    dedup_window = team_window.orderBy(
        match_day, *df.drop(*TEAM_SEASON_KEY, "match_day").columns
    )
    df = distinct_in_order(df, dedup_window).withColumns(
        {
            "stored_totals": totals,
            "follows": F.lag(match_day).over(team_window).eqNullSafe(match_day - 1),
        }
    )
    # Gaps and islands: each row whose total doesn't depend on the previous row starts a run and resets the sum.
    # Assign all run IDs first, while the rows are still sorted by match day.
    for total_column in CUMULATIVE_COLUMN_SOURCES:
        is_run_start = (
            F.col(total_column).isNotNull() | ~F.col("follows") | (match_day == 1)
        )
        df = df.withColumn(
            f"{total_column}_run", F.count_if(is_run_start).over(team_window)
        )
    for total_column, source_column in CUMULATIVE_COLUMN_SOURCES.items():
        run_window = Window.partitionBy(
            *TEAM_SEASON_KEY, f"{total_column}_run"
        ).orderBy(match_day)
        term = F.coalesce(
            total_column,
            F.when(F.col("follows") | (match_day == 1), F.col(source_column)),
        )
        df = df.withColumn(
            total_column,
            F.when(
                F.every(term.isNotNull()).over(run_window), F.sum(term).over(run_window)
            ),
        )
    repair_status = (
        F.when(F.col("game_id").isNotNull(), "restored")
        .when(totals != F.col("stored_totals"), "filled")
        .otherwise("kept")
    )
    df = df.withColumn("gd", F.coalesce("gd", F.col("gscum") - F.col("gccum")))
    df.select(*TEAM_GAMES_SCHEMA.names, repair_status.alias("repair")).write.parquet(
        f"{release_path}/team_games.parquet"
    )

    unfilled_gaps = gaps.where(~is_fillable).withColumn(
        "candidates", F.size("candidates")
    )
    unfilled_gaps.write.parquet(f"{release_path}/unfilled_gaps.parquet")
    logger.info(
        "%d gaps could not be filled; see %s/unfilled_gaps.parquet",
        unfilled_gaps.count(),
        release_path,
    )
    mark_complete(spark, release_path)
    return spark.read.parquet(f"{release_path}/team_games.parquet").select(
        *TEAM_SEASON_KEY,
        "match_day",
        "game_number",
        *CUMULATIVE_COLUMN_SOURCES.values(),
        *CUMULATIVE_COLUMN_SOURCES,
        "gd",
        "repair",
    )
