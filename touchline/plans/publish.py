"""Build the four dashboard datasets from raw match reports.

A feed can contain multiple reports per game: announcements, results, corrections, annulments and
duplicates. Only the latest report is used (see ``standing_reports``). Each ``build_*`` job returns
one dataset; ``publish_datasets`` writes all four as a release.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.football import (
    CURRENT_SEASON,
    LEAGUE_SEASON_KEY,
    PAIRING_KEY,
    RECENT_GAMES,
    TEAM_SEASON_KEY,
    report_verdict,
    standing_reports,
    explode_team_sides,
)
from touchline.functions.poisson import with_market_chances
from touchline.functions.skew import with_reusable_shuffle, number_rows, salted_join
from touchline.operators.ratings import STARTING_FORM, replay_form
from touchline.sources.folders import (
    checkpoint_and_clean_shuffle,
    mark_complete,
    get_next_version_path,
    new_scratch_path,
    session_settings,
)
from touchline.sources.schemas import (
    DATASET_SCHEMAS,
    FIXTURES_SCHEMA,
    FORECAST_MARKETS,
    GAME_STATISTICS_SCHEMA,
    PREVIOUS_FOUR_COLUMN_PAIRS,
    PROBABILITIES_SCHEMA,
    REPORTS_SCHEMA,
    STRENGTH_COLUMNS,
    TEAM_GAMES_SCHEMA,
)
from touchline.sources.tables import Source, validate_source, read_table

FEEDS = ["match_reports", "result_updates"]
GAME_COLUMNS = [
    "game_id",
    "league",
    "season",
    "game_date",
    "home_team",
    "away_team",
    "fthg",
    "ftag",
]
SHOT_AND_CORNER_COLUMNS = ["hst", "ast", "hc", "ac"]

# Maps each per-side running average to its (home, away) columns in game_statistics.
SIDE_AVERAGE_COLUMNS = {
    "venue_scored": ("avg_goal_shh", "avg_goal_saa"),
    "venue_conceded": ("avg_goal_chh", "avg_goal_caa"),
    **{
        f"recent_{metric}": columns
        for metric, columns in PREVIOUS_FOUR_COLUMN_PAIRS.items()
    },
}

# Avoid reshuffling data that is already partitioned by a subset of the join keys.
PARTIAL_KEY_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def validate_reports(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate the reports in both raw feeds and quarantine the invalid ones.

    Each distinct report is written with all its columns and its verdict to one of three partitions
    in a new version of ``output_dir``: ``destination=clean`` for accepted and open reports,
    ``destination=quarantine`` for invalid ones, and ``destination=superseded`` for those replaced
    by a later report. Returns the verdicts, read back from the output.
    """
    validate_source(spark, data, FEEDS)
    version_path = get_next_version_path(
        spark, output_dir or new_scratch_path(spark, "validate_reports")
    )

    validated_feeds = []
    for feed in FEEDS:
        reports = read_table(spark, data, feed)
        verdicts = standing_reports(
            reports.select("report_id", "played", *GAME_COLUMNS)
        )
        validated_feeds.append(
            reports.groupBy(F.lit(feed).alias("feed"), *REPORTS_SCHEMA.names)
            .agg(F.count("*").alias("copies"))
            .join(verdicts.select("report_id", "verdict"), "report_id", "left")
            .fillna("superseded", ["verdict"])
        )

    verdict = F.col("verdict")
    destination = (
        F.when(verdict.isin("accepted", "open"), "clean")
        .when(verdict == "superseded", "superseded")
        .otherwise("quarantine")
    )
    validated_reports = (
        validated_feeds[0]
        .unionByName(validated_feeds[1])
        .withColumn("bad_counts", F.least(*SHOT_AND_CORNER_COLUMNS, F.lit(0)) < 0)
        .withColumn("destination", destination)
    )
    validated_reports.write.partitionBy("destination").parquet(version_path)

    written_reports = spark.read.schema(validated_reports.schema).parquet(version_path)
    return written_reports.select(
        "feed", "report_id", "game_id", "copies", "verdict", "bad_counts"
    )


def build_fixtures(spark: SparkSession, data: Source) -> DataFrame:
    """Build the schedule: every reported game with the date and played flag from its latest report."""
    reports = read_table(spark, data, "match_reports")
    return standing_reports(
        reports.select("report_id", "played", *GAME_COLUMNS)
    ).select(*FIXTURES_SCHEMA.names)


def build_team_games(spark: SparkSession, data: Source) -> DataFrame:
    """Build the per-team dataset: two rows per accepted game, with match days and running totals."""
    reports = read_table(spark, data, "match_reports")

    games = standing_reports(reports.drop("reported_at", "note")).filter(
        F.col("verdict") == "accepted"
    )
    games = games.select(*GAME_COLUMNS, *SHOT_AND_CORNER_COLUMNS)
    return to_team_game_rows(
        number_rows(games, LEAGUE_SEASON_KEY, ["game_date", "game_id"], "game_number")
    )


def to_team_game_rows(games: DataFrame) -> DataFrame:
    """Explode numbered games into per-team rows, computing match days and running totals from scratch."""
    team_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy("game_number")
    cumulative_window = team_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return explode_team_sides(games, st=("hst", "ast"), c=("hc", "ac")).select(
        "game_id",
        *TEAM_SEASON_KEY,
        "game_number",
        F.count("*").over(cumulative_window).alias("match_day"),
        F.col("points").alias("res"),
        F.col("scored").alias("gs"),
        F.col("conceded").alias("gc"),
        F.sum("points").over(cumulative_window).alias("pts"),
        F.sum("scored").over(cumulative_window).alias("gscum"),
        F.sum("conceded").over(cumulative_window).alias("gccum"),
        F.sum(F.col("scored") - F.col("conceded")).over(cumulative_window).alias("gd"),
        F.when(F.col("st") >= 0, F.col("st")).alias("st"),
        F.when(F.col("c") >= 0, F.col("c")).alias("c"),
    )


def build_game_statistics(spark: SparkSession, data: Source) -> DataFrame:
    """Build the per-game dataset: every accepted game with its running venue and previous-four averages."""
    reports = read_table(spark, data, "match_reports")

    games = standing_reports(reports.drop("reported_at", "note")).filter(
        F.col("verdict") == "accepted"
    )
    games = games.select(*GAME_COLUMNS, *SHOT_AND_CORNER_COLUMNS)
    return to_game_statistic_rows(
        number_rows(games, LEAGUE_SEASON_KEY, ["game_date", "game_id"], "game_number")
    )


def to_game_statistic_rows(games: DataFrame) -> DataFrame:
    """Explode numbered games into sides, add running averages per team season and return one row per game.

    Each side is shuffled with only its own team's name and metrics, then paired with its opponent by game number.
    """
    game_key = [*LEAGUE_SEASON_KEY, "game_number"]
    sides = with_running_averages(
        explode_team_sides(games, shots_on_target=("hst", "ast"), corners=("hc", "ac"))
    )
    sides = sides.select(
        *game_key,
        "game_id",
        "game_date",
        "venue",
        "team",
        "scored",
        *SIDE_AVERAGE_COLUMNS,
    )

    # Sides are sorted by venue, so lead() on the away row returns the home row.
    game_window = Window.partitionBy(*game_key).orderBy("venue")
    column_pairs = {
        "team": ("home_team", "away_team"),
        "scored": ("fthg", "ftag"),
        **SIDE_AVERAGE_COLUMNS,
    }
    home_exprs = {
        home_column: F.lead(column).over(game_window)
        for column, (home_column, _) in column_pairs.items()
    }
    away_exprs = {
        away_column: F.col(column) for column, (_, away_column) in column_pairs.items()
    }
    return (
        sides.withColumns(home_exprs | away_exprs)
        .filter(F.col("venue") == "away")
        .select(*GAME_STATISTICS_SCHEMA.names)
    )


def with_running_averages(sides: DataFrame) -> DataFrame:
    """Add the averages in ``SIDE_AVERAGE_COLUMNS`` to each side of a game.

    Venue averages cover the team's games at that venue up to and including the current one. Recent
    averages cover its previous four games at any venue, and are null unless all four values are known.
    """
    team_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy(
        "game_number", "game_id", "venue"
    )
    cumulative_window = team_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    trailing_window = team_window.rowsBetween(-RECENT_GAMES, -1)
    is_home = F.col("venue") == "home"

    averages = {}
    for metric in ("scored", "conceded"):
        home_mean = F.avg(F.when(is_home, F.col(metric))).over(cumulative_window)
        away_mean = F.avg(F.when(~is_home, F.col(metric))).over(cumulative_window)
        averages[f"venue_{metric}"] = F.when(is_home, home_mean).otherwise(away_mean)
    for metric in PREVIOUS_FOUR_COLUMN_PAIRS:
        has_full_window = (
            F.count_if(F.col(metric) >= 0).over(trailing_window) == RECENT_GAMES
        )
        averages[f"recent_{metric}"] = F.when(
            has_full_window, F.avg(metric).over(trailing_window)
        )
    return sides.withColumns(averages)


def build_probabilities(
    spark: SparkSession, data: Source, current_season: str = CURRENT_SEASON
) -> DataFrame:
    """Compute team strengths and Poisson percentages for every open pairing of the current season."""
    reports = read_table(spark, data, "match_reports")

    latest_reports = standing_reports(
        reports.select("report_id", "played", *GAME_COLUMNS)
    )
    latest_reports = with_reusable_shuffle(
        latest_reports.filter(F.col("season") == current_season)
    )
    pairings = (
        latest_reports.filter(F.col("verdict") == "open")
        .select(*PAIRING_KEY)
        .distinct()
    )
    return forecast_pairings(
        pairings, latest_reports.filter(F.col("verdict") == "accepted")
    )


def forecast_pairings(pairings: DataFrame, games: DataFrame) -> DataFrame:
    """Add attack and defence strengths and market percentages to pairings, based on one season's games.

    A strength is the team's mean goals at its venue divided by the corresponding league mean. If the
    team has no games at that venue or the league mean is 0, the strength and the percentages are null.
    """
    league_averages = games.groupBy("league").agg(
        F.avg("fthg").alias("league_home"), F.avg("ftag").alias("league_away")
    )
    home_averages = games.groupBy("league", "home_team").agg(
        F.avg("fthg").alias("home_scores"), F.avg("ftag").alias("home_concedes")
    )
    away_averages = games.groupBy("league", "away_team").agg(
        F.avg("ftag").alias("away_scores"), F.avg("fthg").alias("away_concedes")
    )
    expected_goals = (
        salted_join(
            pairings, league_averages, ["league"], F.struct(*PAIRING_KEY), "left"
        )
        .join(home_averages, ["league", "home_team"], "left")
        .join(away_averages, ["league", "away_team"], "left")
        .withColumns(
            {
                "ht_att_strength": F.try_divide("home_scores", "league_home"),
                "ht_def_strength": F.try_divide("home_concedes", "league_away"),
                "at_att_strength": F.try_divide("away_scores", "league_away"),
                "at_def_strength": F.try_divide("away_concedes", "league_home"),
            }
        )
        .withColumn(
            "home_mean",
            F.col("ht_att_strength") * F.col("at_def_strength") * F.col("league_home"),
        )
        .withColumn(
            "away_mean",
            F.col("at_att_strength") * F.col("ht_def_strength") * F.col("league_away"),
        )
    )
    return with_market_chances(expected_goals).select(
        *pairings.columns,
        *STRENGTH_COLUMNS,
        *[(100 * F.col(market)).alias(market) for market in FORECAST_MARKETS],
    )


def publish_datasets(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    current_season: str = CURRENT_SEASON,
) -> DataFrame:
    """Build and publish the four dashboard datasets from the raw reports of new leagues.

    The datasets and a quarantine table of invalid results are written as a new release in
    ``output_dir``. Readers switch to it atomically once all tables are written. Load it with
    ``load_datasets(spark, output_dir)``, or pass ``get_current_version_path(spark, output_dir)``
    to any job as its data directory.

    Returns totals per league and season, read back from the release.
    """
    validate_source(spark, data, ["match_reports"])
    reports = read_table(spark, data, "match_reports")
    release_path = get_next_version_path(
        spark, output_dir or new_scratch_path(spark, "publish_datasets")
    )

    # Only quarantined reports need reported_at and the long note; null them elsewhere to reduce shuffle size.
    is_invalid = F.col("played") & (report_verdict() != "accepted")
    reports = reports.withColumns(
        {name: F.when(is_invalid, F.col(name)) for name in ("reported_at", "note")}
    )
    latest_reports = checkpoint_and_clean_shuffle(standing_reports(reports))
    is_accepted = F.col("verdict") == "accepted"
    is_current_season = F.col("season") == current_season

    invalid_reports = latest_reports.filter(
        F.col("played") & ~is_accepted
    ).withColumnRenamed("verdict", "reason")
    invalid_reports.write.parquet(f"{release_path}/quarantine.parquet")
    latest_reports.select(*FIXTURES_SCHEMA.names).write.parquet(
        f"{release_path}/fixtures.parquet"
    )

    games = latest_reports.filter(is_accepted).select(
        *GAME_COLUMNS, *SHOT_AND_CORNER_COLUMNS
    )
    numbered_games = number_rows(
        games, LEAGUE_SEASON_KEY, ["game_date", "game_id"], "game_number"
    )
    to_game_statistic_rows(numbered_games).write.parquet(
        f"{release_path}/game_statistics.parquet"
    )

    form_ratings = replay_form(
        games.withColumns(
            dict.fromkeys(["home_form", "away_form"], F.lit(STARTING_FORM))
        )
    )
    form_ratings = form_ratings.select(
        *TEAM_SEASON_KEY, "game_id", F.col("form_after").alias("form")
    )
    with session_settings(spark, PARTIAL_KEY_JOIN_CONF):
        team_games = to_team_game_rows(numbered_games).join(
            form_ratings, [*TEAM_SEASON_KEY, "game_id"]
        )
        team_games.select(*TEAM_GAMES_SCHEMA.names).write.parquet(
            f"{release_path}/team_games.parquet"
        )

    # Each game belongs to one pairing, so the minimum game_id is a unique, deterministic forecast_id.
    pairings = (
        latest_reports.filter(is_current_season & (F.col("verdict") == "open"))
        .groupBy(*PAIRING_KEY)
        .agg(F.min("game_id").alias("forecast_id"))
    )
    forecasts = forecast_pairings(pairings, games.filter(is_current_season))
    forecasts.select(*PROBABILITIES_SCHEMA.names).write.parquet(
        f"{release_path}/poisson_probabilities.parquet"
    )
    mark_complete(spark, release_path)

    published_datasets = {
        name: spark.read.schema(schema).parquet(f"{release_path}/{name}.parquet")
        for name, schema in DATASET_SCHEMAS.items()
    }
    fixture_totals = (
        published_datasets["fixtures"]
        .groupBy(*LEAGUE_SEASON_KEY)
        .agg(
            F.count("*").alias("fixture_rows"),
            F.count_if(~F.col("played")).alias("open_fixtures"),
        )
    )
    game_totals = (
        published_datasets["game_statistics"]
        .groupBy(*LEAGUE_SEASON_KEY)
        .agg(
            F.count("*").alias("game_rows"),
            (F.sum("fthg") + F.sum("ftag")).alias("goals"),
        )
    )
    team_totals = (
        published_datasets["team_games"]
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.count("*").alias("team_rows"),
            F.max_by("pts", "match_day").alias("points"),
        )
        .groupBy(*LEAGUE_SEASON_KEY)
        .agg(F.sum("team_rows").alias("team_rows"), F.sum("points").alias("points"))
    )
    forecast_totals = (
        published_datasets["poisson_probabilities"]
        .groupBy("league", F.lit(current_season).alias("season"))
        .agg(F.count("*").alias("forecast_rows"))
    )
    summary_columns = [
        "fixture_rows",
        "open_fixtures",
        "game_rows",
        "team_rows",
        "goals",
        "points",
        "forecast_rows",
    ]
    return (
        fixture_totals.join(game_totals, LEAGUE_SEASON_KEY, "left")
        .join(team_totals, LEAGUE_SEASON_KEY, "left")
        .join(forecast_totals, LEAGUE_SEASON_KEY, "left")
        .fillna(0, summary_columns)
        .select(*LEAGUE_SEASON_KEY, *summary_columns)
    )
