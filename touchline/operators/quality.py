"""Data-quality reports on the consistency and completeness of the published datasets."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.football import (
    CURRENT_SEASON,
    LEAGUE_SEASON_KEY,
    PAIRING_KEY,
    RECENT_GAMES,
    TEAM_SEASON_KEY,
    points_for,
    explode_team_sides,
)
from touchline.functions.skew import with_reusable_shuffle, salted_join
from touchline.operators.betting import likeliest_pairings
from touchline.sources.schemas import (
    FORECAST_MARKETS,
    PREVIOUS_FOUR_COLUMN_PAIRS,
    STRENGTH_COLUMNS,
)
from touchline.sources.tables import Source, read_table

# Maximum deviation of the sum of three rounded outcome percentages from 100, and of a stored mean
# from its expected value.
SUM_TOLERANCE = 1.5
MEAN_TOLERANCE = 1e-6


def audit_running_totals(spark: SparkSession, data: Source) -> DataFrame:
    """Find team_games values that are inconsistent with the row's goals and the previous row.

    Returns one row per incorrect value, so the result is empty for a consistent table. Each total
    is checked against the previous *stored* total, so an error is reported once and not on every
    later row. Totals aren't checked across a missing match day, and null comparisons are skipped.
    """
    team_games = read_table(spark, data, "team_games")

    team_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy("match_day")
    expected_match_day = F.lag("match_day", default=0).over(team_window) + 1
    is_consecutive = F.col("match_day") == expected_match_day
    expected = {
        "match_day": expected_match_day,
        "pts": F.when(
            is_consecutive, F.lag("pts", default=0).over(team_window) + F.col("res")
        ),
        "gscum": F.when(
            is_consecutive, F.lag("gscum", default=0).over(team_window) + F.col("gs")
        ),
        "gccum": F.when(
            is_consecutive, F.lag("gccum", default=0).over(team_window) + F.col("gc")
        ),
        "gd": F.col("gscum") - F.col("gccum"),
        "res": points_for(F.col("gs"), F.col("gc")),
    }
    checks = [
        F.struct(
            F.lit(column).alias("checked_column"),
            F.col(column).cast("long").alias("stored_value"),
            value.cast("long").alias("expected_value"),
        )
        for column, value in expected.items()
    ]
    return (
        team_games.select(*TEAM_SEASON_KEY, *expected, "gs", "gc")
        .distinct()
        .withColumn("checks", F.array(*checks))
        .select(*TEAM_SEASON_KEY, "match_day", F.inline("checks"))
        .filter(F.col("stored_value") != F.col("expected_value"))
    )


def reconcile_game_tables(spark: SparkSession, data: Source) -> DataFrame:
    """Find mismatches between game_statistics and team_games for each team and game.

    The datasets are unioned and aggregated rather than joined, so duplicate keys on both
    sides don't cause a many-to-many fan-out.
    """
    games = read_table(spark, data, "game_statistics")
    team_games = read_table(spark, data, "team_games")
    key = [*LEAGUE_SEASON_KEY, "game_number", "team"]

    games = games.select(
        "game_id",
        *LEAGUE_SEASON_KEY,
        "game_number",
        "home_team",
        "away_team",
        "fthg",
        "ftag",
    )
    game_sides = explode_team_sides(games.distinct()).select(
        *key, "game_id", "scored", "conceded"
    )
    team_rows = team_games.select(*key, "match_day", "gs", "gc").distinct()

    same_goals = F.max("scored").eqNullSafe(F.max("gs")) & F.max("conceded").eqNullSafe(
        F.max("gc")
    )
    problem = (
        F.when(F.col("team_rows") == 0, "no_team_row")
        .when(F.col("game_sides") == 0, "no_game_row")
        .when((F.col("team_rows") > 1) | (F.col("game_sides") > 1), "ambiguous")
        .when(~F.col("same_goals"), "goals_differ")
    )
    return (
        game_sides.unionByName(team_rows, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            F.count("game_id").alias("game_sides"),
            F.count("match_day").alias("team_rows"),
            same_goals.alias("same_goals"),
        )
        .select(*key, problem.alias("problem"), "game_sides", "team_rows")
        .filter(F.col("problem").isNotNull())
    )


def team_name_variants(spark: SparkSession, data: Source) -> DataFrame:
    """Find team names that are probably misspellings of another in their league.

    Every job matches names exactly, so a difference in case, leading or trailing spaces or Unicode
    normalisation creates a separate team. Returns one row per ``variant``, with the most frequent
    spelling in team_games and the row counts of both. Matching is accent-sensitive.
    """
    team_games = read_table(spark, data, "team_games")

    frequency_window = Window.partitionBy(
        "league", F.collate(F.trim("variant"), "UNICODE_CI")
    ).orderBy(F.desc("variant_rows"), "variant")
    return (
        team_games.groupBy("league", F.col("team").alias("variant"))
        .agg(F.count("*").alias("variant_rows"))
        .withColumn("team", F.first("variant").over(frequency_window))
        .withColumn("team_rows", F.first("variant_rows").over(frequency_window))
        .filter(F.col("variant") != F.col("team"))
    )


def fixture_readiness(
    spark: SparkSession, data: Source, current_season: str = CURRENT_SEASON
) -> DataFrame:
    """Report whether each unplayed fixture has the data that the fixture page requires.

    The page requires both teams to be listed this season (a row for match day 1), a home and an
    away game for each, and a forecast. A previous head-to-head game is reported but not required.
    """
    fixtures = read_table(spark, data, "fixtures")
    team_games = read_table(spark, data, "team_games")
    games = read_table(spark, data, "game_statistics")
    probabilities = read_table(spark, data, "poisson_probabilities")
    is_current_season = F.col("season") == current_season

    opening_day_rows = team_games.filter(is_current_season & (F.col("match_day") == 1))
    team_flags = (
        explode_team_sides(games.filter(is_current_season))
        .select("league", "team", "venue")
        .unionByName(
            opening_day_rows.select("league", "team", "match_day"),
            allowMissingColumns=True,
        )
        .groupBy("league", "team")
        .agg(
            (F.count("match_day") > 0).alias("listed"),
            (
                F.bool_or(F.col("venue") == "home")
                & F.bool_or(F.col("venue") == "away")
            ).alias("has_venues"),
        )
    )
    pair_columns = {
        "team_a": F.least("home_team", "away_team"),
        "team_b": F.greatest("home_team", "away_team"),
    }
    played_pairs = (
        games.filter(F.col("home_team") != F.col("away_team"))
        .withColumns(pair_columns)
        .select("league", *pair_columns, F.lit(True).alias("have_met"))
        .distinct()
    )
    forecast_counts = probabilities.groupBy(*PAIRING_KEY).agg(
        F.count("*").alias("forecasts")
    )

    readiness = (
        fixtures.filter(~F.col("played"))
        .select("game_id", *PAIRING_KEY)
        .distinct()
        .withColumns(pair_columns)
        .join(played_pairs, ["league", *pair_columns], "left")
        .join(forecast_counts, PAIRING_KEY, "left")
    )
    for side in ("home", "away"):
        side_flags = team_flags.withColumnsRenamed(
            {name: f"{side}_{name}" for name in ("team", "listed", "has_venues")}
        )
        readiness = readiness.join(side_flags, ["league", f"{side}_team"], "left")

    flag_columns = ["home_listed", "away_listed", "home_has_venues", "away_has_venues"]
    is_ready = F.least(*flag_columns) & (F.col("forecasts") > 0)
    return (
        readiness.fillna(False, [*flag_columns, "have_met"])
        .fillna(0, ["forecasts"])
        .select(
            "game_id",
            "league",
            *flag_columns,
            "have_met",
            "forecasts",
            is_ready.alias("ready"),
        )
    )


def audit_schedule(spark: SparkSession, data: Source) -> DataFrame:
    """Validate the fixtures used by the next-fixtures page, returning one row per game and problem.

    A fixture is "overdue" if it is still unplayed although its league has played a later game,
    and "double_booked" if one of its teams has another fixture on the same day. The other
    problems are mismatches with the played games, or missing values.
    """
    fixtures = with_reusable_shuffle(read_table(spark, data, "fixtures").distinct())
    games = read_table(spark, data, "game_statistics")
    details = F.struct(*LEAGUE_SEASON_KEY, "game_date", "home_team", "away_team")

    last_dates = games.groupBy("league").agg(F.max("game_date").alias("last_date"))
    double_booked = (
        fixtures.filter(F.col("game_date").isNotNull())
        .withColumn(
            "team", F.explode(F.array_distinct(F.array("home_team", "away_team")))
        )
        .withColumn(
            "bookings",
            F.count("*").over(Window.partitionBy("league", "game_date", "team")),
        )
        .filter(F.col("bookings") > 1)
        .select("game_id", F.lit("double_booked").alias("problem"), *LEAGUE_SEASON_KEY)
        .distinct()
    )

    fixture = F.col("fixture")
    game = F.col("game")
    played = F.col("played")
    checks = {
        "no_fixture": fixture.isNull(),
        "no_game": played & game.isNull(),
        "still_open": ~played & game.isNotNull(),
        "no_flag": fixture.isNotNull() & played.isNull(),
        "details_differ": fixture != game,
        "same_team": fixture["home_team"] == fixture["away_team"],
        "undated": fixture.isNotNull() & fixture["game_date"].isNull(),
        "overdue": ~played
        & game.isNull()
        & (fixture["game_date"] < F.col("last_date")),
    }
    failed_checks = F.array_compact(
        F.array(*[F.when(condition, problem) for problem, condition in checks.items()])
    )
    return (
        salted_join(fixtures, last_dates, ["league"], "game_id", "left")
        .select("game_id", "played", "last_date", details.alias("fixture"))
        .join(
            games.select("game_id", details.alias("game")).distinct(), "game_id", "full"
        )
        .withColumn("named", F.coalesce(fixture, game))
        .select(
            "game_id",
            F.explode(failed_checks).alias("problem"),
            "named.league",
            "named.season",
        )
        .unionByName(double_booked)
    )


def audit_forecasts(spark: SparkSession, data: Source) -> DataFrame:
    """Validate the stored forecasts used by the betting page, returning one row per forecast and problem.

    A forecast is "stale" if its pairing has no unplayed fixture, and "repeated" or "conflicting" if it
    isn't the pairing's first. The other problems are missing or invalid values; NaN counts as missing.
    ``suggested`` is the number of markets in which the forecast is among the weekly suggestions.
    """
    probabilities = read_table(spark, data, "poisson_probabilities")
    fixtures = read_table(spark, data, "fixtures")

    value_columns = STRENGTH_COLUMNS + FORECAST_MARKETS
    forecasts = probabilities.replace(math.nan, None, value_columns).withColumn(
        "values", F.array(*value_columns)
    )
    first_forecasts = forecasts.groupBy(*PAIRING_KEY).agg(
        F.min(F.struct("forecast_id", "values")).alias("first")
    )
    open_pairings = (
        fixtures.filter(~F.col("played"))
        .select(*PAIRING_KEY, F.lit(True).alias("is_open"))
        .distinct()
    )
    suggestion_counts = (
        likeliest_pairings(probabilities)
        .groupBy("forecast_id")
        .agg(F.count("*").alias("suggested"))
    )

    values = F.col("values")
    is_duplicate = F.col("forecast_id") != F.col("first.forecast_id")
    is_too_high = (F.greatest(*FORECAST_MARKETS) > 100) | (
        F.greatest(*STRENGTH_COLUMNS) == math.inf
    )
    has_finite_outcomes = F.forall(
        F.array("win", "draw", "loose"), lambda percent: F.abs(percent) < math.inf
    )
    checks = {
        "stale": F.col("is_open").isNull(),
        "repeated": is_duplicate & (values == F.col("first.values")),
        "conflicting": is_duplicate & (values != F.col("first.values")),
        "incomplete": F.exists(values, F.isnull),
        "out_of_range": (F.array_min(values) < 0) | is_too_high,
        "bad_sum": has_finite_outcomes
        & (F.abs(F.col("win") + F.col("draw") + F.col("loose") - 100) > SUM_TOLERANCE),
        "bad_order": F.col("over_3_5") > F.col("over_2_5"),
    }
    failed_checks = F.array_compact(
        F.array(*[F.when(condition, problem) for problem, condition in checks.items()])
    )
    return (
        salted_join(
            forecasts,
            first_forecasts.join(open_pairings, PAIRING_KEY, "left"),
            PAIRING_KEY,
            "forecast_id",
        )
        .select("forecast_id", F.explode(failed_checks).alias("problem"), "league")
        .join(suggestion_counts, "forecast_id", "left")
        .fillna(0, ["suggested"])
    )


def audit_game_averages(spark: SparkSession, data: Source) -> DataFrame:
    """Find stored venue averages and previous-four means that don't match their recomputed values.

    Returns one row per game and incorrect column. The problem is "missing" if only the stored value is
    null, "unfounded" if only the recomputed value is null, and "differs" otherwise. Venue averages are
    recomputed from the games up to and including this one, and previous-four means from the team's four
    latest team_games rows with a lower game number.

    To avoid a join, the datasets are unioned and sorted per team and season, and each game's means are
    forward-filled from the preceding team row.
    """
    games = read_table(spark, data, "game_statistics").filter(
        F.col("home_team") != F.col("away_team")
    )
    team_games = read_table(spark, data, "team_games")

    stat_columns = dict(zip(PREVIOUS_FOUR_COLUMN_PAIRS, ["gs", "gc", "st", "c"]))
    team_window = Window.partitionBy(*TEAM_SEASON_KEY)
    rolling_window = team_window.orderBy("game_number", "match_day").rowsBetween(
        1 - RECENT_GAMES, 0
    )
    means = [
        F.when(
            F.count(column).over(rolling_window) == RECENT_GAMES,
            F.avg(column).over(rolling_window),
        ).alias(stat)
        for stat, column in stat_columns.items()
    ]
    team_rows = team_games.select(
        *TEAM_SEASON_KEY, "game_number", "match_day", *stat_columns.values()
    ).distinct()
    team_rows = team_rows.select(
        *TEAM_SEASON_KEY, "game_number", "match_day", F.struct(*means).alias("means")
    )

    # Game rows have a null match_day, so they sort before team rows with the same game_number.
    running_window = team_window.orderBy(
        "game_number", "match_day", "game_id"
    ).rowsBetween(Window.unboundedPreceding, 0)
    is_home = F.col("venue") == "home"
    expected = {
        columns: F.last("means", True).over(running_window)[stat]
        for stat, columns in PREVIOUS_FOUR_COLUMN_PAIRS.items()
    }
    venue_averages = {
        "scored": ("avg_goal_shh", "avg_goal_saa"),
        "conceded": ("avg_goal_chh", "avg_goal_caa"),
    }
    for goals, columns in venue_averages.items():
        home_mean, away_mean = (
            F.avg(F.when(venue, F.col(goals))).over(running_window)
            for venue in (is_home, ~is_home)
        )
        expected[columns] = F.when(is_home, home_mean).otherwise(away_mean)
    checks = [
        F.struct(
            F.when(is_home, home).otherwise(away).alias("checked_column"),
            F.nanvl(f"stored_{home}", F.lit(None)).alias("stored_value"),
            value.alias("expected_value"),
        )
        for (home, away), value in expected.items()
    ]

    stored_value = F.col("stored_value")
    expected_value = F.col("expected_value")
    problem = (
        F.when(stored_value.isNull() & expected_value.isNotNull(), "missing")
        .when(stored_value.isNotNull() & expected_value.isNull(), "unfounded")
        .when(F.abs(stored_value - expected_value) > MEAN_TOLERANCE, "differs")
    )
    return (
        explode_team_sides(
            games.distinct(),
            **{f"stored_{home}": (home, away) for home, away in expected},
        )
        .unionByName(team_rows, allowMissingColumns=True)
        .withColumn("checks", F.array(*checks))
        .filter(F.col("game_id").isNotNull())
        .select("game_id", *LEAGUE_SEASON_KEY, F.inline("checks"))
        .select(
            "game_id",
            "checked_column",
            *LEAGUE_SEASON_KEY,
            problem.alias("problem"),
            stored_value,
            expected_value,
        )
        .filter(F.col("problem").isNotNull())
    )
