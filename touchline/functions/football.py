"""Football business rules shared by all jobs: valid results, points and betting markets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Seasons are identified by their end year as a string: "2024" is 2023/2024.
FIRST_SEASON = "2006"
CURRENT_SEASON = "2024"

# The dashboard's assumed season length and display limits.
FULL_SEASON_MATCH_DAYS = 38
FIXTURES_SHOWN = 10
MEETINGS_SHOWN = 6
RECENT_GAMES = 4
SUGGESTIONS_SHOWN = 3

# Points awarded for a game, also used as its result code.
WIN, DRAW, LOSS = 3, 1, 0

# Default expected goals that the models use for a league with no history.
TYPICAL_HOME_GOALS, TYPICAL_AWAY_GOALS = 1.5, 1.2

GOAL_MARKETS = ["over_1_5", "over_2_5", "over_3_5", "both_score"]
SUGGESTION_MARKETS = ["win", "both_score", "over_2_5", "over_3_5"]

LEAGUE_SEASON_KEY = ["league", "season"]
TEAM_SEASON_KEY = ["league", "season", "team"]
PAIRING_KEY = ["league", "home_team", "away_team"]


def has_result() -> Column:
    """Return a predicate matching games between two different teams with a known, non-negative score."""
    return (
        (F.col("home_team") != F.col("away_team"))
        & (F.col("fthg") >= 0)
        & (F.col("ftag") >= 0)
    )


def points_for(scored: Column, conceded: Column) -> Column:
    """Return the points a team earns for a score, or null if either goal count is null."""
    return (
        F.when(scored > conceded, WIN)
        .when(scored == conceded, DRAW)
        .when(scored < conceded, LOSS)
    )


def market_outcomes(home_goals_col: str, away_goals_col: str) -> dict[str, Column]:
    """Map each betting market to a boolean expression for its outcome, given the two score columns."""
    home_goals = F.col(home_goals_col)
    away_goals = F.col(away_goals_col)
    total_goals = home_goals.cast("long") + away_goals
    return {
        "win": home_goals > away_goals,
        "loose": home_goals < away_goals,
        "draw": home_goals == away_goals,
        "both_score": (home_goals > 0) & (away_goals > 0),
        "over_1_5": total_goals > 1.5,
        "over_2_5": total_goals > 2.5,
        "over_3_5": total_goals > 3.5,
    }


def explode_team_sides(games: DataFrame, **column_pairs: tuple[str, str]) -> DataFrame:
    """Explode each game into two rows, one per team, in a single pass.

    Keeps the input columns and adds ``venue`` ("home" or "away"), ``team`` and ``opponent``.
    If the input has score columns, also adds ``scored``, ``conceded`` and ``points``.
    Each keyword argument adds another column from a (home column, away column) pair.
    """
    column_pairs = {
        "team": ("home_team", "away_team"),
        "opponent": ("away_team", "home_team"),
        **column_pairs,
    }
    has_score = "fthg" in games.columns
    if has_score:
        column_pairs |= {"scored": ("fthg", "ftag"), "conceded": ("ftag", "fthg")}

    is_home = F.col("venue") == "home"
    sides_df = games.withColumn(
        "venue", F.explode(F.lit(["home", "away"]))
    ).withColumns(
        {
            name: F.when(is_home, F.col(home)).otherwise(F.col(away))
            for name, (home, away) in column_pairs.items()
        }
    )
    if has_score:
        sides_df = sides_df.withColumn(
            "points", points_for(F.col("scored"), F.col("conceded"))
        )
    return sides_df


def report_verdict() -> Column:
    """Return a report's validation status, assuming it is the latest for its game (see ``standing_reports``)."""
    return (
        F.when(F.col("home_team") == F.col("away_team"), "same_team")
        .when(~F.col("played"), "open")
        .when(F.col("game_date").isNull(), "no_date")
        .when(has_result(), "accepted")
        .otherwise("bad_score")
    )


def standing_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate a raw feed to the latest report per game and add its validation status as ``verdict``.

    The report with the highest ``report_id`` is kept, so duplicates and arrival order don't matter. Its
    verdict is the first that applies: "same_team", "open" (announced, rescheduled or annulled),
    "no_date", "bad_score", or otherwise "accepted", which marks a valid played game.

    All columns are shuffled, so drop the large ``note`` column first unless it is needed.
    """
    non_key_columns = [column for column in reports.columns if column != "game_id"]
    return (
        reports.groupBy("game_id")
        .agg(F.max_by(F.struct(*non_key_columns), "report_id").alias("report"))
        .select("game_id", "report.*")
        .withColumn("verdict", report_verdict())
    )
