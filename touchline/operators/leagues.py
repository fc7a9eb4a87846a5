"""Operators for the league page and its selectors: seasons, teams, goal averages and league metrics.

League page metrics include duplicate rows, matching the dashboard. The analyses at the end of
the module document where they deduplicate.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.football import (
    CURRENT_SEASON,
    FIRST_SEASON,
    FULL_SEASON_MATCH_DAYS,
    LEAGUE_SEASON_KEY,
    TEAM_SEASON_KEY,
    has_result,
    explode_team_sides,
)
from touchline.functions.skew import highest_first, number_rows, salted_join
from touchline.sources.schemas import VENUE_AVERAGE_COLUMNS
from touchline.sources.tables import FilteredSource, Source, read_table

# 2 ** 14 buckets per sketch give distinct counts a standard error below 1%.
SKETCH_BITS = 14

# A slope or correlation within this tolerance of 0 is treated as floating-point error.
EPSILON = 1e-9


def season_list(
    spark: SparkSession,
    data: Source,
    first_season: str = FIRST_SEASON,
    current_season: str = CURRENT_SEASON,
    full_season: int = FULL_SEASON_MATCH_DAYS,
) -> DataFrame:
    """Return each league's season selector options, ranked newest first, with their current match day.

    Includes every season in the range, even those without games. The current match day is the
    last played match day plus one, unless the last played match day equals ``full_season``.
    """
    team_games = read_table(spark, data, "team_games")
    seasons = [str(year) for year in range(int(first_season), int(current_season) + 1)]

    last_days = (
        team_games.groupBy("league")
        .pivot("season", seasons)
        .agg(F.max("match_day"))
        .unpivot("league", seasons, "season", "last_match_day")
    )
    end_year = F.col("season").cast("long")
    last_day = F.col("last_match_day")
    return last_days.select(
        *LEAGUE_SEASON_KEY,
        F.concat_ws("/", end_year - 1, end_year).alias("season_label"),
        (int(current_season) - end_year + 1).alias("place"),
        last_day,
        F.when(last_day == full_season, last_day)
        .otherwise(last_day + 1)
        .alias("current_match_day"),
    )


def season_teams(spark: SparkSession, data: Source) -> DataFrame:
    """Return the team selector options for each league and season, ranked by name.

    The league page lists only teams with an opening-day row, so those are also ranked
    separately in ``opening_place``.
    """
    team_games = read_table(spark, data, "team_games")

    teams = team_games.groupBy(*TEAM_SEASON_KEY).agg(
        F.bool_or(F.col("match_day") == 1).alias("opening_day")
    )
    selectors = F.when(F.col("opening_day"), F.lit(["all", "opening"])).otherwise(
        F.lit(["all"])
    )
    selector_options = teams.withColumn("selector", F.explode(selectors))
    return (
        number_rows(
            selector_options, [*LEAGUE_SEASON_KEY, "selector"], ["team"], "place"
        )
        .groupBy(*TEAM_SEASON_KEY, "opening_day")
        .agg(
            F.max(F.when(F.col("selector") == "all", F.col("place"))).alias("place"),
            F.max(F.when(F.col("selector") == "opening", F.col("place"))).alias(
                "opening_place"
            ),
        )
    )


def get_latest_venue_averages(games: DataFrame) -> DataFrame:
    """Return each team's running goal averages as of its latest home game and latest away game.

    One row per team and season. A null or NaN in the latest game yields null, not an older value.
    """
    return get_latest_side_averages(explode_team_sides(games))


def get_latest_side_averages(team_sides: DataFrame) -> DataFrame:
    """Like ``get_latest_venue_averages``, for input with one row per game and team, such as ``game_sides``."""
    sort_key = F.struct("game_number", "game_id")
    home_sort_key = F.when(F.col("venue") == "home", sort_key)
    away_sort_key = F.when(F.col("venue") == "away", sort_key)
    return (
        team_sides.groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.max_by(F.struct("avg_goal_shh", "avg_goal_chh"), home_sort_key).alias(
                "home"
            ),
            F.max_by(F.struct("avg_goal_saa", "avg_goal_caa"), away_sort_key).alias(
                "away"
            ),
        )
        .select(*TEAM_SEASON_KEY, "home.*", "away.*")
        .replace(float("nan"), None, VENUE_AVERAGE_COLUMNS)
    )


def compute_listed_team_averages(team_games: DataFrame) -> DataFrame:
    """Compute goals scored and conceded per game for the teams listed on the league page.

    Only teams with an opening-day row are listed. Each average is the team's latest running
    total divided by its row count.
    """
    return (
        team_games.groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.bool_or(F.col("match_day") == 1).alias("listed"),
            F.count("*").alias("games"),
            F.max_by(
                F.struct("gscum", "gccum"), F.struct("game_number", "match_day")
            ).alias("latest"),
        )
        .filter(F.col("listed"))
        .select(
            *TEAM_SEASON_KEY,
            (F.col("latest.gscum") / F.col("games")).alias("scored_per_game"),
            (F.col("latest.gccum") / F.col("games")).alias("conceded_per_game"),
        )
    )


def goals_per_game(spark: SparkSession, data: Source) -> DataFrame:
    """Rank listed teams by goals scored and conceded per game, descending, and add the league mean."""
    team_games = read_table(spark, data, "team_games")

    metrics = compute_listed_team_averages(team_games).unpivot(
        TEAM_SEASON_KEY,
        ["scored_per_game", "conceded_per_game"],
        "metric",
        "metric_value",
    )
    order_by = [highest_first("metric_value"), "team"]
    return number_rows(
        metrics,
        [*LEAGUE_SEASON_KEY, "metric"],
        order_by,
        "place",
        league_mean=("mean", "metric_value"),
    )


def venue_average(spark: SparkSession, data: Source) -> DataFrame:
    """Rank listed teams by home and away goal averages, descending, and add the league mean."""
    team_games = read_table(spark, data, "team_games")
    games = read_table(spark, data, "game_statistics")

    metrics = (
        team_games.filter(F.col("match_day") == 1)
        .select(*TEAM_SEASON_KEY)
        .distinct()
        .join(get_latest_venue_averages(games), TEAM_SEASON_KEY, "left")
        .unpivot(TEAM_SEASON_KEY, VENUE_AVERAGE_COLUMNS, "metric", "metric_value")
    )
    order_by = [highest_first("metric_value"), "team"]
    return number_rows(
        metrics,
        [*LEAGUE_SEASON_KEY, "metric"],
        order_by,
        "place",
        league_mean=("mean", "metric_value"),
    )


def venue_comparison(spark: SparkSession, data: Source) -> DataFrame:
    """Compare each listed team's home and away averages for goals scored and conceded.

    ``place`` ranks teams by the home average, descending.
    """
    team_games = read_table(spark, data, "team_games")
    games = read_table(spark, data, "game_statistics")

    metric_cols = {
        "scored": ("avg_goal_shh", "avg_goal_saa"),
        "conceded": ("avg_goal_chh", "avg_goal_caa"),
    }
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(home_col).alias("home"),
            F.col(away_col).alias("away"),
        )
        for metric, (home_col, away_col) in metric_cols.items()
    ]
    metrics = (
        team_games.filter(F.col("match_day") == 1)
        .select(*TEAM_SEASON_KEY)
        .distinct()
        .join(get_latest_venue_averages(games), TEAM_SEASON_KEY, "left")
        .select(*TEAM_SEASON_KEY, F.inline(F.array(*metric_structs)))
    )
    return number_rows(
        metrics,
        [*LEAGUE_SEASON_KEY, "metric"],
        [highest_first("home"), "team"],
        "place",
    ).select(
        *TEAM_SEASON_KEY,
        "metric",
        F.bround("home", 2).alias("home_value"),
        F.bround("away", 2).alias("away_value"),
        "place",
    )


def league_overview(
    spark: SparkSession,
    data: Source,
    league: str | None = None,
    season_label: str | None = None,
) -> DataFrame:
    """Return the league page data: goals per game versus the league mean, and home versus away averages.

    Covers all leagues and seasons unless filtered by ``league`` or by a ``season_label`` such
    as "2023/2024".
    """
    source = FilteredSource(data, league, season_label)
    return build_league_page(
        read_table(spark, source, "team_games"),
        read_table(spark, source, "game_statistics"),
    )


def build_league_page(team_games: DataFrame, games: DataFrame) -> DataFrame:
    """Build one row per listed team with its metrics, rounded for display, and its rank in the four charts."""
    teams = (
        compute_listed_team_averages(team_games)
        .join(get_latest_venue_averages(games), TEAM_SEASON_KEY, "left")
        .withColumnsRenamed(
            {
                "avg_goal_shh": "scored_home",
                "avg_goal_chh": "conceded_home",
                "avg_goal_saa": "scored_away",
                "avg_goal_caa": "conceded_away",
            }
        )
    )

    # Unpivot so that ranking the four charts takes one sort instead of four.
    charts = ["scored_per_game", "conceded_per_game", "scored_home", "conceded_home"]
    id_cols = [*TEAM_SEASON_KEY, "scored_away", "conceded_away"]
    metrics = teams.unpivot(id_cols, charts, "chart", "value")
    order_by = [highest_first("value"), "team"]
    metrics = number_rows(
        metrics,
        [*LEAGUE_SEASON_KEY, "chart"],
        order_by,
        "place",
        league_mean=("mean", "value"),
    )

    chart_filters = {chart: F.col("chart") == chart for chart in charts}
    pivoted_metrics = metrics.groupBy(*id_cols).agg(
        *[
            F.max(F.when(chart_filters[chart], F.col("value"))).alias(chart)
            for chart in charts
        ],
        *[
            F.max(F.when(chart_filters[chart], F.col("place"))).alias(f"{chart}_place")
            for chart in charts
        ],
        F.max(F.when(chart_filters["scored_per_game"], F.col("league_mean"))).alias(
            "league_scored"
        ),
        F.max(F.when(chart_filters["conceded_per_game"], F.col("league_mean"))).alias(
            "league_conceded"
        ),
    )
    venue_cols = ["scored_home", "scored_away", "conceded_home", "conceded_away"]
    return pivoted_metrics.select(
        *TEAM_SEASON_KEY,
        F.bround("scored_per_game", 2).alias("scored_per_game"),
        F.bround("conceded_per_game", 2).alias("conceded_per_game"),
        "league_scored",
        "league_conceded",
        *[F.bround(name, 2).alias(name) for name in venue_cols],
        *[f"{chart}_place" for chart in charts],
    )


def league_summary(spark: SparkSession, data: Source) -> DataFrame:
    """Compute outcome percentages and goals per game for each league and season."""
    games = read_table(spark, data, "game_statistics")
    return aggregate_league_metrics(games)


def aggregate_league_metrics(games: DataFrame) -> DataFrame:
    """Aggregate a batch or streaming DataFrame of games into summary metrics per league-season.

    A game with a null goal count has no outcome but is included in the game count. Each ratio
    is a single division of integer totals, which avoids accumulating error before rounding.
    """
    home_goals = F.col("fthg")
    away_goals = F.col("ftag")
    totals = {
        "home_win_pct": 100 * F.count_if(home_goals > away_goals),
        "away_win_pct": 100 * F.count_if(home_goals < away_goals),
        "draw_pct": 100 * F.count_if(home_goals == away_goals),
        "goals_per_game": F.zeroifnull(F.sum(home_goals.cast("long") + away_goals)),
        "home_goals_per_game": F.zeroifnull(F.sum(home_goals)),
        "away_goals_per_game": F.zeroifnull(F.sum(away_goals)),
    }
    return games.groupBy(*LEAGUE_SEASON_KEY).agg(
        F.count("*").alias("games"),
        *[
            F.bround(total / F.count("*"), 2).alias(name)
            for name, total in totals.items()
        ],
    )


def league_summary_rollup(spark: SparkSession, data: Source) -> DataFrame:
    """Aggregate home advantage and scoring metrics by league, by season, by both and overall.

    Uses deduplicated games that have a result. A rolled-up league or season is shown as "*".
    """
    games = read_table(spark, data, "game_statistics")
    results = (
        games.filter(has_result())
        .select("game_id", *LEAGUE_SEASON_KEY, "home_team", "away_team", "fthg", "ftag")
        .distinct()
    )

    # Pre-aggregate to one row per team and season, since the cube quadruples its input. Each game
    # is attributed to its home team; away rows only contribute to the distinct team count.
    is_home = F.col("venue") == "home"
    home_goals = F.col("fthg")
    away_goals = F.col("ftag")
    team_seasons = (
        explode_team_sides(results)
        .groupBy(*LEAGUE_SEASON_KEY, F.col("league").alias("team_league"), "team")
        .agg(
            F.count_if(is_home).alias("hosted"),
            F.count_if(is_home & (home_goals > away_goals)).alias("home_wins"),
            F.count_if(is_home & (home_goals == away_goals)).alias("draws"),
            F.count_if(is_home & (home_goals < away_goals)).alias("away_wins"),
            F.sum(F.when(is_home, home_goals)).alias("home_goals"),
            F.sum(F.when(is_home, away_goals)).alias("away_goals"),
        )
    )

    game_count = F.sum("hosted")
    metrics = {
        "games": game_count,
        "teams": F.count_distinct("team_league", "team"),
        "home_win_pct": 100 * F.sum("home_wins") / game_count,
        "draw_pct": 100 * F.sum("draws") / game_count,
        "away_win_pct": 100 * F.sum("away_wins") / game_count,
        "goals_per_game": (F.sum("home_goals") + F.sum("away_goals")) / game_count,
        "home_edge": (F.sum("home_goals") - F.sum("away_goals")) / game_count,
    }
    grain = F.get(
        F.lit(["league_season", "league", "season", "total"]),
        F.grouping_id().cast("int"),
    )
    return (
        team_seasons.cube(*LEAGUE_SEASON_KEY)
        .agg(
            grain.alias("grain"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .fillna("*", LEAGUE_SEASON_KEY)
        .select("grain", *LEAGUE_SEASON_KEY, *metrics)
    )


def season_over_season(spark: SparkSession, data: Source) -> DataFrame:
    """Identify teams that joined, stayed in or left each league, and compare their points and goals.

    Each season is compared with the league's previous season in the data, even across a gap.
    Input rows are deduplicated.
    """
    team_games = read_table(spark, data, "team_games")

    team_averages = (
        team_games.select(*TEAM_SEASON_KEY, "match_day", "res", "gs")
        .distinct()
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.avg("res").alias("points"), F.avg("gs").alias("scored"))
    )
    season_window = Window.partitionBy("league").orderBy("season")
    adjacent_seasons = (
        team_games.select(*LEAGUE_SEASON_KEY)
        .distinct()
        .withColumns(
            {
                "before": F.lag("season").over(season_window),
                "after": F.lead("season").over(season_window),
            }
        )
    )

    # Each row is used twice: as the current values for its season and the previous values for the next.
    comparisons = [
        F.struct(
            F.col(curr).alias("season"),
            F.col(prev).alias("previous_season"),
            F.lit(flag).alias("is_current"),
        )
        for curr, prev, flag in (("season", "before", True), ("after", "season", False))
    ]
    is_current = F.col("is_current")
    is_previous = ~F.col("is_current")
    movement = (
        F.when(F.every(is_current), "joined")
        .when(F.every(is_previous), "left")
        .otherwise("stayed")
    )
    return (
        salted_join(team_averages, adjacent_seasons, LEAGUE_SEASON_KEY, "team")
        .select("league", "team", "points", "scored", F.inline(F.array(*comparisons)))
        .filter(F.col("season").isNotNull() & F.col("previous_season").isNotNull())
        .groupBy(*TEAM_SEASON_KEY, "previous_season")
        .agg(
            movement.alias("movement"),
            F.max(F.when(is_current, F.col("points"))).alias("points_per_game"),
            F.max(F.when(is_previous, F.col("points"))).alias(
                "previous_points_per_game"
            ),
            F.max(F.when(is_current, F.col("scored"))).alias("scored_per_game"),
            F.max(F.when(is_previous, F.col("scored"))).alias(
                "previous_scored_per_game"
            ),
        )
    )


def shot_and_corner_effect(spark: SparkSession, data: Source) -> DataFrame:
    """Regress goals separately on shots on target and on corners for each league and season.

    ``slope`` is the least-squares estimate of goals per additional shot or corner. It is null if the
    metric is constant; ``correlation`` is null if either variable is. Input rows are deduplicated.
    """
    team_games = read_table(spark, data, "team_games")

    observations = (
        team_games.filter(F.col("gs") >= 0)
        .withColumnsRenamed({"st": "shots_on_target", "c": "corners"})
        .select(*TEAM_SEASON_KEY, "match_day", "gs", "shots_on_target", "corners")
        .distinct()
        .unpivot(
            [*LEAGUE_SEASON_KEY, "gs"],
            ["shots_on_target", "corners"],
            "metric",
            "units",
        )
        .filter(F.col("units") >= 0)
    )
    # Detect constant columns with min/max, since merging partial moments can leave a tiny nonzero variance.
    covariance = F.covar_pop("units", "gs")
    variance = {
        name: F.when(F.min(name) < F.max(name), F.var_pop(name))
        for name in ("units", "gs")
    }
    regression_stats = observations.groupBy(*LEAGUE_SEASON_KEY, "metric").agg(
        F.count("*").alias("team_rows"),
        F.avg("units").alias("metric_mean"),
        F.try_divide(F.sum("gs"), F.sum("units")).alias("goals_per_unit"),
        (covariance / variance["units"]).alias("slope"),
        (covariance / F.sqrt(variance["units"] * variance["gs"])).alias("correlation"),
    )
    return regression_stats.withColumns(
        {
            name: F.when(F.abs(name) <= EPSILON, 0.0).otherwise(F.col(name))
            for name in ("slope", "correlation")
        }
    )


def approx_coverage_counts(spark: SparkSession, data: Source) -> DataFrame:
    """Estimate distinct games, teams and pairings per season, plus cumulative team and pairing counts.

    Builds per-season HyperLogLog sketches in a single pass, so only the sketches are shuffled.
    Sketches merge losslessly, so the cumulative counts need no second pass.
    """
    games = read_table(spark, data, "game_statistics")

    pairing_hash = F.xxhash64(
        "league",
        F.least("home_team", "away_team"),
        F.greatest("home_team", "away_team"),
    )
    sketches = games.groupBy("season").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("game_id", SKETCH_BITS)).alias("games"),
        F.hll_union(
            F.hll_sketch_agg(F.xxhash64("league", "home_team"), SKETCH_BITS),
            F.hll_sketch_agg(F.xxhash64("league", "away_team"), SKETCH_BITS),
        ).alias("teams"),
        F.hll_sketch_agg(pairing_hash, SKETCH_BITS).alias("pairings"),
    )

    id_cols = ["season", "row_count", "games"]
    sketch_cols = ["teams", "pairings"]
    cumulative_window = Window.partitionBy("subject").orderBy("season")
    estimates = sketches.unpivot(id_cols, sketch_cols, "subject", "sketch").withColumns(
        {
            "in_season": F.hll_sketch_estimate("sketch"),
            "so_far": F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ),
        }
    )
    return estimates.groupBy(*id_cols).agg(
        *[
            F.max(F.when(F.col("subject") == sketch_col, F.col(estimate_col))).alias(
                f"{sketch_col}{suffix}"
            )
            for estimate_col, suffix in (("in_season", ""), ("so_far", "_so_far"))
            for sketch_col in sketch_cols
        ]
    )
