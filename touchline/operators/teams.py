"""Team page datasets: season summaries, recent form, match-day series and chart request results.

Win, draw and loss counts include duplicate rows, matching the dashboard. Match-day series are
deduplicated to one data point per match day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.copies import distinct_in_order
from touchline.functions.football import (
    DRAW,
    LEAGUE_SEASON_KEY,
    LOSS,
    RECENT_GAMES,
    TEAM_SEASON_KEY,
    WIN,
    market_outcomes,
    explode_team_sides,
)
from touchline.functions.skew import (
    with_reusable_shuffle,
    highest_first,
    number_rows,
    salted_join,
    with_group_aggregates,
)
from touchline.operators.leagues import (
    get_latest_side_averages,
    get_latest_venue_averages,
    compute_listed_team_averages,
)
from touchline.sources.folders import ensure_checkpoint_dir
from touchline.sources.schemas import (
    CHART_REQUESTS_SCHEMA,
    PREVIOUS_FOUR_COLUMN_PAIRS,
    PREVIOUS_FOUR_COLUMNS,
    VENUE_AVERAGE_COLUMNS,
)
from touchline.sources.tables import FilteredSource, Source, read_table

# Wildcard selector value that matches every team.
ALL_TEAMS = "All"

# Maps dashboard labels for match-day metrics to team_games columns.
SERIES_LABELS = {
    "Points": "pts",
    "Goal Scored": "gscum",
    "Goal Conceded": "gccum",
    "Goal difference": "gd",
    "Form": "form",
}

# Maps dashboard labels for previous-four-game averages to rolling_venue_series metrics.
ROLLING_LABELS = {
    "Average goals scored the 4 last game": "scored",
    "Average goals conceded the 4 last game": "conceded",
    "Average shoots on target the 4 last game": "shots_on_target",
    "Average corners obtained the 4 last game": "corners",
}

# Maps dashboard labels for season goal averages to columns; "at home" is a legacy alias of "home".
AVERAGE_LABELS = {
    "Average goals scored": "scored_per_game",
    "Average goals scored home": "avg_goal_shh",
    "Average goals scored at home": "avg_goal_shh",
    "Average goals scored away": "avg_goal_saa",
    "Average goals conceded": "conceded_per_game",
    "Average goals conceded home": "avg_goal_chh",
    "Average goals conceded at home": "avg_goal_chh",
    "Average goals conceded away": "avg_goal_caa",
}

# Maximum number of duplicates of one row that rolling_venue_series explodes per chunk.
COPIES_PER_PIECE = 10_000

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def summarise_seasons(team_games: DataFrame) -> DataFrame:
    """Return the dashboard ranking, latest totals, outcome counts and mean goals per team and season.

    Teams are ranked by season maxima, as in ``standings``. Totals come from the latest match
    day, even if they are null.
    """
    summaries = team_games.groupBy(*TEAM_SEASON_KEY).agg(
        F.max_by("pts", "match_day").alias("points"),
        F.count_if(F.col("res") == WIN).alias("wins"),
        F.count_if(F.col("res") == DRAW).alias("draws"),
        F.count_if(F.col("res") == LOSS).alias("losses"),
        F.max_by("gscum", "match_day").alias("scored"),
        F.max_by("gccum", "match_day").alias("conceded"),
        F.max_by(F.col("gscum") - F.col("gccum"), "match_day").alias("difference"),
        F.nanvl(F.max_by("form", "match_day"), F.lit(None)).alias("form"),
        F.avg("gs").alias("avg_scored"),
        F.avg("gc").alias("avg_conceded"),
        *[F.max(metric).alias(f"max_{metric}") for metric in ("pts", "gd", "gs", "gc")],
    )
    max_cols = ["max_pts", "max_gd", "max_gs", "max_gc"]
    sort_keys = [*map(highest_first, max_cols), "team"]
    return number_rows(summaries, LEAGUE_SEASON_KEY, sort_keys, "ranking").drop(
        *max_cols
    )


def summarise_recent_games(
    team_games: DataFrame, recent_games: int = RECENT_GAMES
) -> DataFrame:
    """Aggregate outcomes and goals over the latest ``recent_games`` rows per team and season.

    Spark applies the row limit before and after the shuffle, so only a few rows per team are shuffled.
    """
    recency_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy(F.desc("match_day"))
    return (
        team_games.withColumn("age", F.row_number().over(recency_window))
        .filter(F.col("age") <= recent_games)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.count_if(F.col("res") == WIN).alias("wins"),
            F.count_if(F.col("res") == DRAW).alias("draws"),
            F.count_if(F.col("res") == LOSS).alias("losses"),
            F.zeroifnull(F.sum("gs")).alias("scored"),
            F.zeroifnull(F.sum("gc")).alias("conceded"),
            F.bround(F.nanvl(F.max_by("form", "match_day"), F.lit(None)), 3).alias(
                "form"
            ),
        )
    )


def season_outcomes(spark: SparkSession, data: Source) -> DataFrame:
    """Count wins, draws and losses per team and season."""
    team_games = read_table(spark, data, "team_games")
    return team_games.groupBy(*TEAM_SEASON_KEY).agg(
        F.count_if(F.col("res") == WIN).alias("wins"),
        F.count_if(F.col("res") == DRAW).alias("draws"),
        F.count_if(F.col("res") == LOSS).alias("losses"),
    )


def team_season_summary(spark: SparkSession, data: Source) -> DataFrame:
    """Return the team page header: rank, points, outcomes, goals and form per team and season."""
    team_games = read_table(spark, data, "team_games")
    metric_cols = [
        "ranking",
        "points",
        "wins",
        "draws",
        "losses",
        "scored",
        "conceded",
        "difference",
    ]
    return summarise_seasons(team_games).select(
        *TEAM_SEASON_KEY, *metric_cols, F.bround("form", 3).alias("form")
    )


def recent_form(
    spark: SparkSession, data: Source, recent_games: int = RECENT_GAMES
) -> DataFrame:
    """Return outcomes, goals and form over the most recent games per team and season."""
    team_games = read_table(spark, data, "team_games")
    return summarise_recent_games(team_games, recent_games)


def team_overview(
    spark: SparkSession,
    data: Source,
    league: str | None = None,
    season_label: str | None = None,
    team: str | None = None,
) -> DataFrame:
    """Return the team page: rank, points and outcomes, with goals, form, shots and corners by match day.

    Optionally filters by ``league``, ``season_label`` (such as "2023/2024") or ``team``. The team
    filter is applied after ranking, so the rank is still relative to the whole league.
    """
    team_games = read_table(
        spark, FilteredSource(data, league, season_label), "team_games"
    )

    overview = build_team_page(team_games)
    return overview if team is None else overview.filter(F.col("team") == team)


def build_team_page(team_games: DataFrame) -> DataFrame:
    """Return one row per team and match day, joined with the team's season summary."""
    summary_cols = ["ranking", "points", "wins", "draws", "losses"]
    series_cols = ["match_day", "gscum", "gccum", "gd", "form", "st", "c"]
    return (
        distinct_in_order(
            team_games.select(*TEAM_SEASON_KEY, *series_cols),
            Window.partitionBy(*TEAM_SEASON_KEY).orderBy(*series_cols),
        )
        .join(
            summarise_seasons(team_games).select(*TEAM_SEASON_KEY, *summary_cols),
            TEAM_SEASON_KEY,
        )
        .select(
            *TEAM_SEASON_KEY,
            "match_day",
            *summary_cols,
            F.col("gscum").alias("scored"),
            F.col("gccum").alias("conceded"),
            F.col("gd").alias("difference"),
            F.nanvl("form", F.lit(None)).alias("form"),
            F.col("st").alias("shots_on_target"),
            F.col("c").alias("corners"),
        )
    )


def fixture_team_profile(
    spark: SparkSession,
    data: Source,
    league: str | None = None,
    season_label: str | None = None,
) -> DataFrame:
    """Return the full profile per team and season: rank, totals, last four games and venue averages."""
    source = FilteredSource(data, league, season_label)
    team_games = read_table(spark, source, "team_games")
    sides = read_table(spark, source, "game_sides")

    metric_cols = ["wins", "draws", "losses", "scored", "conceded"]
    recent_totals = summarise_recent_games(team_games).select(
        *TEAM_SEASON_KEY,
        *[F.col(metric).alias(f"recent_{metric}") for metric in metric_cols],
    )
    return (
        summarise_seasons(team_games)
        .join(recent_totals, TEAM_SEASON_KEY)
        .join(get_latest_side_averages(sides), TEAM_SEASON_KEY, "left")
        .select(
            *TEAM_SEASON_KEY,
            "ranking",
            "points",
            *metric_cols,
            "difference",
            F.bround("form", 3).alias("form"),
            "avg_scored",
            "avg_conceded",
            *[f"recent_{metric}" for metric in metric_cols],
            *[F.bround(column, 3).alias(column) for column in VENUE_AVERAGE_COLUMNS],
        )
    )


def team_match_series(spark: SparkSession, data: Source) -> DataFrame:
    """Return the team page's six series in long format: one row per team, match day and metric."""
    team_games = read_table(spark, data, "team_games")

    column_to_metric = {
        "gscum": "scored",
        "gccum": "conceded",
        "gd": "difference",
        "form": "form",
        "st": "shots_on_target",
        "c": "corners",
    }
    id_cols = [*TEAM_SEASON_KEY, "match_day"]
    return (
        team_games.select(
            *id_cols,
            *[
                F.col(column).alias(metric)
                for column, metric in column_to_metric.items()
            ],
        )
        .distinct()
        .unpivot(id_cols, list(column_to_metric.values()), "metric", "metric_value")
        .replace(float("nan"), None, ["metric_value"])
    )


def metric_series(
    spark: SparkSession,
    data: Source,
    stats: Sequence[str] = tuple(SERIES_LABELS),
    teams: Sequence[str] = (ALL_TEAMS,),
) -> DataFrame:
    """Return the compare-teams series: labelled metrics by match day, optionally filtered by team."""
    team_games = read_table(spark, data, "team_games")
    if ALL_TEAMS not in teams:
        team_games = team_games.filter(F.col("team").isin(list(teams)))

    id_cols = [*TEAM_SEASON_KEY, "match_day"]
    return (
        team_games.select(
            *id_cols,
            *[F.col(SERIES_LABELS[stat]).cast("double").alias(stat) for stat in stats],
        )
        .distinct()
        .unpivot(id_cols, list(stats), "stat", "metric_value")
        .replace(float("nan"), None, ["metric_value"])
    )


def rolling_venue_series(
    spark: SparkSession,
    data: Source,
    stats: Sequence[str] = tuple(ROLLING_LABELS),
    season_label: str | None = None,
    teams: Sequence[str] = (ALL_TEAMS,),
) -> DataFrame:
    """Return rolling averages over the previous four games, optionally filtered by season and team."""
    games = read_table(spark, data, "game_statistics")
    if season_label is not None:
        games = games.filter(F.col("season") == season_label.split("/")[-1])
    if ALL_TEAMS not in teams:
        games = games.filter(
            F.col("home_team").isin(list(teams)) | F.col("away_team").isin(list(teams))
        )

    series = build_previous_four_series(games, [ROLLING_LABELS[stat] for stat in stats])
    return (
        series if ALL_TEAMS in teams else series.filter(F.col("team").isin(list(teams)))
    )


def build_previous_four_series(games: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Build a series of previous-four-game averages per team and metric, across home and away games.

    The averages start at a team's fifth game, so each series' non-null values are numbered
    5, 6, 7, ... Duplicate rows each produce their own data point.
    """
    # Collapse duplicates into one row with a count so they can't skew the window partitions.
    deduplicated = (
        games.replace(float("nan"), None, PREVIOUS_FOUR_COLUMNS)
        .groupBy(
            "game_id",
            *LEAGUE_SEASON_KEY,
            "game_number",
            "home_team",
            "away_team",
            *PREVIOUS_FOUR_COLUMNS,
        )
        .agg(F.count("*").alias("copies"))
    )
    preceding_window = (
        Window.partitionBy(*TEAM_SEASON_KEY)
        .orderBy("game_number", "game_id", F.col("venue") == "away")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_copies = F.col("copies")
    sides = explode_team_sides(deduplicated, **PREVIOUS_FOUR_COLUMN_PAIRS).withColumns(
        {
            f"{metric}_before": F.sum(F.when(F.col(metric).isNotNull(), n_copies)).over(
                preceding_window
            )
            for metric in metrics
        }
    )

    # Split the duplicates into chunks and repartition before exploding them back into rows.
    chunk_start = F.col("first_copy")
    chunk_end = F.least(chunk_start + COPIES_PER_PIECE, n_copies) - 1
    sides = (
        sides.withColumn(
            "first_copy",
            F.explode(F.sequence(F.lit(0), n_copies - 1, F.lit(COPIES_PER_PIECE))),
        )
        .repartition(
            int(games.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "game_id",
            "first_copy",
        )
        .withColumn("copy", F.explode(F.sequence(chunk_start, chunk_end)))
    )
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            (RECENT_GAMES + 1 + F.zeroifnull(f"{metric}_before") + F.col("copy")).alias(
                "match_day"
            ),
            "game_id",
            "venue",
            F.col(metric).alias("metric_value"),
        )
        for metric in metrics
    ]
    return sides.select(*TEAM_SEASON_KEY, F.inline(F.array(*metric_structs))).filter(
        F.col("metric_value").isNotNull()
    )


def team_streaks(spark: SparkSession, data: Source) -> DataFrame:
    """Return each team's longest and current winning, unbeaten, losing and goal-market streaks.

    A missing match day, or a condition that evaluates to null, ends a streak. Ties for the
    longest streak resolve to the earliest.
    """
    team_games = read_table(spark, data, "team_games")

    outcome_conditions = market_outcomes("gs", "gc")
    streak_conditions = {
        "won": F.col("res") == WIN,
        "unbeaten": F.col("res").isin(WIN, DRAW),
        "lost": F.col("res") == LOSS,
        "clean_sheet": F.col("gc") == 0,
        "both_score": outcome_conditions["both_score"],
        "over_2_5": outcome_conditions["over_2_5"],
    }
    day = F.col("match_day")
    team_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy(day)
    cumulative_window = team_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    # Gaps and islands, with one sort shared by all six streaks. A matching row starts a streak unless
    # the previous match day also matched; streak length is measured from the most recent start.
    starts, lengths = {}, {}
    for streak, condition in streak_conditions.items():
        is_continuation = (
            F.lag(F.when(condition, day)).over(team_window).eqNullSafe(day - 1)
        )
        starts[f"{streak}_opened"] = F.when(condition & ~is_continuation, day)
        lengths[streak] = F.when(
            condition, day - F.max(f"{streak}_opened").over(cumulative_window) + 1
        ).otherwise(0)
    streak_lengths = (
        team_games.select(*TEAM_SEASON_KEY, day, "res", "gs", "gc")
        .distinct()
        .withColumns(starts)
        .withColumns(lengths)
    )

    streak_structs = []
    for streak in streak_conditions:
        length = F.col(streak)
        longest_then_earliest = F.when(length > 0, F.struct(length, -day))
        streak_structs.append(
            F.struct(
                F.lit(streak).alias("streak"),
                F.max(length).alias("longest_run"),
                F.max_by(day - length + 1, longest_then_earliest).alias("longest_from"),
                F.max_by(length, day).alias("current_run"),
            )
        )
    summaries = streak_lengths.groupBy(*TEAM_SEASON_KEY).agg(
        F.array(*streak_structs).alias("records")
    )
    return summaries.select(*TEAM_SEASON_KEY, F.inline("records"))


def approx_metric_bands(spark: SparkSession, data: Source) -> DataFrame:
    """Return percentile bands of points, goals and form by match day, as a baseline for comparing teams.

    Counts, minima and maxima are exact. Quantiles are approximated with mergeable sketches, which
    avoids shuffling all of a match day's values to one task.
    """
    team_games = read_table(spark, data, "team_games")

    band_structs = []
    for metric in SERIES_LABELS.values():
        value = F.nanvl(F.col(metric).cast("double"), F.lit(None))
        quantiles = F.percentile_approx(value, [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
        band_structs.append(
            F.struct(
                F.lit(metric).alias("metric"),
                "match_day",
                F.count(value).alias("value_count"),
                F.min(value).alias("lowest"),
                quantiles[0].alias("p10"),
                quantiles[1].alias("p50"),
                quantiles[2].alias("p90"),
                F.max(value).alias("highest"),
            )
        )
    return (
        team_games.groupBy("match_day")
        .agg(F.array(*band_structs).alias("bands"))
        .select(F.inline("bands"))
        .filter(F.col("value_count") > 0)
    )


def join_requested_teams(requests: DataFrame, teams: DataFrame) -> DataFrame:
    """Join each row of ``teams`` (one per team and season) to every request that selects it.

    Adds ``request_id`` and ``stat``. Requests must have a ``season`` column, the part of the season
    label after the slash. A request's teams are deduplicated, and "All" is a wildcard. Malformed
    requests match no rows.

    Named teams are joined on team name. An "All" request has only league and season as its join
    key, which would send a large league to one task, so that join is salted.
    """
    request_cols = ["request_id", "stat", *LEAGUE_SEASON_KEY]
    teams = with_reusable_shuffle(teams)
    is_wildcard = F.array_contains("teams", ALL_TEAMS).eqNullSafe(True)

    named_teams = requests.filter(~is_wildcard).select(
        *request_cols, F.explode(F.array_distinct("teams")).alias("team")
    )
    wildcard_matches = salted_join(
        teams,
        requests.filter(is_wildcard).select(*request_cols),
        LEAGUE_SEASON_KEY,
        "team",
    )
    return teams.join(named_teams, TEAM_SEASON_KEY).unionByName(wildcard_matches)


def compare_teams(spark: SparkSession, data: Source) -> DataFrame:
    """Return the compare-teams data for each request: its metric by match day for the requested teams."""
    requests = read_table(spark, data, "chart_requests")
    team_games = read_table(spark, data, "team_games")

    stat = F.col("stat")
    requests = requests.filter(stat.isin(*SERIES_LABELS)).withColumn(
        "season", F.get(F.split("season_label", "/"), 1)
    )
    team_games = team_games.join(
        requests.select(*LEAGUE_SEASON_KEY), LEAGUE_SEASON_KEY, "left_semi"
    )
    requested = join_requested_teams(
        requests, team_games.select(*TEAM_SEASON_KEY).distinct()
    )
    match_days = team_games.select(
        *TEAM_SEASON_KEY, "match_day", *SERIES_LABELS.values()
    ).distinct()
    value = F.coalesce(
        *[
            F.when(stat == label, F.col(column))
            for label, column in SERIES_LABELS.items()
        ]
    )
    return match_days.join(requested, TEAM_SEASON_KEY).select(
        "request_id",
        *LEAGUE_SEASON_KEY,
        "stat",
        "team",
        "match_day",
        F.nanvl(value, F.lit(None)).alias("metric_value"),
    )


def compare_rolling_averages(
    spark: SparkSession,
    data: Source,
    league: str | None = None,
    season_label: str | None = None,
    teams: Sequence[str] = (ALL_TEAMS,),
) -> DataFrame:
    """Return the previous-four-game averages of all four metrics for each request's teams and season.

    If ``league`` and ``season_label`` are given, runs one ad hoc request for ``teams`` instead, with id 0.
    """
    games = read_table(spark, data, "game_statistics")
    if (league is None) != (season_label is None):
        raise ValueError("Give both a league and a season_label, or neither.")
    if league is None:
        requests = read_table(spark, data, "chart_requests")
    else:
        requests = spark.createDataFrame(
            [(0, league, season_label, None, list(teams))], CHART_REQUESTS_SCHEMA
        )
        games = games.filter(F.col("league") == league)

    requests = requests.withColumn("season", F.get(F.split("season_label", "/"), 1))
    games = games.join(
        requests.select(*LEAGUE_SEASON_KEY), LEAGUE_SEASON_KEY, "left_semi"
    )
    requested = join_requested_teams(
        requests, explode_team_sides(games).select(*TEAM_SEASON_KEY).distinct()
    )
    return (
        build_previous_four_series(games, list(PREVIOUS_FOUR_COLUMN_PAIRS))
        .join(requested, TEAM_SEASON_KEY)
        .select("request_id", "team", "metric", "match_day", "game_id", "metric_value")
    )


def either_side_games(spark: SparkSession, data: Source) -> DataFrame:
    """For each request, return the season's games in which a requested team plays at home or away."""
    requests = read_table(spark, data, "chart_requests")
    games = read_table(spark, data, "game_statistics")

    requests = requests.withColumn("season", F.get(F.split("season_label", "/"), 1))
    games = games.join(
        requests.select(*LEAGUE_SEASON_KEY), LEAGUE_SEASON_KEY, "left_semi"
    )
    game_cols = [
        "game_id",
        "game_number",
        "game_date",
        "home_team",
        "away_team",
        "fthg",
        "ftag",
    ]
    requested = join_requested_teams(
        requests, explode_team_sides(games).select(*TEAM_SEASON_KEY).distinct()
    )
    sides = explode_team_sides(
        games.select(*LEAGUE_SEASON_KEY, *game_cols).distinct()
    ).join(requested, TEAM_SEASON_KEY)
    is_home = F.col("venue") == "home"
    requested_side = (
        F.when(F.every(is_home), "home")
        .when(F.every(~is_home), "away")
        .otherwise("both")
    )
    return sides.groupBy("request_id", *game_cols).agg(
        requested_side.alias("chosen_side")
    )


def resolve_metric_requests(spark: SparkSession, data: Source) -> DataFrame:
    """Resolve goal-average requests, returning each requested team's value and the league mean.

    The mean covers all teams listed on the league page, whether requested or not.
    """
    requests = read_table(spark, data, "chart_requests")
    team_games = read_table(spark, data, "team_games")
    games = read_table(spark, data, "game_statistics")

    ensure_checkpoint_dir(spark)
    teams = compute_listed_team_averages(team_games).join(
        get_latest_venue_averages(games), TEAM_SEASON_KEY, "left"
    )
    mean_aggs = {
        f"league_{column}": ("mean", column) for column in AVERAGE_LABELS.values()
    }
    teams = with_group_aggregates(
        teams, LEAGUE_SEASON_KEY, "team", **mean_aggs
    ).checkpoint()

    stat_cases = [
        (F.col("stat") == label, column) for label, column in AVERAGE_LABELS.items()
    ]
    value = F.coalesce(
        *[F.when(condition, F.col(column)) for condition, column in stat_cases]
    )
    league_mean = F.coalesce(
        *[
            F.when(condition, F.col(f"league_{column}"))
            for condition, column in stat_cases
        ]
    )
    requests = requests.withColumn("season", F.get(F.split("season_label", "/"), 1))
    return join_requested_teams(
        requests.filter(F.col("stat").isin(*AVERAGE_LABELS)), teams
    ).select(
        "request_id",
        "stat",
        "team",
        value.alias("metric_value"),
        league_mean.alias("league_mean"),
    )
