"""League standings: dashboard rankings, alternative ranking rules, historical tables and projections.

Each table is computed for all leagues at once. Rankings start at 1 with no gaps or ties; the team
name, compared by code point, is the final tie-breaker.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.football import (
    CURRENT_SEASON,
    DRAW,
    LEAGUE_SEASON_KEY,
    LOSS,
    PAIRING_KEY,
    TEAM_SEASON_KEY,
    WIN,
    has_result,
    market_outcomes,
    points_for,
    explode_team_sides,
)
from touchline.functions.skew import (
    highest_first,
    number_rows,
    salted_join,
    with_group_aggregates,
)
from touchline.sources.folders import ensure_checkpoint_dir
from touchline.sources.tables import FilteredSource, Source, read_table

RESULT_COLUMNS = [
    "game_id",
    "league",
    "season",
    "home_team",
    "away_team",
    "fthg",
    "ftag",
]

# Number of Monte Carlo runs in season_simulation, which limits a probability's standard error to
# half a percentage point, and the approximate number of teams simulated per task.
NUM_SIMULATIONS = 10_000
SIMULATED_TEAMS = 250

# Maximum number of a league's buckets to which one task replicates a histogram row.
COPIES_PER_TASK = 256


def standings(
    spark: SparkSession,
    data: Source,
    league: str | None = None,
    season_label: str | None = None,
) -> DataFrame:
    """Return league tables ranked by each team's season maxima, matching the dashboard.

    Points, goal difference and single-game goals scored and conceded are each aggregated with
    an independent max, so a points deduction doesn't lower a team's rank. See ``standings_latest``
    for the conventional table. Passing a ``league`` or a ``season_label`` such as "2023/2024" reads
    only the matching rows.
    """
    team_games = read_table(
        spark, FilteredSource(data, league, season_label), "team_games"
    )

    season_maxima = team_games.groupBy(*TEAM_SEASON_KEY).agg(
        F.max("pts").alias("max_pts"),
        F.max("gd").alias("max_gd"),
        F.max("gs").alias("max_gs"),
        F.max("gc").alias("max_gc"),
    )
    metric_cols = ["max_pts", "max_gd", "max_gs", "max_gc"]
    ranked = number_rows(
        season_maxima,
        LEAGUE_SEASON_KEY,
        [*map(highest_first, metric_cols), "team"],
        "ranking",
    )
    return ranked.select(*TEAM_SEASON_KEY, "ranking", *metric_cols)


def standings_latest(
    spark: SparkSession,
    data: Source,
    league: str | None = None,
    season_label: str | None = None,
) -> DataFrame:
    """Return conventional league tables, using the running totals from each team's latest match day."""
    team_games = read_table(
        spark, FilteredSource(data, league, season_label), "team_games"
    )

    latest_totals = team_games.groupBy(*TEAM_SEASON_KEY).agg(
        F.max("match_day").alias("match_day"),
        F.max_by("pts", "match_day").alias("points"),
        F.max_by("gd", "match_day").alias("difference"),
        F.max_by("gscum", "match_day").alias("scored"),
        F.max_by("gccum", "match_day").alias("conceded"),
        F.nanvl(F.max_by("form", "match_day"), F.lit(None)).alias("form"),
    )
    sort_keys = [*map(highest_first, ["points", "difference", "scored"]), "team"]
    return number_rows(latest_totals, LEAGUE_SEASON_KEY, sort_keys, "ranking").select(
        *TEAM_SEASON_KEY,
        "ranking",
        "match_day",
        "points",
        "difference",
        "scored",
        "conceded",
        "form",
    )


def standings_by_match_day(spark: SparkSession, data: Source) -> DataFrame:
    """Return the league table after each match day, with each team's rank change since the previous one.

    A team's totals are forward-filled for league match days on which it has no row.
    """
    team_games = read_table(spark, data, "team_games")

    # A league's match days may have gaps, so index them consecutively to forward-fill over a range.
    league_season_window = Window.partitionBy(*LEAGUE_SEASON_KEY)
    calendar = (
        team_games.select(*LEAGUE_SEASON_KEY, "match_day")
        .distinct()
        .withColumn(
            "step", F.row_number().over(league_season_window.orderBy("match_day"))
        )
        .withColumn("last_step", F.max("step").over(league_season_window))
    )

    # Forward-fill each row to every step before the team's next row.
    team_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy("step")
    metric_cols = ["points", "difference", "scored"]
    totals = (
        team_games.withColumnsRenamed(
            {"pts": "points", "gd": "difference", "gscum": "scored"}
        )
        .select(*TEAM_SEASON_KEY, "match_day", *metric_cols)
        .distinct()
    )
    filled = (
        salted_join(totals, calendar, [*LEAGUE_SEASON_KEY, "match_day"], "team")
        .withColumn(
            "until", F.coalesce(F.lead("step").over(team_window) - 1, "last_step")
        )
        .select(
            *TEAM_SEASON_KEY,
            "match_day",
            *metric_cols,
            F.explode(F.sequence("step", "until")).alias("step"),
        )
    )

    # Every step has at least one original row, so its match day is the maximum match_day in the step.
    sort_keys = [*map(highest_first, metric_cols), "team"]
    return number_rows(
        filled,
        [*LEAGUE_SEASON_KEY, "step"],
        sort_keys,
        "ranking",
        table_day=("max", "match_day"),
    ).select(
        *LEAGUE_SEASON_KEY,
        F.col("table_day").alias("match_day"),
        "team",
        "ranking",
        *metric_cols,
        (F.lag("ranking").over(team_window) - F.col("ranking")).alias("places_gained"),
    )


def home_away_tables(spark: SparkSession, data: Source) -> DataFrame:
    """Return separate league tables for home and away games."""
    games = read_table(spark, data, "game_statistics")
    results = games.filter(has_result()).select(*RESULT_COLUMNS).distinct()

    venue_totals = (
        explode_team_sides(results)
        .groupBy(*LEAGUE_SEASON_KEY, "venue", "team")
        .agg(
            F.count("*").alias("games"),
            F.count_if(F.col("points") == WIN).alias("wins"),
            F.count_if(F.col("points") == DRAW).alias("draws"),
            F.count_if(F.col("points") == LOSS).alias("losses"),
            F.sum("scored").alias("scored"),
            F.sum("conceded").alias("conceded"),
            F.sum("points").alias("points"),
        )
    )
    sort_keys = [
        *map(highest_first, ["points", F.col("scored") - F.col("conceded"), "scored"]),
        "team",
    ]
    metric_cols = ["games", "wins", "draws", "losses", "scored", "conceded", "points"]
    ranked = number_rows(
        venue_totals, [*LEAGUE_SEASON_KEY, "venue"], sort_keys, "ranking"
    )
    return ranked.select(*LEAGUE_SEASON_KEY, "venue", "team", "ranking", *metric_cols)


def standings_head_to_head(spark: SparkSession, data: Source) -> DataFrame:
    """Return league tables that break ties on points using head-to-head results.

    Head-to-head metrics are computed once, across all teams tied on points. Remaining ties are
    broken by overall goal difference, then goals scored.
    """
    games = read_table(spark, data, "game_statistics")
    results = games.filter(has_result()).select(*RESULT_COLUMNS).distinct()

    # Add both teams' season totals to each game to avoid a self-join of tied teams.
    scored = F.col("scored")
    conceded = F.col("conceded")
    opponent_total = F.sum(points_for(conceded, scored)).over(
        Window.partitionBy(*LEAGUE_SEASON_KEY, "opponent")
    )
    is_head_to_head = F.col("total") == F.col("opponent_total")
    totals = (
        explode_team_sides(results)
        .withColumn("opponent_total", opponent_total)
        .withColumn("total", F.sum("points").over(Window.partitionBy(*TEAM_SEASON_KEY)))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.sum("points").alias("points"),
            F.sum(F.when(is_head_to_head, F.col("points")).otherwise(0)).alias(
                "mutual_points"
            ),
            F.sum(F.when(is_head_to_head, scored - conceded).otherwise(0)).alias(
                "mutual_difference"
            ),
            F.sum(scored - conceded).alias("difference"),
            F.sum(scored).alias("scored"),
        )
    )

    tie_breaks = ["mutual_points", "mutual_difference", "difference", "scored"]
    ranked = number_rows(
        totals,
        LEAGUE_SEASON_KEY,
        [*map(highest_first, ["points", *tie_breaks]), "team"],
        "ranking",
    )
    ranked = with_group_aggregates(
        ranked, [*LEAGUE_SEASON_KEY, "points"], "team", level_teams=("sum", F.lit(1))
    )
    return ranked.select(
        *TEAM_SEASON_KEY, "ranking", "points", "level_teams", *tie_breaks
    )


def all_time_table(
    spark: SparkSession, data: Source, current_season: str = CURRENT_SEASON
) -> DataFrame:
    """Return each league's table aggregated over all seasons, with titles and best finishes.

    The current season counts toward the totals, but not toward titles or finishes as it is incomplete.
    """
    games = read_table(spark, data, "game_statistics")
    results = games.filter(has_result()).select(*RESULT_COLUMNS).distinct()

    sum_exprs = [
        F.sum(metric).alias(metric) for metric in ("points", "scored", "conceded")
    ]
    sort_keys = [
        *map(highest_first, ["points", F.col("scored") - F.col("conceded"), "scored"]),
        "team",
    ]
    season_totals = (
        explode_team_sides(results)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.count("*").alias("games"), *sum_exprs)
    )
    season_totals = number_rows(season_totals, LEAGUE_SEASON_KEY, sort_keys, "finish")

    final_rank = F.when(F.col("season") != current_season, F.col("finish"))
    totals = season_totals.groupBy("league", "team").agg(
        F.count("*").alias("seasons"),
        F.sum("games").alias("games"),
        *sum_exprs,
        F.count_if(final_rank == 1).alias("titles"),
        F.min(final_rank).alias("best_finish"),
    )
    metric_cols = [
        "seasons",
        "games",
        "points",
        "scored",
        "conceded",
        "titles",
        "best_finish",
    ]
    return number_rows(totals, ["league"], sort_keys, "ranking").select(
        "league", "team", "ranking", *metric_cols
    )


def remaining_schedule(
    spark: SparkSession, data: Source, current_season: str = CURRENT_SEASON
) -> DataFrame:
    """Return each team's remaining game count and strength of schedule for the current season.

    Strength is the opponents' pooled points per game to date, counting an opponent once per
    remaining game. ``place`` 1 is the league's hardest remaining schedule.
    """
    fixtures = read_table(spark, data, "fixtures")
    team_games = read_table(spark, data, "team_games")
    is_current_season = F.col("season") == current_season

    remaining_games = (
        fixtures.filter(
            is_current_season
            & ~F.col("played")
            & (F.col("home_team") != F.col("away_team"))
        )
        .select("game_id", *PAIRING_KEY)
        .distinct()
    )
    opponents = (
        team_games.filter(
            is_current_season & F.col("pts").isNotNull() & (F.col("match_day") > 0)
        )
        .groupBy("league", F.col("team").alias("opponent"))
        .agg(
            F.max_by("pts", "match_day").alias("points"),
            F.max("match_day").alias("games"),
        )
    )
    schedules = (
        explode_team_sides(remaining_games)
        .join(opponents, ["league", "opponent"], "left")
        .groupBy("league", "team")
        .agg(
            F.count("*").alias("games_left"),
            F.count_if(F.col("venue") == "home").alias("home_games_left"),
            F.count("games").alias("rated_games"),
            (F.sum("points") / F.sum("games")).alias("opponent_points_per_game"),
        )
    )
    return number_rows(
        schedules,
        ["league"],
        [highest_first("opponent_points_per_game"), "team"],
        "place",
    )


def title_race(
    spark: SparkSession, data: Source, current_season: str = CURRENT_SEASON
) -> DataFrame:
    """Return bounds on each team's final rank, and whether it has won or lost the title on points.

    Each team is assumed to win or lose all its remaining games independently of the others, so
    the bounds are conservative and not always attainable.
    """
    team_games = read_table(spark, data, "team_games")
    fixtures = read_table(spark, data, "fixtures")
    is_current_season = F.col("season") == current_season

    remaining_games = (
        fixtures.filter(
            is_current_season
            & ~F.col("played")
            & (F.col("home_team") != F.col("away_team"))
        )
        .select("game_id", *PAIRING_KEY)
        .distinct()
    )
    games_left = (
        explode_team_sides(remaining_games)
        .groupBy("league", "team")
        .agg(F.count("*").alias("games_left"))
    )
    teams = (
        team_games.filter(is_current_season)
        .groupBy("league", "team")
        .agg(
            F.max_by("pts", F.when(F.col("pts").isNotNull(), F.col("match_day"))).alias(
                "points"
            )
        )
        .join(games_left, ["league", "team"], "left")
        .fillna(0, ["points", "games_left"])
        .withColumn("max_points", F.col("points") + WIN * F.col("games_left"))
    )

    # Teams with the same [points, max_points] interval have the same bounds, and a league has few
    # distinct intervals regardless of its size. Unpivot both endpoints into one column, so that
    # a running count in descending order gives the number of teams above each endpoint.
    intervals = teams.groupBy("league", "points", "max_points").agg(
        F.count("*").alias("teams")
    )
    endpoints = intervals.withColumns(
        {"floor": F.col("points"), "ceiling": F.col("max_points")}
    ).unpivot(intervals.columns, ["floor", "ceiling"], "end", "level")
    is_lower_bound = F.col("end") == "floor"
    at_or_above_window = Window.partitionBy("league").orderBy(F.desc("level"))
    above_window = at_or_above_window.rangeBetween(Window.unboundedPreceding, -1)
    rank_bounds = (
        endpoints.withColumns(
            {
                "floors_above": F.sum(F.when(is_lower_bound, F.col("teams"))).over(
                    above_window
                ),
                "ceilings_reaching": F.sum(
                    F.when(~is_lower_bound, F.col("teams"))
                ).over(at_or_above_window),
            }
        )
        .fillna(0, ["floors_above"])
        .groupBy("league", "points", "max_points")
        .agg(
            F.max(F.when(~is_lower_bound, F.col("floors_above") + 1)).alias(
                "best_finish"
            ),
            F.max(F.when(is_lower_bound, F.col("ceilings_reaching"))).alias(
                "worst_finish"
            ),
        )
    )

    title_state = (
        F.when(F.col("worst_finish") == 1, "won")
        .when(F.col("best_finish") > 1, "out")
        .otherwise("open")
    )
    return salted_join(
        teams, rank_bounds, ["league", "points", "max_points"], "team"
    ).select(
        *teams.columns, "best_finish", "worst_finish", title_state.alias("title_state")
    )


def season_projection(
    spark: SparkSession, data: Source, current_season: str = CURRENT_SEASON
) -> DataFrame:
    """Project the current season's final table from points to date and the stored forecasts.

    A remaining game contributes its expected points if it has a valid forecast, and otherwise
    falls back to the team's mean points per game this season.
    """
    team_games = read_table(spark, data, "team_games")
    fixtures = read_table(spark, data, "fixtures")
    probabilities = read_table(spark, data, "poisson_probabilities")
    is_current_season = F.col("season") == current_season

    forecasts = (
        probabilities.groupBy(*PAIRING_KEY)
        .agg(
            *[
                F.min_by(outcome, "forecast_id").alias(outcome)
                for outcome in ("win", "draw", "loose")
            ]
        )
        .filter(
            F.col("win").between(0, 100)
            & F.col("draw").between(0, 100)
            & F.col("loose").between(0, 100)
        )
    )
    remaining_games = (
        fixtures.filter(
            is_current_season
            & ~F.col("played")
            & (F.col("home_team") != F.col("away_team"))
        )
        .select("game_id", *PAIRING_KEY)
        .distinct()
        .join(forecasts, PAIRING_KEY, "left")
    )
    schedules = (
        explode_team_sides(remaining_games, win_chance=("win", "loose"))
        .groupBy("league", "team")
        .agg(
            F.count("*").alias("games_left"),
            F.count("win_chance").alias("forecast_games"),
            F.sum((WIN * F.col("win_chance") + DRAW * F.col("draw")) / 100).alias(
                "forecast_points"
            ),
        )
    )

    fallback_points = (F.col("games_left") - F.col("forecast_games")) * F.col(
        "points_per_game"
    )
    projected = (
        team_games.filter(is_current_season)
        .select("league", "team", "match_day", "pts", "res")
        .distinct()
        .groupBy("league", "team")
        .agg(
            F.max_by("pts", F.when(F.col("pts").isNotNull(), F.col("match_day"))).alias(
                "points"
            ),
            F.avg("res").alias("points_per_game"),
        )
        .join(schedules, ["league", "team"], "left")
        .fillna(0, ["points", "games_left", "forecast_games", "forecast_points"])
        .select(
            "league",
            "team",
            "points",
            "games_left",
            "forecast_games",
            (F.col("points") + F.col("forecast_points") + fallback_points).alias(
                "projected_points"
            ),
        )
    )
    # Round to six decimals so that floating-point summation order can't break a tie.
    sort_keys = [highest_first(F.round("projected_points", 6)), "team"]
    return number_rows(projected, ["league"], sort_keys, "projected_ranking")


def season_simulation(
    spark: SparkSession,
    data: Source,
    current_season: str = CURRENT_SEASON,
    simulations: int = NUM_SIMULATIONS,
) -> DataFrame:
    """Estimate each team's title, top-four and bottom-three probabilities and its mean final rank.

    Runs a Monte Carlo simulation of the remaining games between the season's teams. Each game uses
    its pairing's first stored forecast if valid, and otherwise the league's season-to-date outcome
    counts with add-one smoothing. Teams tied on points share their positions equally.

    Each game's RNG is seeded with its id, so both teams get the same results even in different
    tasks. A league's teams are hashed into buckets, which exchange only a histogram of final
    points for each simulation.
    """
    team_games = read_table(spark, data, "team_games")
    games = read_table(spark, data, "game_statistics")
    fixtures = read_table(spark, data, "fixtures")
    probabilities = read_table(spark, data, "poisson_probabilities")
    is_current_season = F.col("season") == current_season
    outcomes = ["win", "draw", "loose"]
    ensure_checkpoint_dir(spark)

    teams = (
        team_games.filter(is_current_season)
        .groupBy("league", "team")
        .agg(
            F.zeroifnull(
                F.max_by("pts", F.when(F.col("pts").isNotNull(), F.col("match_day")))
            ).alias("points")
        )
    )
    forecasts = (
        probabilities.groupBy(*PAIRING_KEY)
        .agg(F.min_by(F.array(*outcomes), "forecast_id").alias("forecast"))
        .filter(
            F.forall("forecast", lambda percent: percent.between(0, 100))
            & (F.array_max("forecast") > 0)
        )
    )
    outcome_conditions = market_outcomes("fthg", "ftag")
    smoothed_counts = (
        games.filter(is_current_season)
        .select(*RESULT_COLUMNS)
        .distinct()
        .groupBy("league")
        .agg(
            F.array(
                *[1.0 + F.count_if(outcome_conditions[outcome]) for outcome in outcomes]
            ).alias("so_far")
        )
    )
    remaining_games = (
        fixtures.filter(
            is_current_season
            & ~F.col("played")
            & (F.col("home_team") != F.col("away_team"))
        )
        .select("game_id", *PAIRING_KEY)
        .distinct()
        .join(
            teams.withColumnRenamed("team", "home_team"),
            ["league", "home_team"],
            "left_semi",
        )
        .join(
            teams.withColumnRenamed("team", "away_team"),
            ["league", "away_team"],
            "left_semi",
        )
        .join(forecasts, PAIRING_KEY, "left")
        .checkpoint()
    )
    outcome_weights = F.coalesce("forecast", "so_far", F.lit([1.0, 1.0, 1.0])).alias(
        "odds"
    )
    schedules = (
        explode_team_sides(
            salted_join(remaining_games, smoothed_counts, ["league"], "game_id", "left")
        )
        .groupBy("league", "team")
        .agg(
            F.collect_list(F.struct("game_id", "venue", outcome_weights)).alias(
                "run_in"
            )
        )
    )
    teams = teams.join(schedules, ["league", "team"], "left")
    teams = (
        with_group_aggregates(teams, ["league"], "team", n_teams=("sum", F.lit(1)))
        .withColumn("n_pieces", F.ceil(F.col("n_teams") / SIMULATED_TEAMS))
        .withColumn("piece", F.pmod(F.xxhash64("team"), "n_pieces"))
        .withColumn("games_left", F.zeroifnull(F.array_size("run_in")).cast("long"))
        .checkpoint()
    )

    def simulate_final_points(bucket: pa.Table) -> np.ndarray:
        """Return simulated final points as an array of shape (teams, simulations)."""
        points = np.repeat(bucket["points"].to_numpy()[:, None], simulations, axis=1)
        for team_points, schedule in zip(points, bucket["run_in"].to_pylist()):
            for game in schedule or []:
                samples = np.random.default_rng(game["game_id"] % 2**64).random(
                    simulations
                ) * sum(game["odds"])
                home_wins = samples < game["odds"][0]
                away_wins = samples >= sum(game["odds"][:2])
                wins = home_wins if game["venue"] == "home" else away_wins
                team_points += WIN * wins + DRAW * ~(home_wins | away_wins)
        return points

    def build_histogram(bucket: pa.Table) -> pa.Table:
        points = simulate_final_points(bucket)
        totals = np.unique(points)
        bin_indices = np.searchsorted(totals, points) * simulations + np.arange(
            simulations
        )
        counts = np.bincount(
            bin_indices.ravel(), minlength=len(totals) * simulations
        ).reshape(-1, simulations)
        league_cols = {
            name: pa.repeat(bucket[name][0], len(totals))
            for name in ("league", "n_pieces")
        }
        return pa.table(
            {**league_cols, "total": totals, "teams": list(counts.astype(np.int32))}
        )

    def merge_histograms(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            batch["teams"].flatten().to_numpy().reshape(-1, simulations).sum(axis=0)
            for batch in batches
        )
        team_counts = [counts.astype(np.int32)]
        yield pa.record_batch(
            {
                "league": [key[0]],
                "n_pieces": [key[1]],
                "total": [key[2]],
                "teams": team_counts,
            }
        )

    def compute_finish_stats(bucket: pa.Table, histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("total")
        counts = np.stack(histogram["teams"].to_numpy())
        bin_indices = np.searchsorted(
            histogram["total"].to_numpy(), simulate_final_points(bucket)
        )
        n_tied = np.take_along_axis(counts, bin_indices, axis=0)
        n_below = (
            np.take_along_axis(counts.cumsum(axis=0), bin_indices, axis=0) - n_tied
        )
        n_above = counts.sum(axis=0) - n_below - n_tied
        return pa.table(
            {
                **{
                    name: bucket[name]
                    for name in ("league", "team", "points", "games_left")
                },
                "title_chance": 100 * ((1 - n_above) / n_tied).clip(0, 1).mean(axis=1),
                "top_four_chance": 100
                * ((4 - n_above) / n_tied).clip(0, 1).mean(axis=1),
                "bottom_three_chance": 100
                * ((3 - n_below) / n_tied).clip(0, 1).mean(axis=1),
                "mean_finish": (n_above + (n_tied + 1) / 2).mean(axis=1),
            }
        )

    # Each bucket needs its league's full histogram. Replicate the rows in two stages with a shuffle
    # in between, so that the replication itself is distributed across tasks.
    buckets = teams.groupBy("league", "piece")
    schema = "league string, n_pieces long, total long, teams array<int>"
    first_bucket = F.col("first_piece")
    n_buckets = F.col("n_pieces")
    last_bucket = F.least(first_bucket + COPIES_PER_TASK, n_buckets) - 1
    histograms = (
        buckets.applyInArrow(build_histogram, schema)
        .groupBy("league", "n_pieces", "total")
        .applyInArrow(merge_histograms, schema)
        .withColumn(
            "first_piece",
            F.explode(F.sequence(F.lit(0), n_buckets - 1, F.lit(COPIES_PER_TASK))),
        )
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            "league",
            "total",
            "first_piece",
        )
        .withColumn("for_piece", F.explode(F.sequence(first_bucket, last_bucket)))
    )
    return buckets.cogroup(histograms.groupBy("league", "for_piece")).applyInArrow(
        compute_finish_stats,
        "league string, team string, points long, games_left long, "
        "title_chance double, top_four_chance double, bottom_three_chance double, mean_finish double",
    )
