"""Poisson forecast analysis: goodness of fit, backtesting and hyperparameter tuning.

All operators use deduplicated games that have a result. Backtests use running sums over prior
periods, so no data from a game's own period or later leaks into its forecast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.football import (
    CURRENT_SEASON,
    LEAGUE_SEASON_KEY,
    PAIRING_KEY,
    SUGGESTION_MARKETS,
    SUGGESTIONS_SHOWN,
    TYPICAL_AWAY_GOALS,
    TYPICAL_HOME_GOALS,
    has_result,
    market_outcomes,
)
from touchline.functions.poisson import MAX_GOALS, goal_weights, with_market_chances
from touchline.functions.skew import salted_join
from touchline.sources.folders import ensure_checkpoint_dir
from touchline.sources.schemas import FORECAST_MARKETS, STRENGTH_COLUMNS
from touchline.sources.tables import Source, read_table

RESULT_COLUMNS = [
    "game_id",
    "league",
    "season",
    "game_date",
    "home_team",
    "away_team",
    "fthg",
    "ftag",
]

# scoreline_fit groups goal counts at or above this value into one bucket.
GOAL_CAP = 5

# Parameter grid for forecast_model_tuning. Leagues with no past season default to the first value of each.
HALF_LIVES_IN_DAYS = (365, 90, 1460)
SHRINKAGES_IN_GAMES = (8.0, 3.0, 20.0)
LOW_SCORE_RHOS = (0.0, -0.05, -0.12)

# Game weights overflow or underflow a double not far beyond this many half-lives from the current season.
MAX_HALF_LIVES = 900


def scoreline_fit(spark: SparkSession, data: Source) -> DataFrame:
    """Compare observed scoreline counts with those expected under an independent Poisson model.

    Returns the full grid from 0-0 to 5-5 for each league-season, where 5 means five or more.
    Both ``observed`` and ``expected`` sum to the league-season's game count.
    """
    games = read_table(spark, data, "game_statistics")
    results = (
        games.filter(has_result())
        .select("game_id", *LEAGUE_SEASON_KEY, "fthg", "ftag")
        .distinct()
    )

    capped_score = F.array(
        F.least("fthg", F.lit(GOAL_CAP)), F.least("ftag", F.lit(GOAL_CAP))
    )
    season_stats = (
        results.groupBy(*LEAGUE_SEASON_KEY, capped_score.alias("cell"))
        .agg(
            F.count("*").alias("games"),
            F.sum("fthg").alias("fthg"),
            F.sum("ftag").alias("ftag"),
        )
        .groupBy(*LEAGUE_SEASON_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("cell", "games"))).alias(
                "games_by_cell"
            ),
            (F.sum("fthg") / F.sum("games")).alias("home_mean"),
            (F.sum("ftag") / F.sum("games")).alias("away_mean"),
            F.sum("games").alias("games"),
        )
    )

    grid = season_stats
    for side in ("home", "away"):
        mean = F.col(f"{side}_mean")
        probs_below_cap = [
            F.exp(-mean) * weight for weight in goal_weights(mean, GOAL_CAP - 1)
        ]
        goal_probs = F.array(
            *probs_below_cap, F.greatest(1 - sum(probs_below_cap), F.lit(0.0))
        )
        grid = grid.select(
            "*", F.posexplode(goal_probs).alias(f"{side}_goals", f"{side}_chance")
        )
    return grid.select(
        *LEAGUE_SEASON_KEY,
        "home_goals",
        "away_goals",
        F.zeroifnull(
            F.try_element_at("games_by_cell", F.array("home_goals", "away_goals"))
        ).alias("observed"),
        (F.col("games") * F.col("home_chance") * F.col("away_chance")).alias(
            "expected"
        ),
    )


def correct_score_forecast(
    spark: SparkSession,
    data: Source,
    current_season: str = CURRENT_SEASON,
    score_count: int = 3,
) -> DataFrame:
    """Return each pairing's most likely exact scores, with percentage probabilities and fair decimal odds.

    Expected goals use the pairing's first stored strengths and the league's mean goals for the
    current season. Pairings are excluded unless all of these are positive and finite.
    """
    probabilities = read_table(spark, data, "poisson_probabilities")
    games = read_table(spark, data, "game_statistics")

    league_means = (
        games.filter(has_result() & (F.col("season") == current_season))
        .select("game_id", "league", "fthg", "ftag")
        .distinct()
        .groupBy("league")
        .agg(F.avg("fthg").alias("league_home"), F.avg("ftag").alias("league_away"))
        .filter(F.least("league_home", "league_away") > 0)
    )
    # Spark orders NaN above infinity, so the upper bound rejects both.
    is_valid = F.forall(
        F.array(*STRENGTH_COLUMNS),
        lambda strength: (strength > 0) & (strength < float("inf")),
    )
    home_mean = (
        F.col("ht_att_strength") * F.col("at_def_strength") * F.col("league_home")
    )
    away_mean = (
        F.col("at_att_strength") * F.col("ht_def_strength") * F.col("league_away")
    )
    goal_counts = F.lit(list(range(MAX_GOALS + 1)))
    strengths = (
        probabilities.groupBy(*PAIRING_KEY)
        .agg(
            *[
                F.min_by(strength, "forecast_id").alias(strength)
                for strength in STRENGTH_COLUMNS
            ]
        )
        .filter(is_valid)
    )
    pairings = (
        salted_join(strengths, league_means, ["league"], F.struct(*PAIRING_KEY))
        .select(
            *PAIRING_KEY,
            F.transform(
                goal_counts, lambda goals: home_mean**goals / F.factorial(goals)
            ).alias("home_weights"),
            F.transform(
                goal_counts, lambda goals: away_mean**goals / F.factorial(goals)
            ).alias("away_weights"),
        )
        .withColumn(
            "home_total",
            F.aggregate("home_weights", F.lit(0.0), lambda acc, weight: acc + weight),
        )
        .withColumn(
            "away_total",
            F.aggregate("away_weights", F.lit(0.0), lambda acc, weight: acc + weight),
        )
    )

    home_prob = F.col("home_weight") / F.col("home_total")
    away_prob = F.col("away_weight") / F.col("away_total")
    rank_window = Window.partitionBy(*PAIRING_KEY).orderBy(
        F.round("chance", 9).desc(), "home_goals", "away_goals"
    )
    return (
        pairings.select(
            "*", F.posexplode("home_weights").alias("home_goals", "home_weight")
        )
        .select("*", F.posexplode("away_weights").alias("away_goals", "away_weight"))
        .withColumn("chance", 100 * home_prob * away_prob)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= score_count)
        .select(
            *PAIRING_KEY,
            F.col("place").cast("long"),
            "home_goals",
            "away_goals",
            "chance",
        )
        .withColumn("fair_odds", F.try_divide(F.lit(100), "chance"))
    )


def replay_forecasts(results: DataFrame, period: Column) -> DataFrame:
    """Forecast each game using only prior periods of the same league-season.

    Adds the expected goals ``home_mean`` and ``away_mean`` and a probability per market. A
    team's expected goals are its mean goals scored times the opponent's mean goals conceded, each
    at its own venue, divided by the league mean. Games with insufficient history are excluded.

    League totals are pre-aggregated to one row per period, so the league window's size depends
    on the number of periods rather than the number of games.
    """
    results = results.withColumn("period", F.unix_date(period))
    history_window = Window.orderBy("period").rangeBetween(
        Window.unboundedPreceding, -1
    )
    league_window = history_window.partitionBy(*LEAGUE_SEASON_KEY)
    home_window = history_window.partitionBy(*LEAGUE_SEASON_KEY, "home_team")
    away_window = history_window.partitionBy(*LEAGUE_SEASON_KEY, "away_team")

    league_means = (
        results.groupBy(*LEAGUE_SEASON_KEY, "period")
        .agg(
            F.count("*").alias("games"),
            F.sum("fthg").alias("fthg"),
            F.sum("ftag").alias("ftag"),
        )
        .select(
            *LEAGUE_SEASON_KEY,
            "period",
            (
                F.sum("fthg").over(league_window) / F.sum("games").over(league_window)
            ).alias("league_home"),
            (
                F.sum("ftag").over(league_window) / F.sum("games").over(league_window)
            ).alias("league_away"),
        )
        .filter(F.least("league_home", "league_away") > 0)
    )
    team_means = (
        results.withColumn("home_scores", F.avg("fthg").over(home_window))
        .withColumn("home_concedes", F.avg("ftag").over(home_window))
        .withColumn("away_scores", F.avg("ftag").over(away_window))
        .withColumn("away_concedes", F.avg("fthg").over(away_window))
    )
    expected_goals = salted_join(
        team_means, league_means, [*LEAGUE_SEASON_KEY, "period"], "game_id"
    ).select(
        *results.columns,
        (F.col("home_scores") * F.col("away_concedes") / F.col("league_home")).alias(
            "home_mean"
        ),
        (F.col("away_scores") * F.col("home_concedes") / F.col("league_away")).alias(
            "away_mean"
        ),
    )
    return with_market_chances(expected_goals.filter(F.col("home_mean").isNotNull()))


def forecast_backtest(spark: SparkSession, data: Source) -> DataFrame:
    """Forecast each completed game from prior dates and compute its Brier score."""
    games = read_table(spark, data, "game_statistics")
    results = games.filter(has_result()).select(*RESULT_COLUMNS).distinct()

    actual_outcomes = market_outcomes("fthg", "ftag")
    errors = [
        F.col(outcome) - actual_outcomes[outcome].cast("int")
        for outcome in ("win", "draw", "loose")
    ]
    return replay_forecasts(results, F.col("game_date")).select(
        "game_id",
        *LEAGUE_SEASON_KEY,
        "home_mean",
        "away_mean",
        F.col("win").alias("p_home"),
        F.col("draw").alias("p_draw"),
        F.col("loose").alias("p_away"),
        sum(error * error for error in errors).alias("brier"),
    )


def suggestion_backtest(
    spark: SparkSession, data: Source, suggestion_count: int = SUGGESTIONS_SHOWN
) -> DataFrame:
    """Backtest each week's top suggestions and count hits per league, season and market.

    Weeks start on Monday and are forecast from prior weeks. ``expected_hits`` is the sum of the
    predicted probabilities, for comparison with ``hits``.
    """
    games = read_table(spark, data, "game_statistics")
    results = games.filter(has_result()).select(*RESULT_COLUMNS).distinct()

    actual_outcomes = market_outcomes("fthg", "ftag")
    bets = [
        F.struct(
            F.lit(market).alias("market"),
            F.col(market).alias("chance"),
            actual_outcomes[market].alias("hit"),
        )
        for market in SUGGESTION_MARKETS
    ]
    rank_window = Window.partitionBy(*LEAGUE_SEASON_KEY, "period", "market").orderBy(
        F.round("chance", 9).desc(), "game_id"
    )
    return (
        replay_forecasts(results, F.trunc("game_date", "week"))
        .select(*LEAGUE_SEASON_KEY, "period", "game_id", F.inline(F.array(*bets)))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= suggestion_count)
        .groupBy(*LEAGUE_SEASON_KEY, "market")
        .agg(
            F.count("*").alias("picks"),
            F.count_if("hit").alias("hits"),
            F.sum("chance").alias("expected_hits"),
        )
    )


def forecast_model_tuning(
    spark: SparkSession,
    data: Source,
    current_season: str = CURRENT_SEASON,
    half_lives: Sequence[int] = HALF_LIVES_IN_DAYS,
    shrinkages: Sequence[float] = SHRINKAGES_IN_GAMES,
    rhos: Sequence[float] = LOW_SCORE_RHOS,
) -> DataFrame:
    """Grid-search each league's hyperparameters on past seasons, then forecast its unplayed fixtures.

    Tunes the time-decay half-life, the shrinkage (the number of league-average games added to
    each team's history), and the Dixon-Coles low-score correction. Every game before
    ``current_season`` is forecast from prior dates with each parameter combination. The one
    with the lowest mean deviance is then used to forecast unplayed fixtures from all games,
    including the current season's.

    Returns one row per unplayed fixture in the current season, with the selected parameters,
    the tuned and default deviance, expected goals, and a percentage per market. Fails if a
    half-life puts any game more than ``MAX_HALF_LIVES`` half-lives from the current season.
    """
    games = read_table(spark, data, "game_statistics")
    fixtures = read_table(spark, data, "fixtures")
    ensure_checkpoint_dir(spark)

    # A sentinel date sorts unplayed fixtures last, so one pass handles both backtesting and refitting.
    results = games.filter(has_result()).select(*RESULT_COLUMNS).distinct()
    unplayed_fixtures = (
        fixtures.filter((F.col("season") == current_season) & ~F.col("played"))
        .filter(F.col("home_team") != F.col("away_team"))
        .select(
            "game_id",
            "season",
            *PAIRING_KEY,
            F.lit("9999-12-31").cast("date").alias("game_date"),
        )
        .distinct()
    )
    all_games = results.unionByName(unplayed_fixtures, allowMissingColumns=True)
    all_games = _with_weighted_records(
        all_games, half_lives, current_season
    ).checkpoint()

    defaults = {
        "half_life_days": half_lives[0],
        "shrinkage": shrinkages[0],
        "low_score_rho": rhos[0],
    }
    params = F.struct(*defaults)
    default_params = F.struct(
        *[F.lit(value).alias(name) for name, value in defaults.items()]
    )

    home_goals = F.col("fthg")
    away_goals = F.col("ftag")
    rho = F.col("rho")
    home_mean = F.col("home_mean")
    away_mean = F.col("away_mean")
    correction = (
        F.when((home_goals > 1) | (away_goals > 1), 1.0)
        .when(home_goals > away_goals, 1 + away_mean * rho)
        .when(home_goals < away_goals, 1 + home_mean * rho)
        .when(home_goals == 0, 1 - home_mean * away_mean * rho)
        .otherwise(1 - rho)
    )
    deviance = -2 * F.log(correction) + sum(
        2
        * (F.when(goals > 0, goals * F.log(goals / mean)).otherwise(0.0) - goals + mean)
        for goals, mean in ((home_goals, home_mean), (away_goals, away_mean))
    )
    # The exploded grid rows exist only between the scan and the partial aggregate, so they are never shuffled.
    best_params = (
        _expand_parameter_grid(
            all_games.filter(F.col("season") < current_season), shrinkages, rhos
        )
        .groupBy("league", *defaults)
        .agg(F.count("*").alias("games"), F.round(F.avg(deviance), 9).alias("deviance"))
        .groupBy("league")
        .agg(
            F.min_by(
                params, F.struct("deviance", params != default_params, params)
            ).alias("best"),
            F.max("games").alias("replayed_games"),
            F.min("deviance").alias("deviance"),
            F.max(F.when(params == default_params, F.col("deviance"))).alias(
                "default_deviance"
            ),
        )
    )

    forecast_inputs = salted_join(
        all_games.filter(home_goals.isNull()),
        best_params,
        ["league"],
        "game_id",
        "left",
    )
    forecasts = _expand_parameter_grid(forecast_inputs, shrinkages, rhos).filter(
        params == F.coalesce("best", default_params)
    )
    return with_market_chances(forecasts, rho).select(
        "game_id",
        *PAIRING_KEY,
        *defaults,
        F.zeroifnull("replayed_games").alias("replayed_games"),
        "deviance",
        "default_deviance",
        "home_mean",
        "away_mean",
        *[(100 * F.col(market)).alias(market) for market in FORECAST_MARKETS],
    )


def _with_weighted_records(
    games: DataFrame, half_lives: Sequence[int], current_season: str
) -> DataFrame:
    """Add ``records``: time-decayed game and goal totals before each game's date, per half-life.

    Totals cover the league, the home team's home games and the away team's away games. Weights
    grow exponentially with the date, so the decay can be computed with plain running sums.
    Normalizing by the weight of the league's latest prior date restores the unit to games.
    """
    games = games.withColumn(
        "day", F.datediff("game_date", F.lit(f"{current_season}-01-01"))
    )
    history_window = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    weights = {
        days: F.when(
            F.abs("day") <= MAX_HALF_LIVES * days, F.pow(2.0, F.col("day") / days)
        ).when(
            F.col("games") > 0,
            F.raise_error(
                f"A half-life of {days} days is too short for so long a history"
            ),
        )
        for days in half_lives
    }
    metrics = ["games", "fthg", "ftag"]
    partition_keys = {
        "league": ["league"],
        "home": ["league", "home_team"],
        "away": ["league", "away_team"],
    }
    running_sums = {
        scope: {
            f"{scope}_{metric}_{days}": F.sum(weight * F.col(metric)).over(
                history_window.partitionBy(*key)
            )
            for days, weight in weights.items()
            for metric in metrics
        }
        for scope, key in partition_keys.items()
    }
    latest_weights = {
        f"latest_{days}": F.max(weight).over(history_window.partitionBy("league"))
        for days, weight in weights.items()
    }

    games = games.withColumn("games", F.col("fthg").isNotNull().cast("int"))
    league_totals = (
        games.groupBy("league", "day")
        .agg(*[F.sum(metric).alias(metric) for metric in metrics])
        .withColumns(running_sums["league"] | latest_weights)
        .drop(*metrics)
    )
    weighted_totals = [
        F.struct(
            F.lit(days).alias("half_life_days"),
            *[
                F.zeroifnull(
                    F.col(f"{scope}_{metric}_{days}") / F.col(f"latest_{days}")
                ).alias(f"{scope}_{metric}")
                for scope in partition_keys
                for metric in metrics
            ],
        )
        for days in half_lives
    ]
    games = games.withColumns(running_sums["home"]).withColumns(running_sums["away"])
    return salted_join(games, league_totals, ["league", "day"], "game_id").select(
        "game_id",
        "season",
        *PAIRING_KEY,
        "fthg",
        "ftag",
        F.array(*weighted_totals).alias("records"),
    )


def _expand_parameter_grid(
    games: DataFrame, shrinkages: Sequence[float], rhos: Sequence[float]
) -> DataFrame:
    """Explode each game into one row per parameter combination and compute its expected goals."""
    league_home = (F.col("league_fthg") + TYPICAL_HOME_GOALS) / (
        F.col("league_games") + 1
    )
    league_away = (F.col("league_ftag") + TYPICAL_AWAY_GOALS) / (
        F.col("league_games") + 1
    )
    shrinkage = F.col("shrinkage")

    means = {}
    for name, goal_col, league_mean in (
        ("home_mean", "fthg", league_home),
        ("away_mean", "ftag", league_away),
    ):
        home_team_rate = (F.col(f"home_{goal_col}") + shrinkage * league_mean) / (
            F.col("home_games") + shrinkage
        )
        away_team_rate = (F.col(f"away_{goal_col}") + shrinkage * league_mean) / (
            F.col("away_games") + shrinkage
        )
        means[name] = home_team_rate * away_team_rate / league_mean

    # Clamp rho so the correction cannot make a score's probability negative.
    min_rho = -0.9 / F.greatest("home_mean", "away_mean")
    max_rho = 0.9 / F.greatest(F.col("home_mean") * F.col("away_mean"), F.lit(1.0))
    return (
        games.select("*", F.inline("records"))
        .drop("records")
        .withColumn("shrinkage", F.explode(F.lit(list(shrinkages))))
        .withColumns(means)
        .withColumn("low_score_rho", F.explode(F.lit(list(rhos))))
        .withColumn("rho", F.least(F.greatest("low_score_rho", min_rho), max_rho))
    )
