"""ML models for match outcomes, goal markets, expected goals and playing styles.

The three prediction jobs persist their model in ``<output_dir>/model`` and train only if no saved
model exists or ``retrain`` is set. Every run writes ``<output_dir>/predictions``, logs the evaluation
metrics and saves them to ``<output_dir>/scores``. All are versioned directories (see
``touchline.sources.folders``). ``output_dir`` defaults to a new scratch directory on the session's
shared storage.
"""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.football import (
    CURRENT_SEASON,
    PAIRING_KEY,
    TEAM_SEASON_KEY,
    TYPICAL_AWAY_GOALS,
    TYPICAL_HOME_GOALS,
    has_result,
    market_outcomes,
    explode_team_sides,
)
from touchline.functions.skew import salted_join
from touchline.sources.folders import (
    get_current_version_path,
    ensure_checkpoint_dir,
    mark_complete,
    get_next_version_path,
    new_scratch_path,
)
from touchline.sources.schemas import PREVIOUS_FOUR_COLUMNS
from touchline.sources.tables import Source, read_table

logger = logging.getLogger(__name__)

OUTCOMES = ["home", "draw", "away"]
MODELLED_MARKETS = ["both_score", "over_2_5", "over_3_5"]

# Light L2 regularisation keeps coefficients finite when a small training set is perfectly separable.
RIDGE_PENALTY = 1e-3

# Lower bound on predicted probabilities, which keeps the log loss finite.
MIN_PROBABILITY = 1e-6

# The per-season weight decay, and the pseudo-count of goals that shrinks a team's strength towards 1.
# Both were tuned by predicting the second half of past seasons from the first.
SEASON_DECAY = 0.5
PRIOR_GOALS = 12

NUM_STYLE_CLUSTERS = 6
STYLE_MIN_GAMES = 5
STYLE_RESTARTS = 3


def build_game_features(games: DataFrame) -> DataFrame:
    """Return deduplicated results with their eight previous-four averages as a ``features`` vector.

    Games with a missing or non-finite average are dropped.
    """
    is_valid = has_result()
    for feature in PREVIOUS_FOUR_COLUMNS:
        # Spark orders NaN above infinity, so one comparison rejects both.
        is_valid &= F.abs(feature) < float("inf")
    return (
        games.filter(is_valid)
        .select("game_id", "season", "fthg", "ftag", *PREVIOUS_FOUR_COLUMNS)
        .distinct()
        .withColumn("features", array_to_vector(F.array(*PREVIOUS_FOUR_COLUMNS)))
        .drop(*PREVIOUS_FOUR_COLUMNS)
    )


def outcome_model(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    current_season: str = CURRENT_SEASON,
    retrain: bool = False,
) -> DataFrame:
    """Predict home win, draw and away win probabilities for the current season's games.

    Uses a multinomial logistic regression on both teams' previous-four averages, trained on
    earlier seasons. Returns an empty DataFrame if training is needed but there is no training data.
    """
    output_dir = output_dir or new_scratch_path(spark, "outcome_model")
    games = read_table(spark, data, "game_statistics")

    # The label metadata keeps all three classes in the model even if one is absent from the training data.
    label = (
        F.when(F.col("fthg") > F.col("ftag"), 0)
        .when(F.col("fthg") == F.col("ftag"), 1)
        .otherwise(2)
    )
    label_metadata = {"ml_attr": {"type": "nominal", "vals": OUTCOMES}}
    labelled_games = build_game_features(games).select(
        "*", label.alias("label", metadata=label_metadata)
    )

    model_dir = (
        None if retrain else get_current_version_path(spark, f"{output_dir}/model")
    )
    if model_dir is None:
        ensure_checkpoint_dir(spark)
        training = (
            labelled_games.filter(F.col("season") < current_season)
            .select("features", "label")
            .checkpoint()
        )
        if training.isEmpty():
            return spark.createDataFrame(
                [],
                "game_id long, outcome string, p_home double, p_draw double, p_away double",
            )
        model = LogisticRegression(family="multinomial", regParam=RIDGE_PENALTY).fit(
            training
        )
        model_dir = get_next_version_path(spark, f"{output_dir}/model")
        model.save(f"{model_dir}/outcome")
        mark_complete(spark, model_dir)
    else:
        model = LogisticRegressionModel.load(f"{model_dir}/outcome")

    scale = 1 - len(OUTCOMES) * MIN_PROBABILITY
    probabilities = vector_to_array("probability")
    predictions = model.transform(
        labelled_games.filter(F.col("season") == current_season)
    ).select(
        "game_id",
        F.get(F.lit(OUTCOMES), F.col("label")).alias("outcome"),
        *[
            (MIN_PROBABILITY + scale * probabilities[index]).alias(f"p_{name}")
            for index, name in enumerate(OUTCOMES)
        ],
    )
    predictions_dir = get_next_version_path(spark, f"{output_dir}/predictions")
    predictions.write.parquet(predictions_dir)
    predictions = spark.read.parquet(predictions_dir)

    scores_dir = get_next_version_path(spark, f"{output_dir}/scores")
    outcome_probability = F.coalesce(
        *[F.when(F.col("outcome") == name, F.col(f"p_{name}")) for name in OUTCOMES]
    )
    scores = predictions.agg(
        F.count("*").alias("games"),
        F.avg(-F.log(outcome_probability)).alias("log_loss"),
    )
    scores.write.parquet(scores_dir)
    logger.info(
        "Outcome model on season %s: %s",
        current_season,
        spark.read.parquet(scores_dir).first(),
    )
    return predictions


def goal_market_model(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    current_season: str = CURRENT_SEASON,
    retrain: bool = False,
) -> DataFrame:
    """Predict goal market probabilities for the current season's games.

    Uses one logistic regression per market on both teams' previous-four averages, trained on
    earlier seasons. Returns an empty DataFrame if training is needed but there is no training data.
    """
    output_dir = output_dir or new_scratch_path(spark, "goal_market_model")
    games = read_table(spark, data, "game_statistics")
    game_features = build_game_features(games)
    market_labels = market_outcomes("fthg", "ftag")

    model_dir = (
        None if retrain else get_current_version_path(spark, f"{output_dir}/model")
    )
    if model_dir is None:
        ensure_checkpoint_dir(spark)
        training = game_features.filter(F.col("season") < current_season).checkpoint()
        if training.isEmpty():
            return spark.createDataFrame(
                [], "game_id long, market string, happened boolean, probability double"
            )
        model_dir = get_next_version_path(spark, f"{output_dir}/model")
        models = {}
        for market in MODELLED_MARKETS:
            examples = training.select(
                "features", market_labels[market].cast("int").alias("label")
            )
            models[market] = LogisticRegression(
                family="binomial", regParam=RIDGE_PENALTY
            ).fit(examples)
            models[market].save(f"{model_dir}/{market}")
        mark_complete(spark, model_dir)
    else:
        models = {
            market: LogisticRegressionModel.load(f"{model_dir}/{market}")
            for market in MODELLED_MARKETS
        }

    predictions = game_features.filter(F.col("season") == current_season)
    probability = (
        MIN_PROBABILITY + (1 - 2 * MIN_PROBABILITY) * vector_to_array("probability")[1]
    )
    for market, model in models.items():
        predictions = model.transform(predictions).select(
            *predictions.columns, probability.alias(market)
        )
    market_structs = [
        F.struct(
            F.lit(market).alias("market"),
            market_labels[market].alias("happened"),
            F.col(market).alias("probability"),
        )
        for market in MODELLED_MARKETS
    ]
    # The models are trained independently, so enforce P(over 3.5) <= P(over 2.5).
    predictions = predictions.withColumn("over_3_5", F.least("over_3_5", "over_2_5"))
    predictions_dir = get_next_version_path(spark, f"{output_dir}/predictions")
    predictions.select("game_id", F.inline(F.array(*market_structs))).write.parquet(
        predictions_dir
    )
    predictions = spark.read.parquet(predictions_dir)

    scores_dir = get_next_version_path(spark, f"{output_dir}/scores")
    outcome_probability = F.when(F.col("happened"), F.col("probability")).otherwise(
        1 - F.col("probability")
    )
    scores = predictions.groupBy("market").agg(
        F.count("*").alias("games"),
        F.avg(-F.log(outcome_probability)).alias("log_loss"),
    )
    scores.write.parquet(scores_dir)
    logger.info(
        "Market models on season %s: %s",
        current_season,
        spark.read.parquet(scores_dir).collect(),
    )
    return predictions


def expected_goals_model(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    current_season: str = CURRENT_SEASON,
    retrain: bool = False,
) -> DataFrame:
    """Predict home and away goals for every unplayed fixture of the current season.

    A team's expected goals are the product of its league's mean at that venue, its attack strength
    and the opponent's defence strength. The model consists of a league table and a team table,
    fitted on all published games with older seasons down-weighted. Unseen teams default to a
    strength of 1 and unseen leagues to typical goal rates. Later result updates are included in
    the output and used for evaluation, but never for training.
    """
    output_dir = output_dir or new_scratch_path(spark, "expected_goals_model")
    games = read_table(spark, data, "game_statistics")
    fixtures = read_table(spark, data, "fixtures")
    updates = read_table(spark, data, "result_updates")

    model_dir = (
        None if retrain else get_current_version_path(spark, f"{output_dir}/model")
    )
    if model_dir is None:
        model_dir = get_next_version_path(spark, f"{output_dir}/model")
        leagues, teams = _learn_goal_rates(games, current_season)
        leagues.write.parquet(f"{model_dir}/leagues")
        teams.write.parquet(f"{model_dir}/teams")
        mark_complete(spark, model_dir)

    leagues = spark.read.parquet(f"{model_dir}/leagues")
    teams = spark.read.parquet(f"{model_dir}/teams")
    unplayed_fixtures = (
        fixtures.filter((F.col("season") == current_season) & ~F.col("played"))
        .select("game_id", *PAIRING_KEY)
        .distinct()
    )
    default_rates = {"home_base": TYPICAL_HOME_GOALS, "away_base": TYPICAL_AWAY_GOALS}
    unplayed_fixtures = salted_join(
        unplayed_fixtures, leagues, ["league"], "game_id", "left"
    ).fillna(default_rates)
    for side in ("home", "away"):
        side_strengths = teams.withColumnsRenamed(
            {name: f"{side}_{name}" for name in ("team", "attack", "defence")}
        )
        unplayed_fixtures = unplayed_fixtures.join(
            side_strengths, ["league", f"{side}_team"], "left"
        )
        unplayed_fixtures = unplayed_fixtures.fillna(
            1.0, [f"{side}_attack", f"{side}_defence"]
        )

    latest_results = (
        updates.groupBy("game_id")
        .agg(
            *[
                F.max_by(column, "report_id").alias(column)
                for column in ("played", "fthg", "ftag")
            ]
        )
        .filter(F.col("played") & (F.col("fthg") >= 0) & (F.col("ftag") >= 0))
    )
    predictions = unplayed_fixtures.join(latest_results, "game_id", "left").select(
        "game_id",
        *PAIRING_KEY,
        (F.col("home_base") * F.col("home_attack") * F.col("away_defence")).alias(
            "home_expected"
        ),
        (F.col("away_base") * F.col("away_attack") * F.col("home_defence")).alias(
            "away_expected"
        ),
        "fthg",
        "ftag",
    )
    predictions_dir = get_next_version_path(spark, f"{output_dir}/predictions")
    predictions.write.parquet(predictions_dir)
    predictions = spark.read.parquet(predictions_dir)

    scores_dir = get_next_version_path(spark, f"{output_dir}/scores")
    home_error = F.col("home_expected") - F.col("fthg")
    away_error = F.col("away_expected") - F.col("ftag")
    mse = F.avg((home_error**2 + away_error**2) / 2)
    predictions.agg(
        F.count("fthg").alias("games"), mse.alias("mean_squared_error")
    ).write.parquet(scores_dir)
    logger.info(
        "Expected goals on settled fixtures: %s", spark.read.parquet(scores_dir).first()
    )
    return predictions


def _learn_goal_rates(
    games: DataFrame, current_season: str
) -> tuple[DataFrame, DataFrame]:
    """Compute each league's weighted mean goals by venue and each team's relative attack and defence strength."""
    seasons_ago = F.greatest(
        int(current_season) - F.col("season").try_cast("long"), F.lit(0)
    )
    weight = F.col("weight")
    results = (
        games.filter(has_result())
        .select("game_id", "season", *PAIRING_KEY, "fthg", "ftag")
        .distinct()
        .withColumn("weight", F.pow(SEASON_DECAY, seasons_ago))
    )
    home_weight = F.when(F.col("venue") == "home", weight).otherwise(0.0)
    ensure_checkpoint_dir(games.sparkSession)
    team_totals = (
        explode_team_sides(results)
        .groupBy("league", "team")
        .agg(
            F.sum(home_weight).alias("home_games"),
            F.sum(weight - home_weight).alias("away_games"),
            F.sum(home_weight * F.col("scored")).alias("scored_at_home"),
            F.sum(home_weight * F.col("conceded")).alias("conceded_at_home"),
            F.sum(weight * F.col("scored")).alias("scored"),
            F.sum(weight * F.col("conceded")).alias("conceded"),
        )
        .checkpoint()
    )

    league_games = F.sum("home_games") + 1
    leagues = team_totals.groupBy("league").agg(
        ((F.sum("scored_at_home") + TYPICAL_HOME_GOALS) / league_games).alias(
            "home_base"
        ),
        ((F.sum("conceded_at_home") + TYPICAL_AWAY_GOALS) / league_games).alias(
            "away_base"
        ),
    )

    baseline_scored = F.col("home_games") * F.col("home_base") + F.col(
        "away_games"
    ) * F.col("away_base")
    baseline_conceded = F.col("home_games") * F.col("away_base") + F.col(
        "away_games"
    ) * F.col("home_base")
    teams = salted_join(team_totals, leagues, ["league"], "team").select(
        "league",
        "team",
        ((F.col("scored") + PRIOR_GOALS) / (baseline_scored + PRIOR_GOALS)).alias(
            "attack"
        ),
        ((F.col("conceded") + PRIOR_GOALS) / (baseline_conceded + PRIOR_GOALS)).alias(
            "defence"
        ),
    )
    return leagues, teams


def team_style_clusters(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Cluster team-seasons into playing styles by their mean goals, shots on target and corners.

    The four features are standardised and clustered with k-means, keeping the lowest-cost restart.
    Each cluster's centroid, in the original units, and size are written to ``<output_dir>/styles``.
    """
    output_dir = output_dir or new_scratch_path(spark, "team_style_clusters")
    team_games = read_table(spark, data, "team_games")
    ensure_checkpoint_dir(spark)

    features = {
        "avg_scored": "gs",
        "avg_conceded": "gc",
        "avg_shots": "st",
        "avg_corners": "c",
    }
    teams = (
        team_games.select(*TEAM_SEASON_KEY, "match_day", *features.values())
        .dropna()
        .distinct()
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.count("*").alias("games"),
            *[F.avg(column).alias(name) for name, column in features.items()],
        )
        .filter(F.col("games") >= STYLE_MIN_GAMES)
        .drop("games")
        .checkpoint()
    )

    feature_stats = teams.agg(
        *[
            F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
            for name in features
        ]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        # Spark's k-means requires at least two distinct points.
        clustered_teams = teams.withColumn("style", F.lit(0))
    else:
        standardised = [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(features, feature_stats)
        ]
        points = teams.withColumn("features", array_to_vector(F.array(*standardised)))
        models = [
            KMeans(
                k=NUM_STYLE_CLUSTERS,
                predictionCol="style",
                seed=seed,
                maxIter=40,
                tol=0.02,
            ).fit(points)
            for seed in range(STYLE_RESTARTS)
        ]
        clustered_teams = (
            min(models, key=lambda model: model.summary.trainingCost)
            .transform(points)
            .drop("features")
        )

    centroids = clustered_teams.groupBy("style").agg(
        F.count("*").alias("team_seasons"),
        *[F.avg(name).alias(name) for name in features],
    )
    centroids.write.parquet(get_next_version_path(spark, f"{output_dir}/styles"))
    return clustered_teams
