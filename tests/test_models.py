"""Tests for model accuracy against simple baselines on held-out games, and for behaviour with limited data."""

import numpy as np
import pytest

from tests.messy import generate_messy_tables
from tests.support import (
    assert_same_rows,
    game,
    collect_as_dict,
    make_unplayed_fixture,
    run_sql,
    make_team_row,
    write_tables,
)
from touchline.operators import models
from touchline.sources.folders import list_complete_versions, get_current_version_path
from touchline.sources.schemas import PREVIOUS_FOUR_COLUMNS

RESULTS_SQL = "SELECT DISTINCT * FROM game_statistics WHERE home_team <> away_team AND fthg >= 0 AND ftag >= 0"


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def featured_games(large_dir):
    return (
        run_sql(RESULTS_SQL, large_dir).to_pandas().dropna(subset=PREVIOUS_FOUR_COLUMNS)
    )


def baseline_log_loss(games_pdf, labels):
    """Return the current-season log loss of an unregularised softmax regression trained on earlier seasons."""
    features = np.column_stack(
        [np.ones(len(games_pdf)), games_pdf[PREVIOUS_FOUR_COLUMNS]]
    )
    targets = np.eye(labels.max() + 1)[labels]
    train_mask = (games_pdf.season < "2024").to_numpy()
    test_mask = (games_pdf.season == "2024").to_numpy()
    step_matrix = 2 * np.linalg.pinv(features[train_mask])
    weights = np.zeros((features.shape[1], targets.shape[1]))
    for _ in range(60):
        exp_logits = np.exp(features @ weights)
        probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        weights += step_matrix @ (targets - probabilities)[train_mask]
    return -np.log((probabilities * targets).sum(axis=1)[test_mask]).mean()


def test_outcome_model_matches_baseline_log_loss(
    spark, tmp_path, large_dir, featured_games
):
    predictions = models.outcome_model(spark, large_dir, str(tmp_path)).collect()

    assert {row.game_id for row in predictions} == set(
        featured_games.query("season == '2024'").game_id
    )
    assert all(
        row.p_home + row.p_draw + row.p_away == pytest.approx(1) for row in predictions
    )
    log_loss = -np.log([row[f"p_{row.outcome}"] for row in predictions]).mean()
    labels = (np.sign(featured_games.fthg - featured_games.ftag) + 1).astype(int)
    assert log_loss <= 1.002 * baseline_log_loss(featured_games, labels)
    saved_metrics = spark.read.parquet(
        get_current_version_path(spark, f"{tmp_path}/scores")
    ).first()
    assert saved_metrics.log_loss == pytest.approx(log_loss)


def test_market_models_match_baseline_log_loss(
    spark, tmp_path, large_dir, featured_games
):
    predictions_pdf = models.goal_market_model(
        spark, large_dir, str(tmp_path)
    ).toPandas()
    saved_metrics = collect_as_dict(
        spark.read.parquet(get_current_version_path(spark, f"{tmp_path}/scores")),
        "market",
        "log_loss",
    )

    fthg = featured_games.fthg
    ftag = featured_games.ftag
    labels_by_market = {
        "both_score": (fthg > 0) & (ftag > 0),
        "over_2_5": fthg + ftag > 2,
        "over_3_5": fthg + ftag > 3,
    }
    for market, labels in labels_by_market.items():
        market_pdf = predictions_pdf[predictions_pdf.market == market]
        log_loss = -np.log(
            np.where(
                market_pdf.happened, market_pdf.probability, 1 - market_pdf.probability
            )
        ).mean()
        assert log_loss <= 1.002 * baseline_log_loss(featured_games, labels.astype(int))
        assert saved_metrics[market] == pytest.approx(log_loss)
    by_game_pdf = predictions_pdf.pivot(
        index="game_id", columns="market", values="probability"
    )
    assert (by_game_pdf.over_3_5 <= by_game_pdf.over_2_5).all()


def test_expected_goals_model_outperforms_season_average_baseline(spark, large_dir):
    predictions = models.expected_goals_model(spark, large_dir).dropna().collect()

    averages = run_sql(
        f"""SELECT league, team, avg(gs) AS scored, avg(gc) AS conceded
        FROM (SELECT league, unnest([home_team, away_team]) AS team, unnest([fthg, ftag]) AS gs,
                     unnest([ftag, fthg]) AS gc FROM ({RESULTS_SQL}) WHERE season = '2024')
        GROUP BY ALL""",
        large_dir,
    ).to_pylist()
    averages = {
        (row["league"], row["team"]): (row["scored"], row["conceded"])
        for row in averages
    }
    errors, baseline_errors = [], []
    for row in predictions:
        home_avg, away_avg = (
            averages.get((row.league, team), (1, 1))
            for team in (row.home_team, row.away_team)
        )
        errors += [row.home_expected - row.fthg, row.away_expected - row.ftag]
        baseline_errors += [
            (home_avg[0] + away_avg[1]) / 2 - row.fthg,
            (away_avg[0] + home_avg[1]) / 2 - row.ftag,
        ]

    assert len(predictions) > 400
    assert np.square(errors).mean() < np.square(baseline_errors).mean()


@pytest.mark.parametrize(
    "job", [models.outcome_model, models.goal_market_model, models.expected_goals_model]
)
def test_saved_model_predicts_without_training_data(spark, tmp_path, job):
    tables = generate_messy_tables(seed=2)
    original_predictions = job(
        spark, write_tables(tmp_path / "all", **tables), f"{tmp_path}/out"
    ).toArrow()

    tables["game_statistics"] = [
        row for row in tables["game_statistics"] if row["season"] == "2024"
    ]
    assert original_predictions.num_rows > 0
    assert_same_rows(
        job(spark, write_tables(tmp_path / "now", **tables), f"{tmp_path}/out"),
        original_predictions,
    )
    assert len(list_complete_versions(spark, f"{tmp_path}/out/model")) == 1


def test_held_out_games_do_not_leak_into_training(spark, tmp_path):
    games = generate_messy_tables(seed=2)["game_statistics"]
    perturbed_games = [
        (
            row | {"fthg": 9}
            if row["season"] == "2024" and row["fthg"] not in (None, -1)
            else row
        )
        for row in games
    ]

    original_df = models.outcome_model(
        spark, write_tables(tmp_path / "played", game_statistics=games)
    )
    perturbed_df = models.outcome_model(
        spark, write_tables(tmp_path / "routs", game_statistics=perturbed_games)
    )
    assert_same_rows(
        original_df.drop("outcome"), perturbed_df.drop("outcome"), rel=1e-6
    )


def test_returns_valid_probabilities_with_one_training_game_and_no_rows_with_none(
    spark, tmp_path
):
    features = dict.fromkeys(PREVIOUS_FOUR_COLUMNS, 1.0)
    games = [
        game(1, "A", "B", 3, 0, season="2023", **features),
        game(2, "A", "B", 1, 4, **features),
    ]
    data_dir = write_tables(tmp_path, game_statistics=games)

    (row,) = models.outcome_model(spark, data_dir).collect()
    assert min(row.p_home, row.p_draw, row.p_away) > 0
    assert row.p_home + row.p_draw + row.p_away == pytest.approx(1)
    assert [
        0 < prediction.probability < 1
        for prediction in models.goal_market_model(spark, data_dir).collect()
    ] == [True] * 3
    assert models.outcome_model(spark, data_dir, current_season="2023").collect() == []
    assert (
        models.goal_market_model(spark, data_dir, current_season="2023").collect() == []
    )


def test_expected_goals_model_uses_defaults_for_unseen_league(spark, tmp_path):
    predictions_df = models.expected_goals_model(
        spark, write_tables(tmp_path, fixtures=[make_unplayed_fixture(1, "A", "B")])
    )

    assert collect_as_dict(
        predictions_df, "game_id", "home_expected", "away_expected", "fthg"
    ) == {1: (1.5, 1.2, None)}


def test_style_cluster_inertia_is_close_to_best_of_ten_kmeans_runs(
    spark, tmp_path, sample_dir
):
    teams_pdf = models.team_style_clusters(spark, sample_dir, str(tmp_path)).toPandas()
    features = teams_pdf[
        ["avg_scored", "avg_conceded", "avg_shots", "avg_corners"]
    ].to_numpy()
    z_scores = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_inertia(labels):
        return sum(
            z_scores[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    baseline_inertias = []
    for seed in range(10):
        centroids = np.random.default_rng(seed).choice(z_scores, 6, replace=False)
        for _ in range(150):
            labels = np.square(z_scores[:, None] - centroids).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [z_scores[labels == label].mean(axis=0) for label in set(labels)]
            )
        baseline_inertias.append(compute_inertia(labels))

    assert compute_inertia(teams_pdf["style"].to_numpy()) <= 1.05 * min(
        baseline_inertias
    )
    cluster_sizes = collect_as_dict(
        spark.read.parquet(get_current_version_path(spark, f"{tmp_path}/styles")),
        "style",
        "team_seasons",
    )
    assert cluster_sizes == teams_pdf["style"].value_counts().to_dict()


def test_style_clusters_group_identical_teams_and_exclude_short_seasons(
    spark, tmp_path
):
    rows = [
        make_team_row(team, match_day, gs=1, gc=1, st=4, c=5)
        for team, n_games in {"A": 5, "B": 6, "C": 4}.items()
        for match_day in range(n_games)
    ]
    styles_df = models.team_style_clusters(
        spark, write_tables(tmp_path, team_games=rows + rows)
    )

    assert collect_as_dict(styles_df, "team", "style") == {"A": 0, "B": 0}
