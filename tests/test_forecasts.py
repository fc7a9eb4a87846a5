import math
from itertools import product

import pytest

from tests.support import (
    day,
    game,
    collect_as_dict,
    make_unplayed_fixture,
    run_sql,
    write_tables,
)
from touchline.operators import forecasts


def test_scoreline_fit_handles_zero_mean_goals(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, game_statistics=[game(1, "A", "B", 7, 0), game(2, "B", "A", 1, 0)]
    )
    counts = collect_as_dict(
        forecasts.scoreline_fit(spark, data_dir),
        ["home_goals", "away_goals"],
        "observed",
        "expected",
    )

    assert len(counts) == 36
    assert counts[1, 0] == pytest.approx((1, 2 * 4 * math.exp(-4)))
    assert counts[5, 0][0] == 1
    assert sum(counts[goals, 0][1] for goals in range(6)) == pytest.approx(2)


def test_correct_score_forecast_breaks_ties_by_home_goals_then_away_goals(
    spark, tmp_path
):
    average_teams = dict.fromkeys(forecasts.STRENGTH_COLUMNS, 1.0) | {
        "home_team": "A",
        "away_team": "B",
    }
    data_dir = write_tables(
        tmp_path,
        game_statistics=[game(1, "A", "B", 1, 1)],
        poisson_probabilities=[average_teams | {"forecast_id": 1}],
    )

    scores = collect_as_dict(
        forecasts.correct_score_forecast(spark, data_dir),
        "place",
        "home_goals",
        "away_goals",
        "fair_odds",
    )
    odds = pytest.approx(math.e**2)
    assert scores == {1: (0, 0, odds), 2: (0, 1, odds), 3: (1, 0, odds)}


def test_backtests_use_only_data_from_prior_days_and_weeks(spark, tmp_path):
    games = [game(1, "A", "B", 2, 1), game(7, "A", "B", 4, 3), game(8, "A", "B", 0, 0)]
    games += [game(9, "A", "B", 9, 9, game_date=day(8)), game(10, "B", "A", 1, 1)]
    data_dir = write_tables(tmp_path, game_statistics=games)

    means = collect_as_dict(
        forecasts.forecast_backtest(spark, data_dir),
        "game_id",
        "home_mean",
        "away_mean",
    )
    assert means == {7: (2.0, 1.0), 8: (3.0, 2.0), 9: (3.0, 2.0)}
    market_results = collect_as_dict(
        forecasts.suggestion_backtest(spark, data_dir), "market", "picks", "hits"
    )
    assert market_results == {
        "win": (2, 0),
        "both_score": (2, 1),
        "over_2_5": (2, 1),
        "over_3_5": (2, 1),
    }


def expected_goals(history, home_team, away_team, half_life, shrinkage):
    """Yield one game's expected home and away goals using a reference implementation of the tuned model."""
    latest_date = max((row["game_date"] for row in history), default=None)
    weighted_games = [
        (0.5 ** ((latest_date - row["game_date"]).days / half_life), row)
        for row in history
    ]

    def smoothed_mean(games, goals_col, prior_mean, prior_weight):
        total = (
            sum(weight * row[goals_col] for weight, row in games)
            + prior_weight * prior_mean
        )
        return total / (sum(weight for weight, _ in games) + prior_weight)

    home_games = [
        (weight, row) for weight, row in weighted_games if row["home_team"] == home_team
    ]
    away_games = [
        (weight, row) for weight, row in weighted_games if row["away_team"] == away_team
    ]
    for goals_col, default_mean in (("fthg", 1.5), ("ftag", 1.2)):
        league_mean = smoothed_mean(weighted_games, goals_col, default_mean, 1)
        yield smoothed_mean(
            home_games, goals_col, league_mean, shrinkage
        ) * smoothed_mean(away_games, goals_col, league_mean, shrinkage) / league_mean


def deviance(row, home_mean, away_mean, rho):
    rho = max(rho, -0.9 / max(home_mean, away_mean))
    correction = {
        (0, 0): 1 - home_mean * away_mean * rho,
        (0, 1): 1 + home_mean * rho,
        (1, 0): 1 + away_mean * rho,
        (1, 1): 1 - rho,
    }
    fthg, ftag = row["fthg"], row["ftag"]
    likelihood = (
        correction.get((fthg, ftag), 1)
        * math.exp(-home_mean - away_mean)
        * home_mean**fthg
        * away_mean**ftag
    )
    return 2 * math.log(math.exp(-fthg - ftag) * fthg**fthg * ftag**ftag / likelihood)


def test_tuning_matches_brute_force_grid_search(spark, messy_dir):
    results = run_sql(
        "SELECT DISTINCT * FROM game_statistics WHERE home_team <> away_team AND fthg >= 0 AND ftag >= 0",
        messy_dir,
    ).to_pylist()
    param_grid = {"half_lives": (30, 4), "shrinkages": (2.0, 25.0), "rhos": (0.0, -0.1)}
    tuned_forecasts = forecasts.forecast_model_tuning(
        spark, messy_dir, **param_grid
    ).collect()

    unplayed_sql = (
        "FROM fixtures WHERE season = '2024' AND NOT played AND home_team <> away_team"
    )
    unplayed_ids = run_sql(f"SELECT DISTINCT game_id {unplayed_sql}", messy_dir)[
        "game_id"
    ].to_pylist()
    assert sorted(row.game_id for row in tuned_forecasts) == sorted(unplayed_ids)

    for league in {row.league for row in tuned_forecasts}:
        games = [row for row in results if row["league"] == league]
        backtest_games = [row for row in games if row["season"] < "2024"]
        deviances = dict.fromkeys(product(*param_grid.values()), 0.0)
        for row, (half_life, shrinkage, rho) in product(
            backtest_games, list(deviances)
        ):
            history = [
                past_game
                for past_game in games
                if past_game["game_date"] < row["game_date"]
            ]
            means = expected_goals(
                history, row["home_team"], row["away_team"], half_life, shrinkage
            )
            deviances[half_life, shrinkage, rho] += deviance(row, *means, rho) / len(
                backtest_games
            )
        best_params = min(deviances, key=deviances.get)

        for row in (row for row in tuned_forecasts if row.league == league):
            assert (row.half_life_days, row.shrinkage, row.low_score_rho) == best_params
            assert (row.deviance, row.default_deviance) == pytest.approx(
                (deviances[best_params], deviances[30, 2.0, 0.0])
            )
            refit_means = tuple(
                expected_goals(games, row.home_team, row.away_team, *best_params[:2])
            )
            assert (row.home_mean, row.away_mean) == pytest.approx(refit_means)
            assert row.win + row.draw + row.loose == pytest.approx(100)


def test_tuning_uses_default_params_for_league_without_history(spark, tmp_path):
    row = forecasts.forecast_model_tuning(
        spark, write_tables(tmp_path, fixtures=[make_unplayed_fixture(1, "A", "B")])
    ).first()

    assert (row.half_life_days, row.shrinkage, row.low_score_rho) == (365, 8.0, 0.0)
    assert (row.replayed_games, row.home_mean, row.away_mean) == pytest.approx(
        (0, 1.5, 1.2)
    )


def test_tuning_rejects_half_life_too_short_for_history(spark, tmp_path):
    games = [game(-4000, "A", "B", 1, 0, season="2013"), game(1, "B", "A", 1, 0)]

    with pytest.raises(Exception, match="half-life of 4 days is too short"):
        forecasts.forecast_model_tuning(
            spark, write_tables(tmp_path, game_statistics=games), half_lives=[4]
        )
