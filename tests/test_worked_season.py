"""Tests against hand-calculated results for a season of five games and two unplayed fixtures."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_reports,
    day,
    game,
    collect_as_dict,
    make_unplayed_fixture,
    derive_team_rows,
    write_tables,
)
from touchline.operators import leagues, standings, teams
from touchline.plans import publish
from touchline.sources.schemas import STRENGTH_COLUMNS, VENUE_AVERAGE_COLUMNS

GAMES = [
    game(1, "A", "B", 2, 0, hst=4, hc=1),
    game(2, "B", "A", 1, 1, ast=2, ac=-1),
    game(3, "A", "C", 0, 3, hst=1, hc=5),
    game(4, "C", "A", 1, 2, ast=6, ac=2),
    game(5, "A", "B", 3, 0, hst=9, hc=0, hpkgs=1.25, hpkst=3.25),
]
UNPLAYED_FIXTURES = [
    make_unplayed_fixture(6, "B", "A"),
    make_unplayed_fixture(7, "B", "C"),
]

# Running mean goals scored and conceded after each game: the home team's at home, then the away team's away.
AVERAGES = {
    1: (2, 0, 0, 2),
    2: (1, 1, 1, 1),
    3: (1, 1.5, 3, 0),
    4: (1, 2, 1.5, 1),
    5: (5 / 3, 1, 0, 2.5),
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    superseded = [game(5, "A", "B", 0, 9), game(7, "B", "C", 4, 4)]
    request = {
        "request_id": 1,
        "season_label": "2023/2024",
        "stat": "Average goals conceded at home",
    }
    forecasts = [
        row | {"forecast_id": row["game_id"], "win": 5.125 * row["game_id"]}
        for row in UNPLAYED_FIXTURES
    ]
    return write_tables(
        tmp_path_factory.mktemp("season"),
        match_reports=make_reports([*superseded, *GAMES, *UNPLAYED_FIXTURES]),
        team_games=[
            row | {"form": 1 + row["pts"] / 8} for row in derive_team_rows(GAMES)
        ],
        game_statistics=[
            row | dict(zip(VENUE_AVERAGE_COLUMNS, AVERAGES[row["game_id"]]))
            for row in GAMES
        ],
        fixtures=GAMES + UNPLAYED_FIXTURES,
        poisson_probabilities=forecasts,
        chart_requests=[
            request | {"teams": ["A", "C"]},
            request | {"request_id": 2, "stat": "Average goals scored", "teams": ["C"]},
        ],
    )


def test_build_fixtures(spark, data):
    actual = collect_as_dict(
        publish.build_fixtures(spark, data), "game_id", "game_date", "played"
    )
    assert actual == {game_id: (day(game_id), game_id <= 5) for game_id in range(1, 8)}


def test_build_team_games(spark, data):
    team_games_df = publish.build_team_games(spark, data).filter(F.col("team") == "A")
    assert collect_as_dict(
        team_games_df, "match_day", "res", "pts", "gscum", "gccum", "gd", "st", "c"
    ) == {
        1: (3, 3, 2, 0, 2, 4, 1),
        2: (1, 4, 3, 1, 2, 2, None),
        3: (0, 4, 3, 4, -1, 1, 5),
        4: (3, 7, 5, 5, 0, 6, 2),
        5: (3, 10, 8, 5, 3, 9, 0),
    }


def test_build_game_statistics(spark, data):
    statistics_df = publish.build_game_statistics(spark, data)
    assert (
        collect_as_dict(statistics_df, "game_number", *VENUE_AVERAGE_COLUMNS)
        == AVERAGES
    )
    rolling_averages = collect_as_dict(
        statistics_df, "game_number", "hpkgs", "hpkgc", "hpkst", "hpkc", "apkgs"
    )
    assert rolling_averages == dict.fromkeys(range(1, 5), (None,) * 5) | {
        5: (1.25, 1.25, 3.25, None, None)
    }


def test_build_probabilities(spark, data):
    actual = collect_as_dict(
        publish.build_probabilities(spark, data),
        "away_team",
        *STRENGTH_COLUMNS,
        "win",
        "draw",
        "over_2_5"
    )

    # C has never conceded away, so expected goals are 0 for B. C is expected to score 2.5.
    goalless_pct = 100 / sum(2.5**goals / math.factorial(goals) for goals in range(11))
    assert actual["C"] == pytest.approx(
        (
            1 / 1.4,
            1 / 1.2,
            2.5,
            0,
            0,
            goalless_pct,
            100 - goalless_pct * (1 + 2.5 + 3.125),
        )
    )


def test_venue_average(spark, data):
    averages = leagues.venue_average(spark, data).filter(
        F.col("metric") == "avg_goal_saa"
    )
    averages = collect_as_dict(averages, "place", "team", "metric_value", "league_mean")
    assert averages == {1: ("C", 3, 1.5), 2: ("A", 1.5, 1.5), 3: ("B", 0, 1.5)}


def test_venue_comparison(spark, data):
    comparison = leagues.venue_comparison(spark, data).filter(
        F.col("metric") == "scored"
    )
    comparison = collect_as_dict(
        comparison, "place", "team", "home_value", "away_value"
    )
    assert comparison == {1: ("A", 1.67, 1.5), 2: ("B", 1, 0), 3: ("C", 1, 3)}


def test_league_summary_rollup(spark, data):
    expected_metrics = (5, 3, 40, 20, 40, 2.6, 0.2)
    assert sorted(leagues.league_summary_rollup(spark, data).collect()) == [
        ("league", "north", "*", *expected_metrics),
        ("league_season", "north", "2024", *expected_metrics),
        ("season", "*", "2024", *expected_metrics),
        ("total", "*", "*", *expected_metrics),
    ]


def test_home_away_tables(spark, data):
    standings_df = standings.home_away_tables(spark, data)
    assert collect_as_dict(
        standings_df, ["venue", "ranking"], "team", "games", "scored", "points"
    ) == {
        ("home", 1): ("A", 3, 5, 6),
        ("home", 2): ("B", 1, 1, 1),
        ("home", 3): ("C", 1, 1, 0),
        ("away", 1): ("A", 2, 3, 4),
        ("away", 2): ("C", 1, 3, 3),
        ("away", 3): ("B", 2, 0, 0),
    }


def test_season_outcomes(spark, data):
    outcomes = collect_as_dict(
        teams.season_outcomes(spark, data), "team", "wins", "draws", "losses"
    )
    assert outcomes == {"A": (3, 1, 1), "B": (0, 1, 2), "C": (1, 0, 1)}


def test_team_season_summary(spark, data):
    summary = teams.team_season_summary(spark, data)
    summary = collect_as_dict(
        summary, "team", "ranking", "points", "scored", "difference", "form"
    )
    assert summary == {
        "A": (1, 10, 8, 3, 2.25),
        "C": (2, 3, 4, 2, 1.375),
        "B": (3, 1, 1, -5, 1.125),
    }


def test_team_match_series(spark, data):
    series_df = teams.team_match_series(spark, data).filter(
        (F.col("team") == "A") & (F.col("match_day") == 3)
    )
    non_null_metrics = {"scored": 3, "conceded": 4, "difference": -1, "form": 1.5}
    assert collect_as_dict(series_df, "metric", "metric_value") == non_null_metrics | {
        "shots_on_target": None,
        "corners": None,
    }


def test_fixture_team_profile(spark, data):
    (profile,) = (
        teams.fixture_team_profile(spark, data).filter(F.col("team") == "A").collect()
    )

    season_stats = (1, 10, 3, 1, 1, 8, 5, 3, 2.25, 1.6, 1)
    recent_stats = (2, 1, 1, 6, 5)
    venue_averages = (1.667, 1, 1.5, 1)
    assert profile == (
        "north",
        "2024",
        "A",
        *season_stats,
        *recent_stats,
        *venue_averages,
    )


def test_resolve_metric_requests(spark, data):
    resolved_df = teams.resolve_metric_requests(spark, data)
    assert collect_as_dict(
        resolved_df, ["request_id", "team"], "metric_value", "league_mean"
    ) == {
        (1, "A"): pytest.approx((1, 4 / 3)),
        (1, "C"): pytest.approx((2, 4 / 3)),
        (2, "C"): pytest.approx((2, (1.6 + 1 / 3 + 2) / 3)),
    }


def test_rolling_averages_filter_to_selected_teams(spark, data):
    expected_rows = [("A", "scored", 5, 5, 1.25), ("A", "shots_on_target", 5, 5, 3.25)]
    assert sorted(teams.compare_rolling_averages(spark, data).collect()) == [
        (1, *row) for row in expected_rows
    ]
    selected_df = teams.compare_rolling_averages(
        spark, data, "north", "2023/2024", ["A", "B"]
    )
    assert sorted(selected_df.collect()) == [(0, *row) for row in expected_rows]

    filters = [("2023/2024", ["A"]), ("2023/2024", ["B"]), ("2022/2023", ["A"])]
    series_dfs = [
        teams.rolling_venue_series(spark, data, season_label=label, teams=names)
        for label, names in filters
    ]
    assert [df.count() for df in series_dfs] == [2, 0, 0]
