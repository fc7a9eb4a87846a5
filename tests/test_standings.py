import math
import re
from collections import defaultdict
from itertools import permutations, product

import numpy as np
import pytest

from tests.support import (
    THREE_TEAM_GAMES,
    assert_same_rows,
    game,
    collect_as_dict,
    make_unplayed_fixture,
    make_team_row,
    derive_team_rows,
    write_tables,
)
from touchline.operators import standings


def test_standings_for_three_team_league(spark, tmp_path):
    data_dir = write_tables(tmp_path, team_games=derive_team_rows(THREE_TEAM_GAMES))

    table = collect_as_dict(
        standings.standings(spark, data_dir),
        "team",
        "ranking",
        "max_pts",
        "max_gd",
        "max_gs",
        "max_gc",
    )
    assert table == {
        "O'C": (1, 4, 4, 4, 1),
        "A": (2, 3, 5, 5, 4),
        "B": (3, 1, -5, 1, 5),
    }


def test_season_maxima_and_latest_totals_can_rank_in_opposite_orders(spark, tmp_path):
    rows = [
        make_team_row("Faded", 1, pts=3, gd=6),
        make_team_row("Faded", 2, pts=3, gd=0),
        make_team_row("Steady", 1, pts=3, gd=2),
        make_team_row("Steady", 2, pts=3, gd=1),
        make_team_row("b", 1, pts=0, gd=0),
        make_team_row("C", 1, pts=0, gd=0),
        make_team_row("Awarded", 1),
    ]
    data_dir = write_tables(tmp_path, team_games=rows)

    common_rankings = {3: "C", 4: "b", 5: "Awarded"}
    assert (
        collect_as_dict(standings.standings(spark, data_dir), "ranking", "team")
        == {1: "Faded", 2: "Steady"} | common_rankings
    )
    assert (
        collect_as_dict(standings.standings_latest(spark, data_dir), "ranking", "team")
        == {1: "Steady", 2: "Faded"} | common_rankings
    )


def test_team_totals_are_forward_filled_for_missing_match_days(spark, tmp_path):
    rows = [
        make_team_row("A", 1, pts=3),
        make_team_row("B", 2, pts=1),
        make_team_row("B", 5, pts=4),
    ]
    tables = standings.standings_by_match_day(
        spark, write_tables(tmp_path, team_games=rows)
    )

    assert collect_as_dict(
        tables, ["match_day", "team"], "ranking", "points", "places_gained"
    ) == {
        (1, "A"): (1, 3, None),
        (2, "A"): (1, 3, 0),
        (2, "B"): (2, 1, None),
        (5, "A"): (2, 3, -1),
        (5, "B"): (1, 4, 1),
    }


def test_head_to_head_breaks_ties_before_goal_difference(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, game_statistics=[game(1, "A", "C", 9, 0), game(2, "B", "A", 1, 0)]
    )

    table = standings.standings_head_to_head(spark, data_dir)
    assert collect_as_dict(
        table, "team", "ranking", "level_teams", "mutual_points", "mutual_difference"
    ) == {
        "B": (1, 2, 3, 1),
        "A": (2, 2, 0, -1),
        "C": (3, 1, 0, 0),
    }


def test_unfinished_season_does_not_count_towards_titles(spark, tmp_path):
    games = [game(1, "A", "B", 1, 0, season="2023"), game(2, "New", "A", 4, 0)]
    table = standings.all_time_table(
        spark, write_tables(tmp_path, game_statistics=games)
    )

    assert collect_as_dict(
        table, "team", "ranking", "seasons", "titles", "best_finish"
    ) == {
        "New": (1, 1, 0, None),
        "A": (2, 2, 1, 1),
        "B": (3, 1, 0, 2),
    }


@pytest.mark.parametrize(
    ("lead", "expected"),
    [
        (3, {"A": (1, 2, "open"), "B": (1, 2, "open"), "C": (3, 3, "out")}),
        (4, {"A": (1, 1, "won"), "B": (2, 2, "out"), "C": (3, 3, "out")}),
    ],
)
def test_title_is_won_once_no_team_can_tie_on_points(spark, tmp_path, lead, expected):
    rows = [
        make_team_row("A", 9, pts=10 + lead),
        make_team_row("B", 8, pts=10),
        make_team_row("B", 9),
        make_team_row("C", 9),
    ]
    data_dir = write_tables(
        tmp_path, team_games=rows, fixtures=2 * [make_unplayed_fixture(1, "B", "C")]
    )

    race = standings.title_race(spark, data_dir)
    assert (
        collect_as_dict(race, "team", "best_finish", "worst_finish", "title_state")
        == expected
    )


def test_projection_uses_forecasts_and_falls_back_to_points_per_game(spark, tmp_path):
    forecast = {
        "forecast_id": 1,
        "home_team": "A",
        "away_team": "B",
        "win": 50.0,
        "draw": 30.0,
        "loose": 20.0,
    }
    data_dir = write_tables(
        tmp_path,
        team_games=derive_team_rows(THREE_TEAM_GAMES),
        fixtures=[
            make_unplayed_fixture(4, "A", "B"),
            make_unplayed_fixture(5, "O'C", "A"),
        ],
        poisson_probabilities=[forecast],
    )

    projected = collect_as_dict(
        standings.season_projection(spark, data_dir), "team", "projected_points"
    )
    assert projected == pytest.approx(
        {"A": 3 + 1.8 + 1.5, "B": 1 + 0.9, "O'C": 4 + 2.0}
    )
    schedule_strength = collect_as_dict(
        standings.remaining_schedule(spark, data_dir),
        "team",
        "opponent_points_per_game",
        "place",
    )
    assert schedule_strength == {"B": (1.5, 1), "O'C": (1.5, 2), "A": (1.25, 3)}


def test_simulated_probabilities_approximate_exact_enumeration(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(standings, "SIMULATED_TEAMS", 2)
    points = {"A": 6, "B": 5, "C": 3, "D": 3, "E": None}
    # The first game has a forecast. The others use the season's results (one home win) with add-one smoothing.
    outcome_probs = {
        ("B", "A"): (0.75, 0, 0.25),
        ("C", "D"): (0.5, 0.25, 0.25),
        ("E", "A"): (0.5, 0.25, 0.25),
    }
    schedule = [
        make_unplayed_fixture(number, *pair)
        for number, pair in enumerate(
            [*outcome_probs, ("A", "unlisted"), ("A", "A")], -2
        )
    ]
    forecasts = [
        schedule[0] | {"forecast_id": 1, "win": 30.0, "draw": 0.0, "loose": 10.0},
        schedule[0] | {"forecast_id": 2, "win": 0.0, "draw": 0.0, "loose": 100.0},
        schedule[1] | {"forecast_id": 3, "win": 100.0, "draw": None, "loose": 0.0},
    ]
    data_dir = write_tables(
        tmp_path,
        team_games=[make_team_row(team, 1, pts=pts) for team, pts in points.items()],
        game_statistics=2 * [game(9, "A", "B", 1, 0)],
        fixtures=2 * schedule,
        poisson_probabilities=forecasts,
    )

    expected = defaultdict(float)
    for outcomes, tiebreak_order in product(
        product(range(3), repeat=3), permutations(points)
    ):
        final_points = {team: pts or 0 for team, pts in points.items()}
        for (home, away), outcome in zip(outcome_probs, outcomes):
            final_points[home] += (3, 1, 0)[outcome]
            final_points[away] += (0, 1, 3)[outcome]
        probability = (
            math.prod(
                probs[outcome]
                for probs, outcome in zip(outcome_probs.values(), outcomes)
            )
            / 120
        )
        for rank, team in enumerate(
            sorted(tiebreak_order, key=final_points.get, reverse=True), 1
        ):
            expected[team] += probability * np.array(
                [100 * (rank == 1), 100 * (rank <= 4), 100 * (rank >= 3), rank]
            )

    actual = {
        row.team: row for row in standings.season_simulation(spark, data_dir).collect()
    }
    assert {team: row.games_left for team, row in actual.items()} == {
        "A": 2,
        "B": 1,
        "C": 1,
        "D": 1,
        "E": 1,
    }
    for team, row in actual.items():
        assert row[4:7] == pytest.approx(expected[team][:3], abs=2)
        assert row.mean_finish == pytest.approx(expected[team][3], abs=0.05)


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_title_probabilities_sum_to_100_per_league(spark, request, tables):
    league_totals = (
        standings.season_simulation(spark, request.getfixturevalue(tables))
        .groupBy("league")
        .sum("title_chance")
    )

    assert {round(total, 6) for _, total in league_totals.collect()} == {100}


def test_simulation_chunked_across_tasks_matches_unchunked_result(
    spark, messy_dir, spread_out, monkeypatch, capsys
):
    unchunked = standings.season_simulation(spark, messy_dir, simulations=200).toArrow()
    monkeypatch.setattr(standings, "SIMULATED_TEAMS", 1)
    monkeypatch.setattr(standings, "COPIES_PER_TASK", 2)
    chunked = standings.season_simulation(spark, messy_dir, simulations=200)

    assert_same_rows(chunked, unchunked)
    chunked.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and re.search(
        r"hashpartitioning\(league#\d+, total#\d+L, first_piece", plan
    )
