import math
import unicodedata
from collections import Counter

import pytest

from tests.support import (
    THREE_TEAM_GAMES,
    day,
    game,
    collect_as_dict,
    make_unplayed_fixture,
    run_sql,
    make_team_row,
    derive_team_rows,
    write_tables,
)
from touchline.operators import quality
from touchline.sources.schemas import STRENGTH_COLUMNS


def test_consistent_datasets_have_no_findings(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        game_statistics=2 * THREE_TEAM_GAMES,
        team_games=2 * derive_team_rows(THREE_TEAM_GAMES),
    )

    assert quality.audit_running_totals(spark, data_dir).collect() == []
    assert quality.reconcile_game_tables(spark, data_dir).collect() == []


def test_points_deduction_and_missing_row_are_each_reported_once(spark, tmp_path):
    rows = [
        make_team_row("A", match_day, pts=pts)
        for match_day, pts in {1: 1, 2: -4, 3: -3, 5: 50}.items()
    ]
    findings = quality.audit_running_totals(
        spark, write_tables(tmp_path, team_games=rows)
    )

    assert collect_as_dict(
        findings, ["match_day", "checked_column"], "stored_value", "expected_value"
    ) == {
        (2, "pts"): (-4, 2),
        (5, "match_day"): (5, 4),
    }


def test_reconciliation_reports_every_mismatch_type(spark, tmp_path):
    games = [
        game(1, "A", "B", 1, None),
        game(2, "C", "C", 0, 0),
        game(3, "A", "B", 2, 0),
    ]
    rows = [
        make_team_row("A", 1, gs=1),
        make_team_row("B", 1, gs=0, gc=1),
        make_team_row("C", 2),
        make_team_row("B ", 3),
    ]
    findings = quality.reconcile_game_tables(
        spark, write_tables(tmp_path, game_statistics=games, team_games=rows)
    )

    assert collect_as_dict(findings, ["game_number", "team"], "problem") == {
        (1, "B"): "goals_differ",
        (2, "C"): "ambiguous",
        (3, "A"): "no_team_row",
        (3, "B"): "no_team_row",
        (3, "B "): "no_game_row",
    }


def test_variant_matching_ignores_case_whitespace_and_unicode_form_but_not_accents(
    spark, tmp_path
):
    spellings = ["Café", "Café", "CAFÉ", "Café ", "Cafe\u0301", "Cafe"]
    rows = [make_team_row(team, match_day) for match_day, team in enumerate(spellings)]
    data_dir = write_tables(
        tmp_path, team_games=[*rows, make_team_row("café", 1, league="south")]
    )

    variants = collect_as_dict(
        quality.team_name_variants(spark, data_dir), "variant", "team", "team_rows"
    )
    assert variants == dict.fromkeys(["CAFÉ", "Café ", "Cafe\u0301"], ("Café", 2))


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_variants_are_grouped_by_normalised_name(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    row_counts = Counter(
        tuple(row.values())
        for row in run_sql("SELECT league, team FROM team_games", data_dir).to_pylist()
    )
    canonical_names, expected = {}, {}
    for league, name in sorted(row_counts, key=lambda key: (-row_counts[key], key)):
        canonical_name = canonical_names.setdefault(
            (league, unicodedata.normalize("NFKC", name).strip().lower()), name
        )
        if canonical_name != name:
            expected[league, name] = (canonical_name, row_counts[league, name])

    assert expected
    assert (
        collect_as_dict(
            quality.team_name_variants(spark, data_dir),
            ["league", "variant"],
            "team",
            "variant_rows",
        )
        == expected
    )


def test_fixture_readiness_requires_forecast_with_same_home_team(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        fixtures=[
            make_unplayed_fixture(4, "B", "A"),
            make_unplayed_fixture(5, "A", "B"),
        ],
        game_statistics=THREE_TEAM_GAMES,
        team_games=derive_team_rows(THREE_TEAM_GAMES),
        poisson_probabilities=[{"forecast_id": 1, "home_team": "B", "away_team": "A"}],
    )

    readiness = collect_as_dict(
        quality.fixture_readiness(spark, data_dir),
        "game_id",
        "have_met",
        "forecasts",
        "ready",
    )
    assert readiness == {4: (True, 1, True), 5: (True, 0, False)}


def test_schedule_audit_reports_every_problem_type(spark, tmp_path):
    games = [game(number, "A", "B", 1, 0) for number in (1, 2, 3, 10)]
    schedule = [
        games[1] | {"played": False},
        games[2] | {"game_date": None, "played": None},
        games[3],
        game(4, "A", "B", 1, 0),
        make_unplayed_fixture(5, "C", "C"),
        make_unplayed_fixture(6, "D", "A", game_date=day(10)),
        make_unplayed_fixture(11, "A", "B"),
    ]
    findings = quality.audit_schedule(
        spark, write_tables(tmp_path, fixtures=2 * schedule, game_statistics=2 * games)
    )

    assert sorted(row[:2] for row in findings.collect()) == [
        (1, "no_fixture"),
        (2, "still_open"),
        (3, "details_differ"),
        (3, "no_flag"),
        (3, "undated"),
        (4, "no_game"),
        (5, "overdue"),
        (5, "same_team"),
        (6, "double_booked"),
        (10, "double_booked"),
    ]


def test_forecast_audit_reports_every_problem_type(spark, tmp_path):
    probabilities = {
        "win": 50.0,
        "draw": 26.5,
        "loose": 25.0,
        "both_score": 40.0,
        "over_2_5": 40.0,
        "over_3_5": 20.0,
    }
    valid_forecast = (
        {"home_team": "A", "away_team": "B"}
        | dict.fromkeys(STRENGTH_COLUMNS, 1.0)
        | probabilities
    )
    overrides = [
        {},
        {},
        {"win": 50.1, "over_3_5": 41.0},
        {"away_team": "C", "win": math.inf, "over_2_5": math.nan},
        {"away_team": "C", "win": math.inf, "over_2_5": None},
    ]
    forecasts = [
        valid_forecast | override | {"forecast_id": forecast_id}
        for forecast_id, override in enumerate(overrides)
    ]
    schedule = [
        make_unplayed_fixture(1, "A", "B", season="2020"),
        game(2, "A", "C", 0, 0),
    ]

    findings = quality.audit_forecasts(
        spark,
        write_tables(tmp_path, poisson_probabilities=forecasts, fixtures=schedule),
    )
    assert collect_as_dict(findings, ["forecast_id", "problem"], "suggested") == {
        (1, "repeated"): 3,
        **{(2, problem): 4 for problem in ("conflicting", "bad_sum", "bad_order")},
        **{(3, problem): 1 for problem in ("stale", "incomplete", "out_of_range")},
        **{
            (4, problem): 1
            for problem in ("stale", "incomplete", "out_of_range", "repeated")
        },
    }


def test_stored_averages_are_validated_against_preceding_games(spark, tmp_path):
    games = [
        game(number, "A", "B", number, 0, avg_goal_shh=(number + 1) / 2)
        for number in range(1, 8)
    ]
    for row, rolling_average in zip(
        games, [None, math.nan, 1.0, None, 2.5000001, math.nan, 4.0]
    ):
        row["hpkgs"] = rolling_average
    data_dir = write_tables(
        tmp_path, game_statistics=2 * games, team_games=2 * derive_team_rows(games)
    )

    findings = quality.audit_game_averages(spark, data_dir)
    findings = findings.filter(findings.checked_column.isin("hpkgs", "avg_goal_shh"))
    assert collect_as_dict(
        findings, "game_id", "problem", "stored_value", "expected_value"
    ) == {
        3: ("unfounded", 1.0, None),
        6: ("missing", None, 3.5),
        7: ("differs", 4.0, 4.5),
    }
