"""Tests for the output, idempotency and crash recovery of the publish, update and refresh jobs."""

import random
from itertools import permutations
from pathlib import Path

import pytest

from tests.support import (
    THREE_TEAM_GAMES,
    make_reports,
    day,
    game,
    collect_as_dict,
    make_unplayed_fixture,
    derive_team_rows,
    write_tables,
)
from touchline.operators import teams
from touchline.plans import publish
from touchline.sources.folders import list_complete_versions, get_current_version_path
from touchline.sources.store import load_datasets

INVALID_GAMES = [
    game(4, "A", "A", 1, 0),
    game(5, "A", "B", 1, 0, game_date=None),
    game(6, "A", "B", -1, 0, note="?"),
]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def crash(*_):
    raise SimulatedCrash


def test_validation_writes_deduplicated_clean_and_quarantined_reports(spark, tmp_path):
    reports = make_reports(
        [
            make_unplayed_fixture(1, "A", "B"),
            game(1, "A", "B", 1, 0),
            make_unplayed_fixture(2, "B", "A"),
            *INVALID_GAMES,
        ]
    )
    publish.validate_reports(
        spark, write_tables(tmp_path, match_reports=2 * reports), f"{tmp_path}/out"
    )

    version_path = get_current_version_path(spark, f"{tmp_path}/out")
    assert collect_as_dict(
        spark.read.parquet(f"{version_path}/destination=clean"), "report_id", "verdict"
    ) == {
        2: "accepted",
        3: "open",
    }
    assert collect_as_dict(
        spark.read.parquet(f"{version_path}/destination=quarantine"),
        "game_id",
        "verdict",
        "note",
    ) == {
        4: ("same_team", None),
        5: ("no_date", None),
        6: ("bad_score", "?"),
    }


def test_publish_replaces_previous_release_atomically(spark, tmp_path, monkeypatch):
    output_dir = f"{tmp_path}/out"
    publish.publish_datasets(
        spark,
        write_tables(tmp_path / "a", match_reports=make_reports(THREE_TEAM_GAMES[:1])),
        output_dir,
    )
    first_release_path = get_current_version_path(spark, output_dir)

    reports = make_reports(
        [
            *THREE_TEAM_GAMES,
            *INVALID_GAMES,
            make_unplayed_fixture(7, "B", "A"),
            make_unplayed_fixture(8, "B", "A"),
        ]
    )
    data_dir = write_tables(tmp_path / "b", match_reports=reports)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(publish, "forecast_pairings", crash)
        publish.publish_datasets(spark, data_dir, output_dir)
    assert get_current_version_path(spark, output_dir) == first_release_path

    totals = publish.publish_datasets(spark, data_dir, output_dir).collect()
    release_path = get_current_version_path(spark, output_dir)
    assert totals == [("north", "2024", 8, 2, 3, 6, 11, 8, 1)]
    published = load_datasets(spark, output_dir)["team_games"].rows
    expected = {
        (row["team"], row["match_day"]): ("2024", row["pts"])
        for row in derive_team_rows(THREE_TEAM_GAMES)
    }
    assert (
        collect_as_dict(published, ["team", "match_day"], "season", "pts") == expected
    )
    reasons = collect_as_dict(
        spark.read.parquet(f"{release_path}/quarantine.parquet"), "game_id", "reason"
    )
    assert reasons == {4: "same_team", 5: "no_date", 6: "bad_score"}


def test_publish_shuffles_notes_only_for_quarantined_reports(
    spark, tmp_path, monkeypatch
):
    reports = [
        report | {"note": f"on game {report['game_id']}"}
        for report in make_reports([*THREE_TEAM_GAMES, *INVALID_GAMES])
    ]
    shuffle_inputs = []
    standing_reports = publish.standing_reports
    monkeypatch.setattr(
        publish,
        "standing_reports",
        lambda df: shuffle_inputs.append(df) or standing_reports(df),
    )

    publish.publish_datasets(
        spark, write_tables(tmp_path / "data", match_reports=reports), f"{tmp_path}/out"
    )
    quarantine = spark.read.parquet(
        f"{get_current_version_path(spark, f'{tmp_path}/out')}/quarantine.parquet"
    )
    expected_notes = {game_id: f"on game {game_id}" for game_id in (4, 5, 6)}
    assert collect_as_dict(quarantine, "game_id", "note") == expected_notes
    assert (
        collect_as_dict(shuffle_inputs[0].dropna(subset="note"), "game_id", "note")
        == expected_notes
    )


def make_double_round_robin(league, first_id):
    """Build a five-team season with random scores and one game per day."""
    rng = random.Random(league)
    pairs = rng.sample(list(permutations("ABCDE", 2)), 20)
    count_columns = ["fthg", "ftag", "hst", "ast", "hc", "ac"]
    return [
        game(
            first_id + index,
            *pair,
            league=league,
            **{column: rng.randint(0, 4) for column in count_columns},
        )
        for index, pair in enumerate(pairs)
    ]
