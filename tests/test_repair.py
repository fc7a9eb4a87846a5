from collections import defaultdict

import pytest

from tests.support import (
    NAN,
    assert_same_rows,
    game,
    collect_as_dict,
    make_unplayed_fixture,
    run_sql,
    make_team_row,
    derive_team_rows,
    write_tables,
)
from touchline.plans import repair
from touchline.sources.folders import get_current_version_path
from touchline.sources.schemas import DATASET_SCHEMAS

METRIC_COLUMNS = ["game_number", "res", "gs", "gc", "pts", "gscum", "gccum", "gd"]


def test_variants_are_merged_into_most_frequent_spelling(spark, tmp_path):
    names = ["Café  Nord ", "CAFÉ NORD", "Cafe Nord", "b", "B"]
    schedule = 2 * [make_unplayed_fixture(1, "café nord", "x")]
    data_dir = write_tables(
        tmp_path,
        team_games=[make_team_row(name, 1) for name in names],
        fixtures=schedule,
    )

    merged = repair.merge_team_name_variants(spark, data_dir, f"{tmp_path}/out")
    assert collect_as_dict(
        merged.filter(merged.dataset == "team_games"),
        "team",
        "mentions",
        "renamed",
        "spellings",
    ) == {
        "café nord": (2, 2, 2),
        "Cafe Nord": (1, 0, 1),
        "B": (2, 1, 2),
    }
    release_path = get_current_version_path(spark, f"{tmp_path}/out")
    assert all(
        spark.read.parquet(f"{release_path}/{name}.parquet").schema == schema
        for name, schema in DATASET_SCHEMAS.items()
    )
    assert {
        row.renamed
        for row in repair.merge_team_name_variants(spark, release_path).collect()
    } == {0}


def test_gap_is_backfilled_only_when_candidate_count_equals_gap_size(spark, tmp_path):
    games = [game(number, "A", "B", 2, 1) for number in range(1, 7)]
    first, _, third, _, _, sixth = derive_team_rows(games)[::2]
    rows = [
        first | {"pts": -7},
        third | {"pts": None},
        sixth | {"pts": None, "gd": None},
    ]
    data_dir = write_tables(tmp_path, team_games=2 * rows, game_statistics=games[:4])

    repaired = repair.repair_team_games(spark, data_dir, f"{tmp_path}/out")
    assert collect_as_dict(repaired, "match_day", "pts", "gscum", "gd", "repair") == {
        1: (-7, 2, 1, "kept"),
        2: (-4, 4, 2, "restored"),
        3: (-1, 6, 3, "filled"),
        6: (None, 12, 6, "filled"),
    }
    gaps = spark.read.parquet(
        f"{get_current_version_path(spark, f'{tmp_path}/out')}/unfilled_gaps.parquet"
    )
    assert gaps.collect() == [("north", "2024", "A", 4, 5, 1)]

    rerun_dir = write_tables(
        tmp_path / "again",
        team_games=repaired.toArrow().to_pylist(),
        game_statistics=games[:4],
    )
    assert_same_rows(
        repair.repair_team_games(spark, rerun_dir).drop("repair"),
        repaired.drop("repair"),
    )


def test_deduplication_adds_no_extra_shuffle(spark, tmp_path, shuffled_rows):
    games = [game(number, "A", "B", 1, 0) for number in range(1, 31)]
    rows = derive_team_rows(games)[1:]
    data_dir = write_tables(tmp_path, team_games=2 * rows, game_statistics=2 * games)

    repaired = repair.repair_team_games(spark, data_dir)
    # Gap detection shuffles match days and per-team results. Full rows, including the restored one, then shuffle once.
    assert shuffled_rows == [2 * len(rows), 4 * len(games), 2 * len(rows) + 1]
    assert collect_as_dict(repaired.groupBy("repair").count(), "repair", "count") == {
        "kept": 59,
        "restored": 1,
    }


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(
    spark, tmp_path, shuffled_rows
):
    games = [game(number, "A", "B", 1, 0) for number in range(1, 4)]
    first, _, third = derive_team_rows(games)[::2]
    data_dir = write_tables(
        tmp_path,
        team_games=[first, *5000 * [third]],
        game_statistics=games + 5000 * [games[1]],
    )

    repaired = repair.repair_team_games(spark, data_dir)
    assert max(shuffled_rows) < 10
    assert collect_as_dict(repaired, "match_day", "pts", "repair") == {
        1: (3, "kept"),
        2: (6, "restored"),
        3: (9, "kept"),
    }


def test_only_exact_duplicates_are_dropped_and_null_team_matches_no_game(
    spark, tmp_path
):
    rows = [make_team_row(team, 2, form=NAN) for team in ("A", "B", "C", None)] + [
        make_team_row("D", 1, st=st) for st in (1, 2)
    ]
    # These games share an ID, but A's differ by opponent and B's by venue.
    games = [
        game(1, "A", "X", 1, 1),
        game(1, "A", "Y", 1, 1),
        game(1, "B", "X", 1, 1),
        game(1, "X", "B", 1, 1),
    ]
    games += [game(1, "C", "X", 1, 1), game(1, None, "X", 1, 1)]
    data_dir = write_tables(tmp_path, team_games=2 * rows, game_statistics=2 * games)

    repaired = repair.repair_team_games(spark, data_dir, f"{tmp_path}/out")
    assert collect_as_dict(repaired.groupBy("team").count(), "team", "count") == {
        "A": 1,
        "B": 1,
        "C": 2,
        "D": 2,
        None: 1,
    }
    gaps = spark.read.parquet(
        f"{get_current_version_path(spark, f'{tmp_path}/out')}/unfilled_gaps.parquet"
    )
    assert collect_as_dict(gaps, "team", "candidates") == {"A": 2, "B": 2, None: 0}


def test_repair_of_empty_tables_returns_no_rows(spark, tmp_path):
    assert repair.repair_team_games(spark, write_tables(tmp_path)).isEmpty()


def repair_one_season(rows, team_results):
    rows_by_day, previous = {}, {"match_day": 0, "game_number": float("-inf")}
    for row in rows:
        candidates = [
            result
            for result in team_results
            if previous["game_number"] < result["game_number"] < row["game_number"]
        ]
        if len(candidates) == row["match_day"] - previous["match_day"] - 1:
            rows_by_day |= {
                previous["match_day"] + offset: result | {"repair": "restored"}
                for offset, result in enumerate(candidates, 1)
            }
        previous = rows_by_day[row["match_day"]] = row | {"repair": "kept"}
    for match_day, row in sorted(rows_by_day.items()):
        original_row = dict(row)
        for total_column, source_column in repair.CUMULATIVE_COLUMN_SOURCES.items():
            previous_total = (
                0
                if match_day == 1
                else rows_by_day.get(match_day - 1, {}).get(total_column)
            )
            if row.get(total_column) is None and None not in (
                previous_total,
                row[source_column],
            ):
                row[total_column] = previous_total + row[source_column]
        if row.get("gd") is None and None not in (row.get("gscum"), row.get("gccum")):
            row["gd"] = row["gscum"] - row["gccum"]
        is_filled = row != original_row and row["repair"] == "kept"
        yield match_day, (
            *map(row.get, METRIC_COLUMNS),
            "filled" if is_filled else row["repair"],
        )


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_repair_matches_sequential_reference_implementation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    team_rows = defaultdict(list)
    team_results = defaultdict(list)
    for row in run_sql(
        "SELECT DISTINCT * FROM team_games ORDER BY match_day", data_dir
    ).to_pylist():
        team_rows[row["league"], row["season"], row["team"]].append(row)
    valid_games_sql = "SELECT DISTINCT * FROM game_statistics WHERE home_team <> away_team AND fthg >= 0 AND ftag >= 0"
    for row in run_sql(
        f"{valid_games_sql} ORDER BY game_number, game_id", data_dir
    ).to_pylist():
        score = row["fthg"], row["ftag"]
        for team, (gs, gc) in (
            (row["home_team"], score),
            (row["away_team"], score[::-1]),
        ):
            result = {
                "game_number": row["game_number"],
                "gs": gs,
                "gc": gc,
                "res": 3 * (gs > gc) + (gs == gc),
            }
            team_results[row["league"], row["season"], team].append(result)

    repaired = repair.repair_team_games(spark, data_dir)
    assert collect_as_dict(
        repaired, ["league", "season", "team", "match_day"], *METRIC_COLUMNS, "repair"
    ) == {
        (*team_season_key, match_day): values
        for team_season_key, rows in team_rows.items()
        for match_day, values in repair_one_season(rows, team_results[team_season_key])
    }
