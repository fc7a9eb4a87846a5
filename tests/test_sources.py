from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.messy import generate_messy_tables
from tests.support import (
    NAN,
    assert_same_rows,
    day,
    game,
    collect_as_dict,
    make_unplayed_fixture,
    make_team_row,
    to_arrow_table,
    write_tables,
)
from touchline.sources import folders, store
from touchline.sources.schemas import (
    DATASET_SCHEMAS,
    STRENGTH_COLUMNS,
    DatasetError,
    validate_tables,
)


def write_part(path: Path, table: pa.Table) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def test_load_reads_all_rows_and_skips_unrelated_and_corrupt_files(
    spark, tmp_path, caplog
):
    tables = {
        name: to_arrow_table(name, rows)
        for name, rows in generate_messy_tables(seed=3).items()
        if name in DATASET_SCHEMAS
    }
    for name, table in tables.items():
        write_part(tmp_path / name / "first.parquet", table[:40])
        write_part(
            tmp_path / name / "week [2], 100%" / "é" / "second.parquet", table[40:90]
        )
        write_part(tmp_path / f"{name}_late.parquet", table[90:100])
        write_part(tmp_path / name / "_late" / "third.parquet", table[100:110])
        write_part(tmp_path / name / ".hidden.parquet", table[110:])
        write_part(
            tmp_path / name / "_temporary" / "0" / "unfinished.parquet", table[:40]
        )
        write_part(tmp_path / name / "no rows.parquet", table[:0])
        write_part(tmp_path / name / "first.parquet.bak", table[:40])
        # Deliberately corrupt files: zero-length, truncated, and invalid data with a valid footer.
        valid_bytes = (tmp_path / name / "first.parquet").read_bytes()
        (tmp_path / name / "zero.parquet").touch()
        (tmp_path / name / "short.parquet").write_bytes(valid_bytes[:100])
        (tmp_path / name / "rotten.parquet").write_bytes(
            valid_bytes[:4] + b"\xff" * 200 + valid_bytes[204:]
        )

    for name, dataset in store.load_datasets(spark, str(tmp_path)).items():
        assert_same_rows(dataset.rows, tables[name])
        assert {Path(path).stem for path in dataset.skipped_files} == {
            "zero",
            "short",
            "rotten",
        }
        for path, error in dataset.skipped_files.items():
            assert f"{path} of {name}: {error}" in caplog.text
    assert caplog.text.count("_temporary, which is unfinished") == len(tables)
    with pytest.raises(DatasetError, match="team_games: 3 unreadable"):
        store.load_datasets(spark, str(tmp_path), skip_unreadable=False)


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (None, "team_games: nothing at"),
        (b"made-up bytes", "team_games: no readable"),
        (
            to_arrow_table("team_games", []).drop_columns("pts"),
            "team_games: no file has pts",
        ),
        (pa.table({"PTS": ["many"]}), "team_games: PTS is string, expected bigint"),
    ],
    ids=["absent", "unreadable", "column missing", "wrong type"],
)
def test_invalid_dataset_raises_error_with_dataset_name(
    spark, tmp_path, content, message
):
    for name in ("game_statistics", "fixtures", "poisson_probabilities"):
        write_part(tmp_path / f"{name}.parquet", to_arrow_table(name, []))
    if isinstance(content, bytes):
        (tmp_path / "team_games.parquet").write_bytes(content)
    elif content is not None:
        write_part(tmp_path / "team_games.parquet", content)

    with pytest.raises(DatasetError, match=message):
        store.load_datasets(spark, str(tmp_path))


def test_legacy_schemas_are_conformed_to_declared_schema(spark, tmp_path):
    legacy_columns = {
        "game_id": [1],
        "id": [7],
        "HN": ["A"],
        "date": ["2023-08-07"],
        "season": [2024],
    }
    pandas_columns = {
        "game_id": [2, 3],
        "homeTeam": ["B", "C"],
        "FTHG": [2.0, NAN],
        "origin": ["archive", None],
    }
    write_part(tmp_path / "a.parquet", pa.table(legacy_columns | {"avgGoalSHH": [NAN]}))
    write_part(tmp_path / "b.parquet", pa.table(pandas_columns))

    games = store.load_mixed_schemas(spark, str(tmp_path))
    assert games.columns == [*DATASET_SCHEMAS["game_statistics"].names, "origin"]
    columns = [
        "season",
        "game_number",
        "game_date",
        "home_team",
        "fthg",
        "avg_goal_shh",
        "origin",
    ]
    assert collect_as_dict(games, "game_id", *columns) == {
        1: ("2024", 7, day(1), "A", None, None, None),
        2: (None, None, None, "B", 2, None, "archive"),
        3: (None, None, None, "C", None, None, None),
    }


def test_fractional_value_in_integer_column_raises_instead_of_truncating(
    spark, tmp_path
):
    write_part(tmp_path / "a.parquet", pa.table({"FTHG": [2.5]}))

    with pytest.raises(Exception, match="game_statistics: FTHG holds a fraction"):
        store.load_mixed_schemas(spark, str(tmp_path)).collect()


def test_import_assigns_matching_game_ids_and_seasons_to_fixtures(spark, tmp_path):
    previous_season = {"season": "2023"}
    games = [
        game(-300, "A", "B", 1, 0, **previous_season),
        game(-200, "B", "A", 0, 0, **previous_season),
        game(-199, "B", "A", 2, 2, game_date=day(-200), **previous_season),
        game(1, "A", "B", 3, 0),
    ]
    cancelled = make_unplayed_fixture(-250, "A", "C", **previous_season)
    upcoming = make_unplayed_fixture(9, "C", "A")
    tables = {"game_statistics": games, "fixtures": [*games, cancelled, upcoming]}
    for name in DATASET_SCHEMAS:
        table = to_arrow_table(name, tables.get(name, []))
        columns_to_drop = {
            "league",
            "game_id",
            *(["season"] if name == "fixtures" else []),
        } & set(table.column_names)
        write_part(
            tmp_path / "store" / "north" / f"{name}.parquet",
            table.drop_columns(list(columns_to_drop)),
        )

    store.import_league_folders(spark, f"{tmp_path}/store", f"{tmp_path}/out")
    data_dir = folders.get_current_version_path(spark, f"{tmp_path}/out")
    schedule = spark.read.parquet(f"{data_dir}/fixtures.parquet")
    assert_same_rows(
        schedule.drop("game_id"),
        to_arrow_table("fixtures", tables["fixtures"]).drop_columns("game_id"),
    )
    played_games = spark.read.parquet(f"{data_dir}/game_statistics.parquet").select(
        "game_id", "game_date"
    )
    assert_same_rows(
        schedule.where(schedule.played).select(played_games.columns), played_games
    )
    assert schedule.select("game_id").distinct().count() == 6


def test_export_overwrites_previous_export_and_round_trips_ids_and_seasons(
    spark, tmp_path, messy_dir, spread_out
):
    root = tmp_path / "store"
    schedule = [
        make_unplayed_fixture(number, "A", "B", league=league)
        for number, league in enumerate(["", "_a/b: 5%+", "north"])
    ]
    summary = store.export_league_folders(
        spark, write_tables(tmp_path / "earlier", fixtures=schedule), str(root)
    )
    first_ids = collect_as_dict(
        summary.where(summary.dataset == "fixtures"), "league", "first_id"
    )
    assert first_ids == {row["league"]: row["game_id"] for row in schedule}
    assert pq.read_table(root / "north" / "team_games").shape == (0, 14)

    store.export_league_folders(spark, messy_dir, str(root))
    files = sorted((root / "north" / "fixtures").glob("*.parquet"))
    exported = pa.concat_tables(map(pq.read_table, files))
    assert len(files) > 1 and exported.schema.field("season").type == pa.string()
    assert exported == exported.sort_by(
        [(name, "ascending") for name in ("date", "homeTeam", "awayTeam", "game_id")]
    )

    store.import_league_folders(spark, str(root), f"{tmp_path}/out")
    data_dir = folders.get_current_version_path(spark, f"{tmp_path}/out")
    for name in DATASET_SCHEMAS:
        assert_same_rows(
            *(
                spark.read.parquet(f"{folder}/{name}.parquet").distinct()
                for folder in (data_dir, messy_dir)
            )
        )


def test_repeated_compaction_preserves_empty_datasets_and_unusual_season_values(
    spark, tmp_path
):
    rows = [
        make_team_row("A", 1, season=season) for season in ("", "02024", "2023/24 *")
    ]
    data_dir = write_tables(tmp_path, team_games=rows)
    for _ in range(2):
        store.compact_datasets(spark, data_dir, f"{tmp_path}/out")
        data_dir = folders.get_current_version_path(spark, f"{tmp_path}/out")

    assert all(
        spark.read.parquet(f"{data_dir}/{name}.parquet").schema == schema
        for name, schema in DATASET_SCHEMAS.items()
    )
    assert_same_rows(
        spark.read.parquet(f"{data_dir}/team_games.parquet"),
        to_arrow_table("team_games", rows),
    )


def test_compaction_preserves_values_splits_files_by_season_and_is_idempotent(
    spark, tmp_path, messy_dir
):
    store.compact_datasets(spark, messy_dir, str(tmp_path))
    release_path = folders.get_current_version_path(spark, str(tmp_path))

    original = spark.read.parquet(f"{messy_dir}/team_games.parquet").distinct()
    assert_same_rows(
        store.load_datasets(spark, release_path)["team_games"].rows, original
    )
    single_season = spark.read.parquet(
        f"{release_path}/team_games.parquet/season-2024-*"
    )
    assert single_season.count() == original.where(original.season == "2024").count()

    rerun_counts = store.compact_datasets(spark, release_path, str(tmp_path))
    assert {row.rows_removed for row in rerun_counts.collect()} == {0}
    assert len(folders.list_complete_versions(spark, str(tmp_path))) == 2


@pytest.mark.parametrize("season_folders", [False, True])
def test_compaction_shuffles_once_and_writes_sorted_files(
    spark, tmp_path, shuffled_rows, season_folders
):
    rows = [
        make_team_row(team, match_day)
        for match_day in range(20, 0, -1)
        for team in "BCA"
    ]
    data_dir = write_tables(tmp_path, team_games=2 * rows)

    store.compact_datasets(spark, data_dir, f"{tmp_path}/out", season_folders)
    assert [count for count in shuffled_rows if count] == [2 * len(rows)]
    parts = [
        pq.read_table(file)
        for file in tmp_path.glob("out/*/team_games.parquet/**/*.parquet")
    ]
    keys_per_file = sorted(
        list(zip(part["team"].to_pylist(), part["match_day"].to_pylist()))
        for part in parts
    )
    assert sum(keys_per_file, []) == sorted(
        (row["team"], row["match_day"]) for row in rows
    )


def test_compaction_deduplicates_heavily_duplicated_rows_before_shuffle(
    spark, tmp_path, shuffled_rows
):
    games = [
        game(1, "A", "B", 1, 0),
        game(1, "A", "B", 2, 0),
        *5000 * [game(1, "A", "B", 3, 0)],
    ]
    data_dir = write_tables(
        tmp_path, game_statistics=games + 2 * [game(2, "B", "A", 0, 0)]
    )

    counts = store.compact_datasets(spark, data_dir)
    assert max(shuffled_rows) < 10
    assert collect_as_dict(counts, "dataset", "rows_before", "rows_after") == {
        "game_statistics": (5004, 4)
    }


def test_compaction_drops_only_exact_duplicates(spark, tmp_path):
    rows = [make_team_row("A", 1, form=form) for form in (None, NAN, 1.0)]
    rows += [
        make_team_row("A", 1) | {column: None}
        for column in ("league", "team", "match_day", "res")
    ]
    data_dir = write_tables(tmp_path, team_games=2 * rows)

    counts = store.compact_datasets(spark, data_dir, f"{tmp_path}/out")
    assert collect_as_dict(counts, "league", "rows_before", "rows_after") == {
        "north": (12, 6),
        None: (2, 1),
    }
    release_path = folders.get_current_version_path(spark, f"{tmp_path}/out")
    assert_same_rows(
        spark.read.parquet(f"{release_path}/team_games.parquet"),
        to_arrow_table("team_games", rows),
    )


def test_tables_are_validated_against_their_schemas(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    validate_tables(spark, data_dir, DATASET_SCHEMAS)

    write_part(tmp_path / "fixtures.parquet", pa.table({"game_id": ["one"]}))
    with pytest.raises(
        DatasetError,
        match="fixtures: game_id is string, expected bigint; league is missing",
    ):
        validate_tables(spark, data_dir, DATASET_SCHEMAS)
    with pytest.raises(DatasetError, match="team_games: no Parquet data"):
        validate_tables(spark, f"{data_dir}/elsewhere", DATASET_SCHEMAS)


def test_incomplete_version_is_neither_read_nor_reused(spark, tmp_path):
    table_dir = str(tmp_path / "table")
    assert folders.get_current_version_path(spark, table_dir) is None

    spark.range(1).write.parquet(folders.get_next_version_path(spark, table_dir))
    Path(folders.get_next_version_path(spark, table_dir)).mkdir()
    assert folders.get_current_version_path(spark, table_dir).endswith("/v00000001")
    assert folders.get_next_version_path(spark, table_dir).endswith("/v00000003")


def test_release_is_resumed_only_when_inputs_and_settings_are_unchanged(
    spark, tmp_path
):
    input_paths = [write_tables(tmp_path / "data")]
    output_dir = str(tmp_path / "out")
    first_release_path = Path(
        folders.resolve_release_path(spark, output_dir, input_paths, "2024")
    )
    first_release_path.mkdir(parents=True)

    assert (
        Path(folders.resolve_release_path(spark, output_dir, input_paths, "2024")).name
        == first_release_path.name
    )
    assert (
        Path(folders.resolve_release_path(spark, output_dir, input_paths, "2025")).name
        > first_release_path.name
    )
    write_part(tmp_path / "data" / "more.parquet", to_arrow_table("fixtures", []))
    assert (
        Path(folders.resolve_release_path(spark, output_dir, input_paths, "2024")).name
        > first_release_path.name
    )
