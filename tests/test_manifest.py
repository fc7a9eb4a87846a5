"""Tests for listing and validating a store's files. All file corruption here is intentional."""

import os
import random
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.clientserver import ClientServerConnection
from pyspark.sql import functions as F

from tests.support import (
    collect_as_dict,
    make_unplayed_fixture,
    collect_scan_metrics,
    to_arrow_table,
)
from touchline.sources import manifest, store
from touchline.sources.folders import session_settings


def write_fixtures(path: Path, game_ids, **options) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table({"game_id": pa.array(game_ids, pa.int64())}), path, **options
    )
    return path


def overwrite_bytes(path: Path, offset: int, content: bytes) -> None:
    original = path.read_bytes()
    path.write_bytes(original[:offset] + content + original[offset + len(content) :])


def collect_ids_and_skipped_files(dataset) -> tuple[list[int], list[str]]:
    game_ids = sorted(dataset.rows.select("game_id").toArrow()["game_id"].to_pylist())
    return game_ids, sorted(Path(path).stem for path in dataset.skipped_files)


def test_py4j_calls_and_collected_rows_do_not_grow_with_file_count(
    spark, tmp_path, monkeypatch
):
    py4j_calls, collected = [], []
    original_send = ClientServerConnection.send_command
    df_class = type(spark.range(0))
    original_collect = df_class.collect
    monkeypatch.setattr(
        ClientServerConnection,
        "send_command",
        lambda *args: py4j_calls.append(args[1][0]) or original_send(*args),
    )
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: collected.append(original_collect(df)) or collected[-1],
    )

    def measure_load_cost(n_files):
        root = tmp_path / str(n_files)
        for index in range(n_files):
            write_fixtures(root / f"week {index % 50}" / f"{index}.parquet", [index])
        (root / "week 3" / "broken.parquet").write_bytes(b"PAR1")
        del py4j_calls[:], collected[:]
        dataset = store.load_files(spark, str(root), "fixtures")
        cost = py4j_calls.count("c"), sum(map(len, collected))

        assert collect_ids_and_skipped_files(dataset) == (
            list(range(n_files)),
            ["broken"],
        )
        assert dataset.manifest.agg(F.count("*"), F.sum("n_rows")).first() == (
            n_files + 1,
            n_files,
        )
        return cost

    (small_calls, small_rows), (large_calls, large_rows) = measure_load_cost(
        10
    ), measure_load_cost(2000)
    assert large_calls <= small_calls and large_rows == small_rows


def test_loads_store_from_hadoop_viewfs_path(spark, tmp_path):
    write_fixtures(tmp_path / "a" / "good.parquet", [1, 2])
    write_fixtures(tmp_path / "_b" / ".hidden.parquet", [3])
    overwrite_bytes(
        write_fixtures(tmp_path / "a" / "rotten.parquet", [4]), 4, b"\xff" * 20
    )
    mount = f"store-{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./fixtures", tmp_path.as_uri()
    )

    assert collect_ids_and_skipped_files(
        store.load_files(spark, f"viewfs://{mount}/fixtures", "fixtures")
    ) == ([1, 2, 3], ["rotten"])


def test_skips_entire_file_regardless_of_corruption_location(spark, tmp_path):
    write_fixtures(tmp_path / "good.parquet", [-1])
    bad_row_group_path = write_fixtures(
        tmp_path / "late.parquet", range(30_000), row_group_size=10_000
    )
    overwrite_bytes(
        bad_row_group_path,
        pq.read_metadata(bad_row_group_path).row_group(2).column(0).data_page_offset,
        b"\xff" * 40,
    )
    bad_checksum_path = write_fixtures(
        tmp_path / "flipped.parquet",
        range(999),
        compression="none",
        write_page_checksum=True,
    )
    overwrite_bytes(bad_checksum_path, 2000, b"\x07")
    # Three distinct values use 2-bit dictionary indices, so the fourth index is out of range.
    bad_index_path = write_fixtures(
        tmp_path / "miscoded.parquet", [7, 8, 9] * 150, compression="none"
    )
    chunk = pq.read_metadata(bad_index_path).row_group(0).column(0)
    overwrite_bytes(
        bad_index_path,
        chunk.dictionary_page_offset + chunk.total_compressed_size - 20,
        b"\xff",
    )

    dataset = store.load_files(spark, str(tmp_path), "fixtures")
    assert collect_ids_and_skipped_files(dataset) == (
        [-1],
        ["flipped", "late", "miscoded"],
    )
    assert (
        "Only 20000 of its 30000 rows can be decoded." in dataset.skipped_files.values()
    )


def test_reassembles_footer_spanning_multiple_splits(spark, tmp_path):
    game_ids = random.Random(0).sample(range(2**60), 3000)
    path = write_fixtures(tmp_path / "many groups.parquet", game_ids, row_group_size=20)
    assert pq.read_metadata(path).serialized_size > 15_000

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "7000"}):
        assert collect_ids_and_skipped_files(
            store.load_files(spark, str(tmp_path), "fixtures")
        ) == (sorted(game_ids), [])


def test_revalidates_file_only_when_modified(spark, tmp_path):
    path = write_fixtures(tmp_path / "store" / "a.parquet", [1])

    def is_valid():
        (entry,) = manifest.update_manifest(
            manifest.find_files(spark, f"{tmp_path}/store"), f"{tmp_path}/m"
        ).collect()
        return entry.error is None

    assert is_valid()
    # Corrupt the file while preserving its size and mtime to detect whether it is read again.
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert is_valid()
    os.utime(path, (original_stat.st_atime, original_stat.st_mtime + 5))
    assert not is_valid()


def test_missing_file_raises_instead_of_being_marked_corrupt(
    spark, tmp_path, monkeypatch
):
    path = write_fixtures(tmp_path / "store" / "a.parquet", [1])
    original_read_footers = manifest._read_footers

    def read_footers_then_delete_file(*args):
        footers = original_read_footers(*args)
        path.unlink()
        return footers

    monkeypatch.setattr(manifest, "_read_footers", read_footers_then_delete_file)
    with pytest.raises(Exception, match="FileNotFoundException"):
        store.load_files(spark, f"{tmp_path}/store", "fixtures")


def test_prunes_season_partitions_and_ignores_files_added_after_load(spark, tmp_path):
    seasons = ["02024", "2024", "23/24", ""]
    fixtures = [
        make_unplayed_fixture(game_id, "A", "B", season=season)
        for game_id, season in enumerate(seasons)
    ]
    spark.createDataFrame(to_arrow_table("fixtures", fixtures)).write.parquet(
        f"{tmp_path}/store", partitionBy="season"
    )
    fixtures_df = store.load_files(
        spark, f"{tmp_path}/store", "fixtures", hidden_too=False
    ).rows
    write_fixtures(tmp_path / "store" / "season=2024" / "late.parquet", [9])

    assert collect_as_dict(fixtures_df, "game_id", "season") == {
        row["game_id"]: row["season"] for row in fixtures
    }
    assert collect_scan_metrics(fixtures_df.filter(F.col("season") == "2024")) == [
        (1, 1)
    ]
