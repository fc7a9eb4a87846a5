import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_random_words
from tests.support import collect_as_dict
from touchline.llm import exact
from touchline.sources.folders import list_complete_versions


def brute_force_duplicate_groups(rows):
    def remove_whitespace(text):
        return re.sub(r"[\x20\x09-\x0D]", "", text or "")

    normalized = {text: remove_whitespace(text) for _, text in rows}
    expected = Counter()
    for doc_id, text in rows:
        group = [row for row in rows if normalized[row[1]] == normalized[text]]
        canonical_row = min(
            group, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
        )
        digest = hashlib.sha256(normalized[text].encode()).hexdigest()
        expected[
            doc_id,
            canonical_row[0],
            len(group),
            canonical_row == (doc_id, text),
            digest,
        ] += 1
    return expected


@pytest.mark.parametrize(
    "digest_bits", [64, 3], ids=["real digests", "colliding digests"]
)
def test_incremental_deduplication_matches_brute_force(spark, tmp_path, digest_bits):
    rng = random.Random(0)
    texts = [
        generate_random_words(rng, rng.randint(1, 4), vocabulary=3) for _ in range(200)
    ] + 2 * [generate_random_words(rng, 100_000)]
    rows = [
        *enumerate(
            rng.choice(["", " ", "\r\n", "\v\f", " "]).join(words) for words in texts
        ),
        *EDGE_CASE_ROWS,
    ]
    rng.shuffle(rows)

    for batch in (rows[:70], rows[70:140], rows[140:]):
        exact.add_snapshot(
            create_documents_df(spark, batch), str(tmp_path), digest_bits
        )
    expected = brute_force_duplicate_groups(rows)
    assert (
        Counter(
            map(tuple, exact.deduplicate_batches(spark, [], str(tmp_path)).collect())
        )
        == expected
    )

    stored_dfs = [
        spark.read.parquet(f"{snapshot_dir}/texts")
        for snapshot_dir in list_complete_versions(spark, str(tmp_path))
    ]
    assert sum(
        texts_df.dropna(subset="content").count() for texts_df in stored_dfs
    ) == len({row[-1] for row in expected})


def test_batch_redelivery_is_idempotent(spark, tmp_path):
    first = [(1, "a b"), (2, "ab"), *EDGE_CASE_ROWS]
    second = [(3, "a  b"), (4, "c")]
    batches = [
        create_documents_df(spark, rows) for rows in (first, second, first[::-1])
    ]

    groups_df = exact.deduplicate_batches(spark, batches, str(tmp_path))
    assert Counter(map(tuple, groups_df.collect())) == brute_force_duplicate_groups(
        first + second
    )


def test_compaction_preserves_groups_without_reading_superseded_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact, "SNAPSHOTS_PER_MERGE", 2)
    first = [(1, "a b"), (2, "c"), *EDGE_CASE_ROWS]
    second = [(3, "ab"), (4, "d"), (5, None)]
    third = [(6, "a  b"), (7, " d"), (8, "e"), (9, "")]
    exact.deduplicate_batches(
        spark,
        [create_documents_df(spark, first), create_documents_df(spark, second)],
        str(tmp_path),
    )

    # Corrupt the superseded files so that any attempt to read them fails.
    for table in ("texts", "filters"):
        for file in tmp_path.glob(f"v0000000[12]-*/{table}/**/*.parquet"):
            file.write_bytes(bytes(file.stat().st_size))
    (tmp_path / "v00000004-level2" / "texts").mkdir(parents=True)
    groups_df = exact.deduplicate_batches(
        spark,
        [create_documents_df(spark, third), create_documents_df(spark, first)],
        str(tmp_path),
    )
    assert Counter(map(tuple, groups_df.collect())) == brute_force_duplicate_groups(
        first + second + third
    )


def test_compacted_snapshot_supersedes_earlier_lower_level_snapshots():
    suffixes = [
        "0a",
        "0b",
        "level1",
        "0c",
        "0d",
        "level1",
        "level2",
        "0e",
        "0f",
        "level1",
        "10",
    ]
    snapshots = [
        f"/store-level9/v{version:08d}-{suffix}"
        for version, suffix in enumerate(suffixes, 1)
    ]

    assert list(exact._get_active_snapshots(snapshots[:5])) == [2, 3, 4]
    assert list(exact._get_active_snapshots(snapshots)) == [6, 9, 10]


def test_buckets_are_sized_by_bytes_and_read_only_on_filter_hits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact, "BUCKET_BYTES", 10_000)
    rows = [(doc_id, f"{doc_id:04d}" * 225) for doc_id in range(1000)]
    exact.add_snapshot(create_documents_df(spark, rows), str(tmp_path))
    files = list(tmp_path.glob("v*/texts/bucket=*/*.parquet"))
    assert len(files) == 100

    # Corrupt every bucket except the required one so that the read fails unless they are pruned.
    for file in files:
        if rows[7][1] not in pq.read_table(file)["content"].to_pylist():
            file.write_bytes(bytes(file.stat().st_size))
    groups_df = exact.deduplicate_batches(
        spark,
        [create_documents_df(spark, [(2000, rows[7][1]), (2001, "new")])],
        str(tmp_path),
    )
    assert collect_as_dict(
        groups_df.filter(F.col("doc_id") >= 2000), "doc_id", "keep_id"
    ) == {2000: 7, 2001: 2001}


def test_filters_match_known_digests_and_reject_new_digests(spark, tmp_path):
    exact.add_snapshot(
        create_documents_df(spark, [(doc_id, str(doc_id)) for doc_id in range(500)]),
        str(tmp_path),
    )
    digests_df = spark.range(400, 5400).select(
        F.xxhash64(F.col("id").cast("string")).alias("digest")
    )

    assert (
        100
        <= exact._probe_filters(
            digests_df, 5000, list_complete_versions(spark, str(tmp_path))
        ).count()
        <= 102
    )


def test_ignores_empty_batches_and_incomplete_snapshots(spark, tmp_path):
    (tmp_path / "v00000001" / "members").mkdir(parents=True)

    assert (
        exact.deduplicate_batches(
            spark, 2 * [create_documents_df(spark, [])], str(tmp_path)
        ).collect()
        == []
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 60_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    digests = np.random.default_rng(size).integers(-(2**63), 2**63, size + 200_000)
    fuse_filter = exact.build_fuse_filter(digests[:size])

    assert exact.fuse_contains(digests[:size], *fuse_filter).all()
    assert exact.fuse_contains(digests[size:], *fuse_filter).sum() < 15
    assert fuse_filter[2].nbytes < 3 * size + 100
