"""Incremental exact deduplication of a corpus ingested in batches.

Each batch appends an immutable snapshot to a store. A snapshot contains the batch's new texts,
bucketed by digest, and one binary fuse filter per bucket (Graf and Lemire, 2022). The filters use
under 3 bytes per text and have no false negatives, so a batch probes them with its digests and
reads only the matching buckets. Each candidate is then compared with the stored text byte for
byte, so neither a false positive nor a digest collision can merge two different texts. Duplicates
within a batch are grouped separately, by the SHA-256 of their text.

Each digest is probed once per snapshot, so snapshots are compacted into levels. This keeps both the
number of active snapshots and the write amplification logarithmic in the number of batches.

Texts are compared after removing ASCII whitespace. Null text is treated as an empty string.
"""

import math
from collections.abc import Iterable
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.skew import (
    materialise_distinct_keys,
    salted_join,
    with_group_aggregates,
)
from touchline.llm.corpus import (
    DOCUMENTS_SCHEMA,
    document_key,
    splitmix64,
    deduplicate_within_partitions,
)
from touchline.sources.folders import (
    checkpoint_and_clean_shuffle,
    list_complete_versions,
    freeing_shuffles,
    mark_complete,
    get_next_version_path,
)

WHITE_SPACE = " \t\n\v\f\r"

TEXTS_SCHEMA = (
    "snapshot int, digest long, text_sha256 string, content string, bucket long"
)
FILTERS_SCHEMA = "snapshot int, n_buckets long, bucket long, seed long, segment_length long, fingerprints binary"

# Target bytes of text per bucket (and so per filter), which is also the read cost of one filter
# hit, and the target number of digests that one task probes against a filter.
BUCKET_BYTES = 16 << 20
PROBES_PER_TASK = 1_000_000

# Sentinel bucket for texts already stored in an earlier snapshot. Their content is omitted.
KNOWN_BUCKET = -1

# Number of snapshots at one level that are compacted into a single snapshot at the next.
SNAPSHOTS_PER_MERGE = 8


def deduplicate_delivery(
    spark: SparkSession, data_dir: str, store_dir: str
) -> DataFrame:
    """Ingest a delivery's documents and return deduplication results for the entire store."""
    documents = spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/documents.parquet"
    )
    return deduplicate_batches(spark, [documents], store_dir)


def deduplicate_batches(
    spark: SparkSession, batches: Iterable[DataFrame], store_dir: str
) -> DataFrame:
    """Ingest the batches in order and return one result for every row ever added to the store.

    Within each duplicate group, the row with the most code points is kept, regardless of batch. Ties
    go to the lowest id (nulls last), and ``keep_id`` is the kept row's id. Rows with the same id and
    text all count towards ``group_size`` and get the same result. Ingestion is idempotent: a batch
    with exactly the same rows as an earlier one is skipped. Empty batches produce no rows.
    """
    for batch in batches:
        add_snapshot(batch, store_dir)
        merge_snapshots(spark, store_dir)
    batch_folders = [
        folder
        for folder in list_complete_versions(spark, store_dir)
        if _level(folder) == 0
    ]
    members = spark.read.parquet(*(f"{folder}/members" for folder in batch_folders))
    sort_key = F.struct((-F.col("n_chars")).alias("shortness"), "key")
    groups = with_group_aggregates(
        members,
        ["snapshot", "text_sha256"],
        "key",
        keeper=("min", sort_key),
        group_size=("sum", F.lit(1)),
    )
    return groups.select(
        "key.doc_id",
        F.col("keeper.key.doc_id").alias("keep_id"),
        "group_size",
        (F.col("key") == F.col("keeper.key")).alias("kept"),
        "text_sha256",
    )


def add_snapshot(batch: DataFrame, store_dir: str, digest_bits: int = 64) -> None:
    """Write a batch as a snapshot containing its ``members``, its new ``texts`` and their ``filters``.

    ``members`` maps each row to the snapshot that first stored its text. The snapshot becomes visible
    only after all three datasets are written, so an interrupted run is safe to retry. Its name ends
    in a batch fingerprint, which is used to detect redeliveries. The batch is scanned twice.
    ``digest_bits`` must be constant across a store. Fewer bits only cause more byte comparisons.
    """
    spark = batch.sparkSession
    existing_snapshots = list_complete_versions(spark, store_dir)

    content = text = F.coalesce("text", F.lit(""))
    for character in WHITE_SPACE:
        content = F.replace(content, F.lit(character))
    rows = batch.select(
        document_key().alias("key"),
        F.length(text).alias("n_chars"),
        content.alias("content"),
    )
    rows = rows.withColumns(
        {
            "digest": F.shiftrightunsigned(F.xxhash64("content"), 64 - digest_bits),
            "text_sha256": F.sha2("content", 256),
        }
    )
    row_metadata = checkpoint_and_clean_shuffle(
        rows.withColumn("bytes", _estimate_stored_bytes()).drop("content")
    )
    checksum = F.md5(
        F.concat_ws(" ", F.count("*"), F.sum(F.xxhash64("key").cast("decimal(38)")))
    )
    n_rows, n_bytes, fingerprint = row_metadata.agg(
        F.count("*"), F.zeroifnull(F.sum("bytes")), checksum
    ).first()
    if any(folder.endswith(fingerprint) for folder in existing_snapshots):
        return
    folder = f"{get_next_version_path(spark, store_dir)}-{fingerprint}"

    # Buckets align with shuffle partitions, so each task verifies and writes one bucket.
    n_buckets = _count_buckets(spark, n_bytes)
    texts = rows.select("digest", "text_sha256", "content")
    texts = deduplicate_within_partitions(texts, "text_sha256").repartition(
        n_buckets, "digest"
    )
    is_new = F.col("snapshot").isNull()
    texts = (
        texts.join(
            _read_candidate_texts(
                row_metadata.select("digest").distinct(), n_rows, existing_snapshots
            ),
            "digest",
            "left",
        )
        .groupBy("digest", "text_sha256", "content")
        .agg(
            F.min(
                F.when(F.col("stored_content") == F.col("content"), F.col("snapshot"))
            ).alias("snapshot")
        )
        .withColumn("content", F.when(is_new, F.col("content")))
        .withColumn(
            "bucket",
            F.when(is_new, _bucket_id(F.lit(n_buckets))).otherwise(KNOWN_BUCKET),
        )
        .fillna(len(existing_snapshots), ["snapshot"])
    )
    with freeing_shuffles(spark):
        texts.write.parquet(f"{folder}/texts", partitionBy="bucket", compression="zstd")

    known_texts = (
        _read_texts(spark, folder)
        .filter(F.col("bucket") == KNOWN_BUCKET)
        .select("text_sha256", "snapshot")
    )
    members = salted_join(
        row_metadata, known_texts, ["text_sha256"], "key", "left"
    ).fillna(len(existing_snapshots), ["snapshot"])
    members.select("key", "n_chars", "snapshot", "text_sha256").write.parquet(
        f"{folder}/members"
    )
    _commit_snapshot(spark, folder, len(existing_snapshots), n_buckets)


def merge_snapshots(spark: SparkSession, store_dir: str) -> None:
    """Compact the latest level into one next-level snapshot while it has at least ``SNAPSHOTS_PER_MERGE`` snapshots.

    Once the merged snapshot is committed, batches probe it instead of the snapshots it replaces, whose
    ``texts`` and ``filters`` are never read again. Their ``members`` are still read, and each text
    retains its original snapshot number, so compaction does not change any results.
    """
    while versions := list_complete_versions(spark, store_dir):
        level = _level(versions[-1])
        source_folders = [
            folder
            for folder in _get_active_snapshots(versions).values()
            if _level(folder) == level
        ]
        if len(source_folders) < SNAPSHOTS_PER_MERGE:
            return
        texts = reduce(
            DataFrame.unionByName,
            (_read_texts(spark, folder) for folder in source_folders),
        )
        texts = texts.filter(F.col("bucket") != KNOWN_BUCKET)
        n_buckets = _count_buckets(
            spark, texts.agg(F.zeroifnull(F.sum(_estimate_stored_bytes()))).first()[0]
        )
        merged_folder = f"{get_next_version_path(spark, store_dir)}-level{level + 1}"
        with freeing_shuffles(spark):
            texts = texts.repartition(n_buckets, "digest").withColumn(
                "bucket", _bucket_id(F.lit(n_buckets))
            )
            texts.write.parquet(
                f"{merged_folder}/texts", partitionBy="bucket", compression="zstd"
            )
        _commit_snapshot(spark, merged_folder, len(versions), n_buckets)


def _level(folder: str) -> int:
    """Parse a snapshot's compaction level from its path. Batch snapshots are level 0."""
    suffix = folder.rpartition("-")[2]
    return int(suffix.removeprefix("level")) if suffix.startswith("level") else 0


def _get_active_snapshots(snapshots: list[str]) -> dict[int, str]:
    """Return the snapshots not superseded by a later, higher-level one, keyed by snapshot number."""
    active = {}
    for number, folder in enumerate(snapshots):
        active = {
            prev_number: prev_folder
            for prev_number, prev_folder in active.items()
            if _level(prev_folder) >= _level(folder)
        }
        active[number] = folder
    return active


def _commit_snapshot(
    spark: SparkSession, folder: str, number: int, n_buckets: int
) -> None:
    """Write a snapshot's per-bucket filters and mark it complete, making it visible to readers."""

    def build_bucket_filter(digests: pa.Table) -> pa.Table:
        seed, segment_length, fingerprints = build_fuse_filter(
            np.unique(digests["digest"].to_numpy())
        )
        return pa.table(
            {
                "snapshot": pa.array([number], pa.int32()),
                "n_buckets": [n_buckets],
                "bucket": digests["bucket"][:1],
                "seed": [seed],
                "segment_length": [segment_length],
                "fingerprints": [fingerprints.tobytes()],
            }
        )

    new_digests = (
        _read_texts(spark, folder)
        .filter(F.col("bucket") != KNOWN_BUCKET)
        .select("digest", "bucket")
    )
    new_digests.groupBy("bucket").applyInArrow(
        build_bucket_filter, FILTERS_SCHEMA
    ).write.parquet(f"{folder}/filters")
    mark_complete(spark, folder)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TEXTS_SCHEMA).parquet(f"{folder}/texts")


def _estimate_stored_bytes() -> Column:
    return F.octet_length("content") + 100


def _count_buckets(spark: SparkSession, n_bytes: int) -> int:
    return max(math.ceil(n_bytes / BUCKET_BYTES), spark.sparkContext.defaultParallelism)


def _bucket_id(n_buckets: Column) -> Column:
    return F.pmod(F.hash("digest"), n_buckets).cast("long")


def _read_candidate_texts(
    digests: DataFrame, n_digests: int, snapshots: list[str]
) -> DataFrame:
    """Read ``snapshot``, ``digest`` and ``stored_content`` for the stored texts that match a filter hit.

    When the hits are small enough to broadcast, Spark prunes the other bucket partitions from the scan.
    """
    spark = digests.sparkSession
    candidate_dfs = [spark.createDataFrame([], TEXTS_SCHEMA).limit(0)]
    if active := _get_active_snapshots(snapshots):
        filter_hits = materialise_distinct_keys(
            _probe_filters(digests, n_digests, list(active.values())),
            ["snapshot", "bucket", "digest"],
        )
        for number, folder in active.items():
            texts = _read_texts(spark, folder)
            candidate_dfs.append(
                texts.join(
                    filter_hits.filter(F.col("snapshot") == number),
                    ["bucket", "digest"],
                    "left_semi",
                )
            )
    return reduce(DataFrame.unionByName, candidate_dfs).select(
        "snapshot", "digest", F.col("content").alias("stored_content")
    )


def _probe_filters(
    digests: DataFrame, n_digests: int, snapshots: list[str]
) -> DataFrame:
    """Return ``snapshot``, ``bucket`` and ``digest`` for every filter hit, including any false positives."""
    filters = digests.sparkSession.read.schema(FILTERS_SCHEMA).parquet(
        *(f"{folder}/filters" for folder in snapshots)
    )
    layouts = filters.select("snapshot", "n_buckets").distinct().collect()
    layouts = F.array(
        *(F.struct(F.lit(number), F.lit(n_buckets)) for number, n_buckets in layouts)
    )

    def probe_bucket(probes: pa.Table, bucket_filters: pa.Table) -> pa.Table:
        is_hit = np.zeros(len(probes), bool)
        for fuse_filter in bucket_filters.to_pylist():
            fingerprints = np.frombuffer(fuse_filter["fingerprints"], "<u2")
            is_hit |= fuse_contains(
                probes["digest"].to_numpy(),
                fuse_filter["seed"],
                fuse_filter["segment_length"],
                fingerprints,
            )
        return probes.select(["snapshot", "bucket", "digest"]).filter(is_hit)

    # Salt the probes so that checking a large batch against a small snapshot is spread across tasks.
    n_salts = F.greatest(
        F.ceil(n_digests / PROBES_PER_TASK / F.col("n_buckets")), F.lit(1)
    )
    probes = (
        digests.select(
            "digest",
            F.inline(layouts.cast("array<struct<snapshot: int, n_buckets: long>>")),
        )
        .withColumn("bucket", _bucket_id(F.col("n_buckets")))
        .withColumn("piece", F.pmod(F.xxhash64("digest"), n_salts))
    )
    filters = filters.withColumn("piece", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    group_keys = ["snapshot", "bucket", "piece"]
    cogrouped = probes.groupBy(*group_keys).cogroup(filters.groupBy(*group_keys))
    return cogrouped.applyInArrow(
        probe_bucket, "snapshot int, bucket long, digest long"
    )


def build_fuse_filter(digests: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Build a 16-bit binary fuse filter from distinct digests and return its seed, segment length and fingerprints.

    Each digest maps to one slot in each of three consecutive segments, and those slots must XOR to
    its fingerprint. Digests that occupy a singleton slot are peeled in rounds, and their slots are
    then assigned in reverse order. If peeling stalls, construction is retried with a new seed.
    """
    size = max(len(digests), 2)
    segment_length = 1 << min(int(math.log(size, 3.33) + 2.25), 18)
    capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
    n_slots = max(math.ceil(capacity / segment_length), 3) * segment_length
    for seed in count():
        slots, expected_fingerprints = _compute_fuse_slots(
            digests, seed, segment_length, n_slots
        )
        remaining, peeled = np.arange(len(digests)), []
        while len(remaining):
            occupied = slots[remaining]
            is_singleton = (
                np.bincount(occupied.ravel(), minlength=n_slots)[occupied] == 1
            )
            is_peelable = is_singleton[:, 0] | is_singleton[:, 1] | is_singleton[:, 2]
            if not is_peelable.any():
                break
            peeled.append(
                (
                    remaining[is_peelable],
                    occupied[is_peelable, is_singleton[is_peelable].argmax(axis=1)],
                )
            )
            remaining = remaining[~is_peelable]
        else:
            fingerprints = np.zeros(n_slots, "<u2")
            for rows, singleton_slots in reversed(peeled):
                fingerprints[singleton_slots] = expected_fingerprints[
                    rows
                ] ^ np.bitwise_xor.reduce(fingerprints[slots[rows]], axis=1)
            return seed, segment_length, fingerprints


def fuse_contains(
    digests: np.ndarray, seed: int, segment_length: int, fingerprints: np.ndarray
) -> np.ndarray:
    """Test each digest for membership, with no false negatives and a false positive rate of 1 in 65,536."""
    slots, expected_fingerprints = _compute_fuse_slots(
        digests, seed, segment_length, len(fingerprints)
    )
    return np.bitwise_xor.reduce(fingerprints[slots], axis=1) == expected_fingerprints


def _compute_fuse_slots(
    digests: np.ndarray, seed: int, segment_length: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the three slot indices and the fingerprint of each digest."""
    hashes = splitmix64(splitmix64(digests.astype(np.uint64)) + seed)
    secondary_hashes = splitmix64(hashes)
    first = hashes % (n_slots - 2 * segment_length)
    second = (first + segment_length) ^ (secondary_hashes % segment_length)
    third = (first + 2 * segment_length) ^ ((secondary_hashes >> 18) % segment_length)
    return np.column_stack([first, second, third]).astype(np.int64), (
        secondary_hashes >> 48
    ).astype(np.uint16)
