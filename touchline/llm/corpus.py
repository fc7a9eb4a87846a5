"""Shared utilities for corpus jobs: schemas, tokenization, word hashing and corpus-wide feature counts."""

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from touchline.functions.skew import materialise_distinct_keys

DOCUMENTS_SCHEMA = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("text", StringType()),
        StructField("lang", StringType()),
        StructField("source", StringType()),
        StructField("n_chars", LongType()),
    ]
)

BENCHMARK_SCHEMA = StructType(
    [StructField("item_id", LongType()), StructField("text", StringType())]
)

# A word is a sequence of any characters except the six ASCII whitespace characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A term is a sequence of ASCII alphanumeric or non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Approximate bytes of text that a task holds in memory (block) and that NumPy processes at once
# (slice). Slices are small so that the arrays stay in the CPU cache.
BLOCK_BYTES = 4 << 20
SLICE_BYTES = 128 << 10

# Maximum number of tasks that one block's feature counts are partitioned across.
FAN_OUT = 1024

# Maps texts to two parallel arrays: each feature's text index and its 64-bit hash.
FeatureExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def document_key() -> Column:
    """Build a sortable key that identifies a document even when ids are null or duplicated.

    Documents sort by ``doc_id``, nulls last, then by a hash of the text. Rows with the same
    id and text have the same key.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join documents by ``document_key`` against ``excluded_keys.key``, returning the rows unchanged."""
    keyed_df = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    return keyed_df.join(
        materialise_distinct_keys(excluded_keys, ["key"]), "key", "left_anti"
    ).select("row.*")


def deduplicate_within_partitions(df: DataFrame, digest: str) -> DataFrame:
    """Deduplicate each partition on the ``digest`` column so that frequent texts do not become hot keys."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            new_rows = {
                value: row
                for row, value in enumerate(batch[digest].to_pylist())
                if value not in seen
            }
            seen.update(new_rows)
            yield batch.take(pa.array(new_rows.values(), pa.int32()))

    return df.mapInArrow(deduplicate_batches, df.schema)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - (np.cumsum(counts) - counts).take(run_ids)


def slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Return slices of about ``slice_bytes`` each that cover the array without splitting a text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // slice_bytes
    )
    boundaries = [*np.unique(slice_ids, return_index=True)[1].tolist(), len(texts)]
    return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]


def split_words(
    texts: pa.Array, pattern: str = WORD_PATTERN
) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts with ``WORD_PATTERN`` or ``TERM_PATTERN``.

    Returns a flat array of tokens and the token count of each text. Null texts have no tokens.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    joined = b" ".join([b"", *texts.to_numpy(zero_copy_only=False), b""])
    in_word = np.frombuffer(
        joined.translate(
            bytes(bool(re.match(pattern, chr(code))) for code in range(256))
        ),
        bool,
    )
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)

    offsets = np.append(0, np.cumsum(ends - starts))
    word_bytes = np.frombuffer(joined, np.uint8)[in_word]
    words = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
    )
    return words, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every word and the word count of each text. Texts must be non-null."""
    padded = b" ".join(
        [b"", *texts.cast(pa.binary()).to_numpy(zero_copy_only=False), b" " * 7]
    )
    text_bytes = np.frombuffer(padded, np.uint8)
    is_whitespace = (text_bytes == ord(" ")) | (text_bytes >= ord("\t")) & (
        text_bytes <= ord("\r")
    )
    starts, ends = (
        (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1).reshape(-1, 2).T
    )
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    word_counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)

    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """Hash each 8-byte chunk with its distance to the end of the word, shifting out bytes past the end."""
        bytes_left = (word_ends - offsets).view(np.uint64)
        chunks = uint64_view[offsets] << 64 - (np.minimum(bytes_left, 8) << 3)
        return splitmix64(chunks + bytes_left * 0x9E3779B97F4A7C15)

    hashes = hash_chunks(starts, ends)
    long_word_ids = np.flatnonzero(ends - starts > 8)
    word_ids, chunk_ids = expand_run_lengths(
        (ends[long_word_ids] - starts[long_word_ids] - 1) >> 3
    )
    word_ids = long_word_ids[word_ids]
    np.add.at(
        hashes,
        word_ids,
        hash_chunks(starts[word_ids] + 8 * (chunk_ids + 1), ends[word_ids]),
    )
    return hashes, word_counts


def map_with_feature_counts(
    texts: DataFrame,
    total_bytes: int,
    extract_features: FeatureExtractor,
    map_block: Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_block`` to blocks of distinct texts, with feature counts taken across all distinct texts.

    ``texts`` has a non-null ``text`` column and its ``digest``, and about ``total_bytes`` of text in total.
    ``map_block`` receives a block of distinct texts and three parallel arrays (each feature's row index
    in the block, its hash and its count), and returns rows matching ``schema``.

    A corpus has about as many shingles as words, so shuffling one row per shingle would move many
    times the corpus size. Instead, texts are hash-partitioned into blocks. Each block pre-aggregates
    its counts and sends them as packed arrays to the shards that own the hashes, and the shards respond
    only for features that occur more than once. A block emits each feature once, however frequent it is.

    There are as many shards as blocks, so an all-to-all exchange would produce more and smaller
    messages as the corpus grows. Counts are therefore routed in hops. Each hop resolves one digit of
    the shard id and merges partial counts, and responses follow the reverse path. In every hop a
    task holds about one block's worth of counts and sends at most ``FAN_OUT`` messages.

    Within a shard, features are keyed by 32 bits of their hash. Rare collisions can inflate a count,
    but it is never too low and it is the same for every occurrence of a feature.
    """
    n_blocks = max(
        math.ceil(total_bytes / BLOCK_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    n_hops = max(math.ceil(math.log(n_blocks, FAN_OUT)), 1)
    radix = math.ceil(n_blocks ** (1 / n_hops))
    n_blocks = n_shards = radix**n_hops

    def deduplicate(block: pa.Table) -> pa.Table:
        digests = block["digest"].combine_chunks()
        return block.take(pc.index_in(digests.unique(), digests))

    def extract_block_features(
        block: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each feature's row index, hash and key (the shard id followed by the low 32 hash bits)."""
        column, parts = block["text"].combine_chunks(), []
        for rows in slice_by_bytes(column, SLICE_BYTES):
            row_ids, hashes = extract_features(column[rows])
            parts.append(
                (
                    row_ids + rows.start,
                    hashes,
                    (hashes >> 32) * n_shards >> 32 << 32 | hashes & 0xFFFFFFFF,
                )
            )
        return tuple(np.concatenate(arrays) for arrays in zip(*parts))

    def route(
        hop: int, sender: pa.Scalar, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Route counts, sorted by key, to the sender's id with this hop's digit replaced by the shard's."""
        stride = radix ** (n_hops - 1 - hop)
        sender_id = sender.as_py()
        digits = (keys >> 32).astype(np.int32) // stride % radix
        return _pack_messages(
            sender,
            sender_id + (digits - sender_id // stride % radix) * stride,
            keys,
            counts,
        )

    def count_block(block: pa.Table) -> pa.Table:
        return route(
            0,
            block["block"][0],
            *np.unique(
                extract_block_features(deduplicate(block))[2], return_counts=True
            )
        )

    def make_combiner(hop: int) -> Callable[[pa.Table], pa.Table]:
        def combine_and_forward(messages: pa.Table) -> pa.Table:
            _, keys, counts = _unpack_messages(messages)
            keys, inverse = np.unique(keys, return_inverse=True)
            return route(
                hop, messages["receiver"][0], keys, np.bincount(inverse, counts)
            )

        return combine_and_forward

    def aggregate_shard(messages: pa.Table) -> pa.Table:
        senders, keys, counts = _unpack_messages(messages)
        # Sorting keys packed with their indices is several times faster than an argsort.
        indexed_keys = np.sort(
            (keys & 0xFFFFFFFF).view(np.int64) << 31 | np.arange(len(keys))
        )
        order = indexed_keys & 2**31 - 1
        group_ids = np.cumsum(np.diff(indexed_keys >> 31, prepend=0) != 0)
        totals = np.empty(len(keys))
        totals[order] = np.bincount(group_ids, counts[order])[group_ids]
        return _build_count_responses(messages["receiver"][0], senders, keys, totals)

    def relay_totals(messages: pa.Table, responses: pa.Table) -> pa.Table:
        senders, keys, _ = _unpack_messages(messages)
        return _build_count_responses(
            messages["receiver"][0], senders, keys, _lookup_totals(keys, responses)
        )

    def finalise_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        block = deduplicate(block)
        row_ids, hashes, keys = extract_block_features(block)
        return map_block(
            block.drop_columns("block"),
            row_ids,
            hashes,
            _lookup_totals(keys, responses),
        )

    blocks = (
        deduplicate_within_partitions(texts.select("digest", "text"), "digest")
        .withColumn("block", F.pmod(F.hash("digest"), F.lit(n_blocks)))
        .groupBy("block")
    )
    message_schema = (
        "sender int, receiver int, shards binary, cells binary, counts binary"
    )
    requests = [blocks.applyInArrow(count_block, message_schema).groupBy("receiver")]
    for hop in range(1, n_hops):
        requests.append(
            requests[-1]
            .applyInArrow(make_combiner(hop), message_schema)
            .groupBy("receiver")
        )
    responses = requests.pop().applyInArrow(aggregate_shard, message_schema)
    while requests:
        responses = (
            requests.pop()
            .cogroup(responses.groupBy("receiver"))
            .applyInArrow(relay_totals, message_schema)
        )
    return blocks.cogroup(responses.groupBy("receiver")).applyInArrow(
        finalise_block, schema
    )


def _build_count_responses(
    sender: pa.Scalar, requesters: np.ndarray, keys: np.ndarray, totals: np.ndarray
) -> pa.Table:
    """Build response messages containing only the totals above 1. ``requesters`` must be sorted."""
    repeated = np.flatnonzero(totals > 1)
    return _pack_messages(
        sender, requesters[repeated], keys[repeated], totals[repeated]
    )


def _lookup_totals(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Look up each feature key's total count, defaulting to 1 for keys missing from ``responses``."""
    _, response_keys, totals = _unpack_messages(responses)
    return np.append(totals, 1)[
        pc.index_in(keys, pa.array(response_keys)).fill_null(len(totals)).to_numpy()
    ]


def _pack_messages(
    sender: pa.Scalar, receivers: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack feature keys and counts into one message per receiver. ``receivers`` must be sorted.

    The two halves of a key are stored separately so that the low-cardinality shard ids compress well in the shuffle.
    """
    runs = pc.run_end_encode(receivers.astype(np.int32))
    offsets = pa.py_buffer(4 * np.append(0, runs.run_ends).astype(np.int32))
    fields = {
        "shards": keys >> 32,
        "cells": keys,
        "counts": np.minimum(counts, 2**31 - 1),
    }
    packed = {
        name: pa.Array.from_buffers(
            pa.binary(),
            len(runs.values),
            [None, offsets, pa.py_buffer(values.astype("<u4"))],
        )
        for name, values in fields.items()
    }
    return pa.table(
        {
            "sender": pa.repeat(sender, len(runs.values)),
            "receiver": runs.values,
            **packed,
        }
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack messages into parallel arrays of sender, feature key and count, sorted by sender."""
    messages = messages.sort_by("sender")
    senders = np.repeat(
        messages["sender"].to_numpy(),
        pc.binary_length(messages["cells"]).to_numpy() // 4,
    )
    shards, cells, counts = (
        np.frombuffer(b"".join(messages[name].to_numpy()), "<u4")
        for name in ("shards", "cells", "counts")
    )
    return senders, shards.astype(np.uint64) << 32 | cells, counts
