"""Line deduplication: drop exact and near duplicates of earlier lines.

An edit inserts, deletes or substitutes one token: a word, or a character in short lines. Two lines
within edit distance k become identical after deleting at most k tokens from each. All such deletion
variants are therefore hashed, and lines are joined on the variant hash to produce candidate pairs,
which are then verified (Bocek et al., 2007).
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.skew import salted_join
from touchline.llm.corpus import (
    DOCUMENTS_SCHEMA,
    WORD_PATTERN,
    document_key,
    expand_run_lengths,
    hash_words,
    map_with_feature_counts,
    splitmix64,
)
from touchline.sources.folders import checkpoint_and_clean_shuffle


def deduplicate_lines(
    spark: SparkSession, data_dir: str, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """Return every document's text with lines deduplicated across the corpus."""
    documents = spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/documents.parquet"
    )
    return drop_duplicate_lines(
        documents.select("doc_id", "text"), max_edits, min_words
    )


def drop_duplicate_lines(
    documents: DataFrame, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines`` from ``text``, and count them.

    All rows and columns are preserved; ``n_lines``, ``n_exact`` and ``n_near`` are added or
    replaced. Null text stays null and has zero lines. Text whose lines are all removed becomes
    an empty string. Empty input gives empty output.
    """
    duplicates = checkpoint_and_clean_shuffle(
        find_duplicate_lines(documents, max_edits, min_words)
        .groupBy("key")
        .agg(
            F.collect_set("line_number").alias("dropped"),
            F.count_if(F.col("is_exact")).alias("n_exact"),
        )
    )
    keyed_documents = documents.select(
        document_key().alias("key"), F.struct("*").alias("row")
    )
    lines, dropped = F.col("lines"), F.col("dropped")
    retained_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped),
        lambda index: lines[index],
    )
    return (
        keyed_documents.join(duplicates, "key", "left")
        .withColumn("lines", F.split("row.text", "\n"))
        .select(
            F.col("row")
            .withField(
                "text",
                F.when(dropped.isNull(), F.col("row.text")).otherwise(
                    F.array_join(retained_lines, "\n")
                ),
            )
            .withField("n_lines", F.zeroifnull(F.array_size(lines)).cast("long"))
            .withField("n_exact", F.zeroifnull("n_exact"))
            .withField("n_near", F.zeroifnull(F.array_size(dropped) - F.col("n_exact")))
            .alias("row")
        )
        .select("row.*")
    )


def find_duplicate_lines(
    documents: DataFrame, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """Find lines that duplicate an earlier line in the same or a preceding document.

    Each row holds the ``document_key`` as ``key``, the zero-based ``line_number``, and an
    ``is_exact`` flag for exact duplicates. Two lines of at least ``min_words`` words match if their
    word-level edit distance is at most ``max_edits``. In shorter lines one word carries too much of
    the meaning, so two short lines use character-level edit distance after whitespace normalisation.
    The earlier line may itself be a duplicate. Blank lines never match, and rows with the same ID
    and text are treated as one document.

    A line of n tokens has about n to the power of ``max_edits`` variants, so keep ``max_edits`` small.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative.")
    lines = (
        documents.select(document_key().alias("key"), "text")
        .select("key", F.posexplode(F.split("text", "\n")).alias("line_number", "text"))
        .where(F.col("text").rlike(WORD_PATTERN))
        .select(F.struct("key", "line_number").alias("place"), "text")
        .withColumn("digest", F.unhex(F.substring(F.sha2("text", 256), 1, 32)))
    )
    occurrences = checkpoint_and_clean_shuffle(
        lines.select("place", "digest", F.octet_length("text").alias("bytes"))
    )
    total_bytes = occurrences.agg(F.zeroifnull(F.sum("bytes"))).first()[0]
    candidates = _find_lines_with_shared_variants(
        lines, total_bytes, max_edits, min_words
    )
    first_occurrences = checkpoint_and_clean_shuffle(
        occurrences.groupBy("digest")
        .agg(F.min("place").alias("first"), F.count("*").alias("copies"))
        .join(candidates, "digest", "left")
        .where((F.col("copies") > 1) | F.col("text").isNotNull())
    )
    near_duplicates = _find_near_duplicate_lines(
        first_occurrences.where(F.col("text").isNotNull()), max_edits, min_words
    )
    duplicate_lookup = first_occurrences.select("digest", "first").join(
        near_duplicates.withColumn("is_near", F.lit(True)), "digest", "left"
    )
    is_exact = F.col("place") != F.col("first")
    return (
        salted_join(occurrences, duplicate_lookup, ["digest"], "place")
        .where(is_exact | F.col("is_near"))
        .select("place.key", "place.line_number", is_exact.alias("is_exact"))
        .distinct()
    )


def _hash_tokens(lines: pa.Array, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes (words, or characters for short lines) and each line's token count."""
    word_hashes, n_words = hash_words(lines)
    is_short = n_words < min_words
    short_lines = pc.binary_join(
        pc.ascii_split_whitespace(pc.ascii_trim_whitespace(lines.filter(is_short))), " "
    )
    code_points = np.frombuffer(
        "".join(short_lines.to_pylist()).encode("utf-32-le"), np.uint32
    )

    lengths = n_words.copy()
    lengths[is_short] = pc.utf8_length(short_lines).to_numpy()
    token_hashes = np.empty(lengths.sum(), np.uint64)
    is_character = np.repeat(is_short, lengths)
    token_hashes[is_character] = splitmix64(code_points.astype(np.uint64) + 1)
    token_hashes[~is_character] = word_hashes[np.repeat(~is_short, n_words)]
    return token_hashes, lengths


def _tokenize_line(line: str, min_words: int) -> list[bytes] | str:
    """Return a line's raw tokens, so matches can be verified without relying on hashes."""
    words = line.encode().split()
    return words if len(words) >= min_words else b" ".join(words).decode()


def _hash_deletion_variants(
    lines: pa.Array, max_edits: int, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every variant formed by deleting up to ``max_edits`` tokens from each line.

    Returns each variant's line index, hash and gaps (deletion positions within the variant, padded
    with -1). A variant's hash is the sum of its token hashes, each mixed with the token's position
    in the variant, so it can be computed from prefix sums without materialising the variant.
    """
    token_hashes, lengths = _hash_tokens(lines, min_words)
    _, positions = expand_run_lengths(lengths)
    ends = np.cumsum(lengths)

    # Represent a variant by its prefix hash up to the last deletion and the start index of its suffix.
    line_ids = np.arange(len(lines))
    prefix_hashes = np.zeros(len(line_ids), np.uint64)
    suffix_starts = ends - lengths
    gaps = np.full((len(line_ids), max_edits), -1, np.int32)
    variants = []
    for n_deleted in range(max_edits + 1):
        terms = splitmix64(token_hashes + (positions - n_deleted).astype(np.uint64))
        prefix_sums = np.append(np.uint64(0), np.cumsum(terms))
        variants.append(
            (
                line_ids,
                prefix_hashes
                + prefix_sums[ends].take(line_ids)
                - prefix_sums.take(suffix_starts),
                gaps,
            )
        )
        if n_deleted < max_edits:
            parents, suffix_offsets = expand_run_lengths(ends[line_ids] - suffix_starts)
            deletion_indices = suffix_starts[parents] + suffix_offsets
            prefix_hashes = (prefix_hashes - prefix_sums[suffix_starts]).take(
                parents
            ) + prefix_sums.take(deletion_indices)
            line_ids = line_ids.take(parents)
            suffix_starts = deletion_indices + 1
            gaps = gaps.take(parents, axis=0)
            gaps[:, n_deleted] = positions.take(deletion_indices) - n_deleted
    return tuple(np.concatenate(parts) for parts in zip(*variants))


def _find_lines_with_shared_variants(
    lines: DataFrame, total_bytes: int, max_edits: int, min_words: int
) -> DataFrame:
    """Return the distinct lines that share a variant with another line, along with those ``variants``.

    Most variants are unique and cannot match in the join, so they are pruned before becoming rows.
    """

    def hash_distinct_variants(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        line_ids, hashes, _ = _hash_deletion_variants(texts, max_edits, min_words)
        # Deleting either of two identical adjacent tokens gives the same variant, which must not count as shared.
        is_new = np.ones(len(hashes), bool)
        is_new[1:] = (hashes[1:] != hashes[:-1]) | (line_ids[1:] != line_ids[:-1])
        return line_ids[is_new], hashes[is_new]

    def select_shared_variants(
        block: pa.Table, line_ids: np.ndarray, hashes: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        block = block.take(np.unique(line_ids[counts > 1]))
        shared_hashes = hashes[counts > 1]
        line_ids, hashes, gaps = _hash_deletion_variants(
            block["text"].combine_chunks(), max_edits, min_words
        )
        shared_indices = np.flatnonzero(pd.Index(hashes).isin(shared_hashes))
        shared_indices = shared_indices[
            np.argsort(line_ids[shared_indices], kind="stable")
        ]
        gap_lists = pa.ListArray.from_arrays(
            np.arange(len(shared_indices) + 1) * max_edits, gaps[shared_indices].ravel()
        )
        variants = pa.StructArray.from_arrays(
            [hashes[shared_indices].astype(np.int64), gap_lists], ["variant", "gaps"]
        )
        offsets = np.searchsorted(line_ids[shared_indices], np.arange(len(block) + 1))
        return block.append_column(
            "variants", pa.ListArray.from_arrays(offsets, variants)
        )

    schema = "digest binary, text string, variants array<struct<variant: long, gaps: array<int>>>"
    return checkpoint_and_clean_shuffle(
        map_with_feature_counts(
            lines, total_bytes, hash_distinct_variants, select_shared_variants, schema
        )
    )


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return the digests of distinct lines within ``max_edits`` of a line with an earlier ``first`` occurrence.

    Two lines that share a variant differ by one edit per gap, with a common gap counting as a single
    substitution. The join key is therefore the variant plus each possible subset of common gaps.
    Among lines with the same join key and gap count, such as lines generated from one template,
    only the earliest is needed as a match candidate.
    """

    @F.pandas_udf("boolean")
    def is_near_duplicate(texts: pd.Series, other_texts: pd.Series) -> pd.Series:
        token_pairs = (
            (_tokenize_line(text, min_words), _tokenize_line(other, min_words))
            for text, other in zip(texts, other_texts)
        )
        return pd.Series(
            (is_within_edit_distance(*pair, max_edits) for pair in token_pairs),
            dtype=bool,
        )

    # Give deletions at the same position distinct IDs so the gaps can be treated as a set.
    gaps = F.col("gaps")
    gap_ids = F.transform(
        gaps,
        lambda gap, index: gap * max_edits + index + 1 - F.array_position(gaps, gap),
    )
    gap_subsets = F.aggregate(
        gaps,
        F.array(F.array()).cast("array<array<long>>"),
        lambda acc, gap: F.concat(
            acc, F.transform(acc, lambda subset: F.array_append(subset, gap))
        ),
    )
    postings = (
        lines.select("digest", "first", F.inline("variants"))
        .withColumn("gaps", F.filter(gap_ids, lambda gap: gap >= 0))
        .select(
            "digest",
            "first",
            "variant",
            F.size(gaps).alias("n_gaps"),
            F.explode(gap_subsets).alias("common"),
        )
    )
    earliest_line = F.min(F.struct("first", "digest")).alias("partner")
    representatives = postings.groupBy(
        "variant", "common", F.col("n_gaps").alias("partner_gaps")
    ).agg(earliest_line)
    n_edits = F.col("n_gaps") + F.col("partner_gaps") - F.size("common")
    candidate_pairs = checkpoint_and_clean_shuffle(
        salted_join(postings, representatives, ["variant", "common"], "digest")
        .where((F.col("partner.first") < F.col("first")) & (n_edits <= max_edits))
        .select("digest", F.col("partner.digest").alias("partner"))
        .distinct()
    )
    candidate_texts = lines.select(
        F.col("digest").alias("partner"), F.col("text").alias("partner_text")
    )
    return checkpoint_and_clean_shuffle(
        salted_join(candidate_pairs, candidate_texts, ["partner"], "digest")
        .join(lines.select("digest", "text"), "digest")
        .where(is_near_duplicate("text", "partner_text"))
        .select("digest")
        .distinct()
    )


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    mismatch_idx = next(
        (index for index, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if mismatch_idx is None:
        return True
    edit_offsets = [(1, 1), (1, 0), (0, 1)]
    return any(
        is_within_edit_distance(
            left[mismatch_idx + a :], right[mismatch_idx + b :], max_edits - 1
        )
        for a, b in edit_offsets
    )
