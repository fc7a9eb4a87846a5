"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

Candidates are generated by prefix filtering with token combinations (Wang et al., SIGMOD 2016).
Each text's shingles are sorted by ascending frequency, so similar texts must have overlapping
prefixes. Rare shingles are used as individual signatures. A frequent shingle alone would produce
too many candidates, so the prefix is extended and the signatures are combinations of two or three
shingles. The filter has no false negatives, and every match is verified against the actual words.

Lowercasing applies to A-Z only. A text with fewer words than the shingle length is treated as a
single shingle. A null or blank text has no shingles and matches nothing. An empty input table
produces an empty result.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.skew import (
    connected_components,
    salted_join,
    with_group_aggregates,
)
from touchline.llm.corpus import (
    DOCUMENTS_SCHEMA,
    document_key,
    expand_run_lengths,
    hash_words,
    map_with_feature_counts,
    splitmix64,
    exclude_documents,
)
from touchline.sources.folders import checkpoint_and_clean_shuffle

# Frequency class boundaries. A shingle found in at most 32 texts is a signature by itself. More
# frequent shingles are combined in pairs, and those found in more than 1,024 texts in triples.
CLASS_LIMITS = (32, 1024)

# Maximum shingles and texts per comparison chunk. A single text may exceed the shingle limit.
CHUNK_SHINGLES = 1 << 16
CHUNK_TEXTS = 256


def find_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, percent: int = 85
) -> DataFrame:
    """Label each document with the minimum ID in its connected component of near duplicates."""
    documents = spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/documents.parquet"
    )
    groups = group_near_duplicates(documents, shingle_words, percent)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the first document in each near-duplicate group and deduplicate repeated rows."""
    retained_keys = (
        group_near_duplicates(documents, shingle_words, percent)
        .where(F.col("kept"))
        .select("key")
        .distinct()
    )
    keyed_rows = documents.select(
        document_key().alias("key"), F.struct("*").alias("row")
    )
    return keyed_rows.dropDuplicates(["key"]).join(retained_keys, "key").select("row.*")


def drop_residual_duplicates(
    documents: DataFrame,
    originals: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Keep the first of each group of documents that were near duplicates before line removal.

    Line deduplication reduces a near duplicate to its most heavily edited lines, which no longer
    resemble the full text. Each document is therefore matched to the original that has the same ID
    and contains all its lines. Unmatched documents are kept, and duplicate rows are kept or
    dropped together.
    """

    def hash_lines(df: DataFrame, output_col: str) -> DataFrame:
        hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
        return df.select(
            "doc_id", document_key().alias("key"), hashes.alias(output_col)
        ).distinct()

    groups = _with_group_representative(originals, shingle_words, percent).select(
        "key", F.col("first").alias("group")
    )
    residuals = checkpoint_and_clean_shuffle(
        hash_lines(originals, "original_lines")
        .join(groups.distinct(), "key")
        .drop("key")
        .join(hash_lines(documents, "lines"), "doc_id")
        .where(F.size(F.array_except("lines", "original_lines")) == 0)
        .select("key", "group")
    )
    residuals = with_group_aggregates(residuals, ["group"], "key", first=("min", "key"))
    return exclude_documents(documents, residuals.where(F.col("key") != F.col("first")))


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents into components connected by a Jaccard similarity of at least ``percent``.

    Returns one row per input row with ``doc_id``, ``key`` (its ``document_key``), ``n_shingles``,
    ``component_id`` (the group's minimum ID; null only if all its IDs are null) and ``kept``
    (whether the row is the group's representative). Duplicate rows get identical results.
    """
    return _with_group_representative(documents, shingle_words, percent).select(
        "key.doc_id",
        "key",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == F.col("key")).alias("kept"),
    )


def _with_group_representative(
    documents: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return each row's ``key``, its shingle count (``size``) and its group's minimum key (``first``).

    A group of n near duplicates has O(n^2) edges, but O(n) are enough to connect it. Each text is
    therefore compared first with a center text for each of its signatures, and then only with the
    candidates that are still in a different component.
    """
    members, texts = _build_text_signatures(documents, shingle_words, percent)
    candidate_texts = texts.where(F.col("text").isNotNull())
    initial_components = checkpoint_and_clean_shuffle(
        _assign_initial_components(candidate_texts, shingle_words, percent)
    )
    cross_edges = _find_cross_component_edges(
        initial_components, shingle_words, percent, all_links=False
    )
    components = connected_components(
        cross_edges.select("node", "other").union(
            initial_components.select("node", "component")
        )
    )

    component = F.coalesce("component", "node").alias("component")
    labeled_texts = texts.join(components, "node", "left").select(
        "digest", "size", component
    )
    members = checkpoint_and_clean_shuffle(
        salted_join(members, labeled_texts, ["digest"], "key")
    )
    representative_key = F.when(F.col("size") > 0, F.col("first")).otherwise(
        F.col("key")
    )
    members = with_group_aggregates(members, ["component"], "key", first=("min", "key"))
    return members.select("key", "size", representative_key.alias("first"))


def find_similar_pairs(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts and a mapping from documents to texts.

    Each pair appears once, with ``digest``, ``other_digest`` and ``similarity``. The mapping has
    ``doc_id`` and ``digest``. Pairs can far outnumber documents, so use ``group_near_duplicates``
    for deduplication.
    """
    members, texts = _build_text_signatures(documents, shingle_words, percent)
    singleton_components = texts.where(F.col("text").isNotNull()).withColumn(
        "component", F.col("node")
    )
    similar_pairs = (
        _find_cross_component_edges(
            singleton_components, shingle_words, percent, all_links=True
        )
        .join(texts.select("node", "digest"), "node")
        .join(
            texts.select(
                F.col("node").alias("other"), F.col("digest").alias("other_digest")
            ),
            "other",
        )
        .select("digest", "other_digest", "similarity")
    )
    return similar_pairs, members.select("key.doc_id", "digest")


def _build_text_signatures(
    documents: DataFrame, shingle_words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate document texts and compute their signatures.

    Returns ``(members, texts)``. ``members`` maps each row's ``key`` to the ``digest`` of its text.
    Each text has an ID (``node``), a shingle count (``size``), a mean inverse shingle frequency
    (``rarity``) and a count of shingles ``shared`` with any other text. Only texts with enough
    shared shingles to reach the threshold retain their ``text`` and get signatures: ``indexed``
    for lookup by larger texts, and additional ``probes`` for looking up smaller ones.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be at least 1, and percent between 1 and 100."
        )

    def compute_block_signatures(
        block: pa.Table,
        text_indices: np.ndarray,
        shingles: np.ndarray,
        counts: np.ndarray,
    ) -> pa.Table:
        sizes = np.bincount(text_indices, minlength=len(block))
        shared_counts = np.bincount(text_indices[counts > 1], minlength=len(block))
        is_candidate = (sizes > 0) & (100 * shared_counts >= percent * sizes)
        end_offsets = np.cumsum(sizes)
        indexed = [None] * len(block)
        probes = [None] * len(block)
        for row in np.flatnonzero(is_candidate):
            text_slice = slice(end_offsets[row] - sizes[row], end_offsets[row])
            indexed[row], probes[row] = _compute_signatures(
                shingles[text_slice], counts[text_slice], percent
            )
        return pa.table(
            {
                "digest": block["digest"],
                "size": sizes,
                "shared": shared_counts,
                "rarity": np.bincount(text_indices, 1 / counts, len(block))
                / np.maximum(sizes, 1),
                "text": pc.if_else(is_candidate, block["text"], None),
                "indexed": pa.array(indexed, pa.list_(pa.int64())),
                "probes": pa.array(probes, pa.list_(pa.int64())),
            }
        )

    text = F.coalesce("text", F.lit(""))
    keyed_texts = documents.select(
        document_key().alias("key"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )
    members = checkpoint_and_clean_shuffle(
        keyed_texts.select("key", "digest", F.octet_length("text").alias("bytes"))
    )
    texts = map_with_feature_counts(
        keyed_texts,
        members.agg(F.zeroifnull(F.sum("bytes"))).first()[0],
        lambda block: _hash_shingles(block, shingle_words),
        compute_block_signatures,
        "digest binary, size long, shared long, rarity double, text string, indexed array<long>, probes array<long>",
    )
    return members.drop("bytes"), checkpoint_and_clean_shuffle(
        texts.withColumn("node", F.monotonically_increasing_id())
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices and each text's distinct shingle hashes, ordered by text."""
    word_hashes, word_counts = hash_words(pc.ascii_lower(texts))
    text_indices, positions = expand_run_lengths(word_counts)
    remaining_words = word_counts[text_indices] - positions
    hashes = np.zeros(len(word_hashes), np.uint64)
    for offset in range(shingle_words):
        hashes = splitmix64(
            hashes
            + np.where(offset < remaining_words, np.roll(word_hashes, -offset), 0)
        )

    is_shingle_start = (remaining_words >= shingle_words) | (positions == 0)
    text_indices = text_indices[is_shingle_start]
    hashes = hashes[is_shingle_start]
    for text_hashes in np.split(hashes, np.flatnonzero(np.diff(text_indices)) + 1):
        text_hashes.sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = (hashes[1:] != hashes[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return text_indices[is_first_occurrence], hashes[is_first_occurrence]


def _compute_signatures(
    shingles: np.ndarray, counts: np.ndarray, percent: int
) -> tuple[list[int], list[int]]:
    """Return a text's indexed signatures and its probe-only signatures.

    Two texts are matched on signatures for the size band (bit length) of the smaller one. For a
    threshold t, the overlap must be at least 2t / (1 + t) of the smaller text's size and at least
    t of the larger text's size.
    """
    size = len(shingles)
    order = np.lexsort((shingles, counts))
    order = order[counts[order] > 1]
    arities = np.searchsorted(CLASS_LIMITS, counts[order]) + 1
    ranked_shingles = list(zip(shingles[order].tolist(), arities.tolist()))

    min_overlap = -(-percent * size // 100)
    indexed = _compute_prefix_signatures(
        ranked_shingles,
        -(-2 * percent * size // (100 + percent)),
        size.bit_length(),
        percent,
    )
    probes = set()
    for band in range(min_overlap.bit_length(), size.bit_length() + 1):
        probes |= _compute_prefix_signatures(
            ranked_shingles, min_overlap, band, percent
        )
    return list(indexed), list(probes - indexed)


def _compute_prefix_signatures(
    ranked_shingles: list[tuple[int, int]], min_overlap: int, band: int, percent: int
) -> set[int]:
    """Return signatures for the shortest prefix that matches every text sharing ``min_overlap`` shingles.

    ``ranked_shingles`` holds a text's shared shingles, rarest first, each with the arity k of its
    frequency class. A candidate with no k-combination in common shares at most k - 1 shingles of
    that class, so each additional one in the prefix lowers the maximum possible overlap. The prefix
    ends when that bound falls below ``min_overlap``. Classes are hash-partitioned, with more
    partitions for larger bands, to keep the number of combinations proportional to text size.
    Texts too short to allow for k - 1 undetected shingles per class use single-shingle signatures.
    """
    slack = -(-percent * (1 << band - 1) // 100) - 1
    num_partitions = min(slack // sum(range(len(CLASS_LIMITS) + 1)), 1 + slack // 8)
    min_overlap = max(min_overlap, slack + 1)

    signatures = set()
    partitions = defaultdict(list)
    max_overlap = len(ranked_shingles)
    for shingle, arity in ranked_shingles:
        if max_overlap < min_overlap:
            break
        if arity == 1 or num_partitions == 0:
            signatures.add(hash((band, shingle)))
            max_overlap -= 1
        else:
            seen_shingles = partitions[arity, shingle % num_partitions]
            signatures.update(
                hash((band, shingle, *others))
                for others in combinations(seen_shingles, arity - 1)
            )
            seen_shingles.append(shingle)
            max_overlap -= len(seen_shingles) >= arity
    return signatures


def _build_shingle_set(text: str, shingle_words: int) -> set[tuple[bytes, ...]]:
    """Return a text's unhashed shingles for exact verification of candidate pairs."""
    words = text.encode().lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
    )


def _build_postings(texts: DataFrame, *columns: str) -> DataFrame:
    """Explode to one row per text and ``signature``, with ``is_indexed`` false for probe-only signatures."""
    signatures = F.posexplode(F.concat("indexed", "probes")).alias(
        "position", "signature"
    )
    return texts.select(
        *columns, F.size("indexed").alias("n_indexed"), signatures
    ).select(
        *columns,
        "signature",
        (F.col("position") < F.col("n_indexed")).alias("is_indexed"),
    )


def _assign_initial_components(
    texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Add an initial ``component``: each text's most central verified match, or the text itself.

    A signature's center is its text with the lowest rarity, which is typically the original in a
    group of copies. In case that text is an outlier, high-frequency signatures also contribute an
    arbitrary text as a candidate center.
    """

    @F.pandas_udf("boolean")
    def are_similar(texts: pd.Series, other_texts: pd.Series) -> pd.Series:
        def is_similar(text: str, other_text: str) -> bool:
            left = _build_shingle_set(text, shingle_words)
            right = _build_shingle_set(other_text, shingle_words)
            return (100 + percent) * len(left & right) >= percent * (
                len(left) + len(right)
            )

        return pd.Series(map(is_similar, texts, other_texts), dtype=bool)

    text_stats = F.struct("rarity", "node", "size", "shared")
    indexed_stats = F.when(F.col("is_indexed"), text_stats)
    postings = with_group_aggregates(
        _build_postings(texts, "rarity", "node", "size", "shared"),
        ["signature"],
        "node",
        central=("min", indexed_stats),
        arbitrary=(
            "min",
            F.when(F.col("is_indexed"), F.struct("node", text_stats.alias("text"))),
        ),
        crowd=("sum", F.lit(1)),
    )
    candidate_centers = F.array(
        F.when(F.col("central") < text_stats, F.col("central")),
        F.when(F.col("crowd") > CLASS_LIMITS[0], F.col("arbitrary.text")),
    )
    max_overlap = F.least("shared", "centre.shared")
    candidate_pairs = checkpoint_and_clean_shuffle(
        postings.withColumn("centre", F.explode(candidate_centers))
        .where(
            (100 + percent) * max_overlap
            >= percent * (F.col("size") + F.col("centre.size"))
        )
        .select("node", F.col("centre.node").alias("centre"), "centre.rarity")
        .distinct()
    )
    center_texts = texts.select(
        F.col("node").alias("centre"), F.col("text").alias("centre_text")
    )
    assignments = (
        salted_join(candidate_pairs, center_texts, ["centre"], "node")
        .join(texts.select("node", "text"), "node")
        .where(are_similar("text", "centre_text"))
        .groupBy("node")
        .agg(F.min_by("centre", F.struct("rarity", "centre")).alias("component"))
    )
    return texts.join(assignments, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_cross_component_edges(
    texts: DataFrame, shingle_words: int, percent: int, all_links: bool
) -> DataFrame:
    """Verify candidate pairs whose ``component`` differs and return edges between those components.

    Candidate text pairs are never materialized as rows. Texts that share a signature are sorted
    together and split into chunks. Each task compares two chunks that share a signature, unless
    both belong entirely to the same component.
    """
    postings = with_group_aggregates(
        _build_postings(texts, "node", "component"),
        ["signature"],
        "node",
        anchor=("min", "component"),
        last=("max", "component"),
        has_indexed=("max", "is_indexed"),
    )
    candidates = (
        postings.where(F.col("has_indexed") & (F.col("anchor") != F.col("last")))
        .groupBy("node")
        .agg(
            F.min("anchor").alias("anchor"),
            F.collect_list(F.when(F.col("is_indexed"), F.col("signature"))).alias(
                "indexed"
            ),
            F.collect_list(F.when(~F.col("is_indexed"), F.col("signature"))).alias(
                "probes"
            ),
        )
        .join(texts.select("node", "component", "size", "shared", "text"), "node")
        .withColumn("band", F.length(F.bin("size")))
    )
    # The sort samples its range partition boundaries, so checkpoint the positions before using them.
    sorted_candidates = checkpoint_and_clean_shuffle(
        candidates.orderBy("band", "anchor", "component", "node").withColumn(
            "position", F.monotonically_increasing_id()
        )
    )

    # Single-component chunks use their component as ``side``; each mixed chunk gets a unique negative value.
    chunk_size = F.least(F.ceil(CHUNK_SHINGLES / F.pow(2, "band")), F.lit(CHUNK_TEXTS))
    is_single_component = F.min("component") == F.max("component")
    chunks = checkpoint_and_clean_shuffle(
        sorted_candidates.groupBy("band", F.floor(F.col("position") / chunk_size)).agg(
            F.min("position").alias("chunk"),
            F.when(is_single_component, F.min("component"))
            .otherwise(-1 - F.min("position"))
            .alias("side"),
            F.collect_list(
                F.struct(
                    "node", "component", "size", "shared", "text", "indexed", "probes"
                )
            ).alias("texts"),
        )
    )
    signature_cols = {
        name: F.array_distinct(F.flatten(f"texts.{name}"))
        for name in ("indexed", "probes")
    }
    chunk_postings = _build_postings(
        chunks.withColumns(signature_cols), "chunk", "side"
    )
    chunks = chunks.select("chunk", "texts")
    inverted_index = chunk_postings.where(F.col("is_indexed")).select(
        "signature",
        F.col("side").alias("indexed_side"),
        F.col("chunk").alias("indexed_chunk"),
    )
    chunk_pairs = checkpoint_and_clean_shuffle(
        chunk_postings.join(
            inverted_index.drop("indexed_chunk").distinct(), "signature"
        )
        .where((F.col("side") != F.col("indexed_side")) | (F.col("side") < 0))
        .join(inverted_index, ["signature", "indexed_side"])
        .select("chunk", "indexed_chunk")
        .distinct()
    )

    def compare_chunk_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"node": pa.int64(), "other": pa.int64(), "similarity": pa.float64()}
        )
        for batch in batches:
            for probe_texts, indexed in zip(batch["texts"], batch["indexed_texts"]):
                edges = _compare_chunks(
                    probe_texts.as_py(),
                    indexed.as_py(),
                    shingle_words,
                    percent,
                    all_links,
                )
                yield pa.RecordBatch.from_pylist(list(edges), schema)

    # Salt both joins to handle skew: a text that narrowly misses a very large group is paired with
    # every chunk of that group, on either side of the pair.
    with_indexed_texts = salted_join(
        chunk_pairs,
        chunks.toDF("indexed_chunk", "indexed_texts"),
        ["indexed_chunk"],
        "chunk",
    )
    with_both_texts = salted_join(
        with_indexed_texts, chunks, ["chunk"], "indexed_chunk"
    )
    return with_both_texts.mapInArrow(
        compare_chunk_pairs, "node long, other long, similarity double"
    )


def _compare_chunks(
    probe_texts: list[dict],
    indexed: list[dict],
    shingle_words: int,
    percent: int,
    all_links: bool,
) -> Iterator[dict]:
    """Match each probe text to similar, smaller indexed texts and yield edges between their components.

    Unless ``all_links`` is set, skip pairs that are already connected by earlier edges.
    """
    inverted_index = defaultdict(set)
    for row, text in enumerate(indexed):
        for signature in text["indexed"]:
            inverted_index[signature].add(row)

    shingle_ids, bitmaps, parents = {}, {}, {}

    def get_bitmap(text: dict) -> int:
        if text["node"] not in bitmaps:
            shingles = _build_shingle_set(text["text"], shingle_words)
            bit_positions = [
                shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingle in shingles
            ]
            bitmaps[text["node"]] = int.from_bytes(
                np.packbits(np.bincount(bit_positions), bitorder="little"), "little"
            )
        return bitmaps[text["node"]]

    def find_root(component: int) -> int:
        while component in parents:
            component = parents[component]
        return component

    for text in probe_texts:
        for row in set().union(
            *(
                inverted_index.get(signature, ())
                for signature in text["indexed"] + text["probes"]
            )
        ):
            candidate = indexed[row]
            if (candidate["size"], candidate["node"]) >= (text["size"], text["node"]):
                continue
            if (100 + percent) * min(text["shared"], candidate["shared"]) < percent * (
                text["size"] + candidate["size"]
            ):
                continue
            min_root, max_root = sorted(
                [find_root(text["component"]), find_root(candidate["component"])]
            )
            if min_root == max_root:
                continue
            left = get_bitmap(text)
            right = get_bitmap(candidate)
            intersection_size = (left & right).bit_count()
            union_size = (left | right).bit_count()
            if 100 * intersection_size >= percent * union_size:
                yield {
                    "node": text["component"],
                    "other": candidate["component"],
                    "similarity": intersection_size / union_size,
                }
                if not all_links:
                    parents[max_root] = min_root
