"""Benchmark decontamination: find document passages that are near-duplicates of a benchmark item.

A sliding window of the item's length moves over each document, one word at a time. Windows and items get
a 64-bit SimHash of their words (Charikar, 2002). Multi-index hashing (Norouzi et al., 2012) pairs
each window with every item of its length within Hamming distance ``radius``. Candidate pairs are then
verified by the exact cosine similarity of their weighted shingles.

A prefilter skips fingerprinting for the vast majority of windows, which contain too few benchmark
shingles to reach the similarity threshold with any item. It does not affect the results.

Words are lowercased sequences of letters, marks and digits. No Python runs on the executors.
"""

import math
from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.skew import (
    materialise_distinct_keys,
    salted_join,
    with_group_aggregates,
)
from touchline.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    document_key,
    exclude_documents,
)
from touchline.sources.folders import checkpoint_and_clean_shuffle

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Bit widths of the blocks that a fingerprint is split into for indexing.
BLOCK_BITS = (13, 13, 13, 13, 12)

# Target recall of the default radius for pairs exactly at the similarity threshold.
BORDERLINE_RECALL = 0.97

# The benchmark's shingle hashes are counted first and broadcast only if they do not exceed this limit.
MAX_BROADCAST_SHINGLES = 5_000_000


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each contaminated document, with its most similar passage for each matching benchmark item."""
    documents = spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark = spark.read.schema(BENCHMARK_SCHEMA).parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return find_contaminated_passages(documents, benchmark).drop("key")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents flagged by ``find_contaminated_passages`` and return the remaining rows unchanged."""
    return exclude_documents(
        documents, find_contaminated_passages(documents, benchmark)
    )


def find_contaminated_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int | None = None,
    min_line_share: float = 0.1,
) -> DataFrame:
    """Return one row per matching (document, item) pair, describing the most similar window.

    The columns are ``doc_id``, the ``document_key`` as ``key``, ``item_id``, ``similarity``, the Hamming
    ``distance`` between fingerprints, and the window's zero-based ``start_word`` and ``n_words``. Ties
    go to the longest window, then the earliest. A document shorter than an item is a single window.
    ``radius`` defaults to ``get_hamming_radius(min_similarity)``.

    A shingle found in n differently worded items has weight 1 / sqrt(n), or 1 if found in none, which
    down-weights prompts shared by many items. Items so short that a one-word edit would prevent a match
    use shorter shingles, down to two words. A single-word item matches any occurrence of that word.

    Upstream cleaning may have removed some lines of a leaked item. A line is therefore also matched on
    its own, using full-length shingles, if its shingles unique to the item make up at least
    ``min_line_share`` of the item's squared weight. Lines shared between items never qualify.

    Null texts and texts without words never match, duplicate rows in either input count once, and
    the result is empty if either input is empty.
    """
    radius = get_hamming_radius(min_similarity) if radius is None else radius
    if (
        shingle_words < 1
        or not 0 < min_similarity <= 1
        or radius < 0
        or min_line_share <= 0
    ):
        raise ValueError(
            "radius must not be negative, the other settings positive, and min_similarity at most 1."
        )
    items = checkpoint_and_clean_shuffle(
        benchmark.select("item_id", "text", _tokenize("text").alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("wording", F.xxhash64("words"))
    )
    shared = checkpoint_and_clean_shuffle(_find_shared_shingles(items, shingle_words))
    item_passages = checkpoint_and_clean_shuffle(
        _build_benchmark_passages(
            items, shared, shingle_words, min_similarity, min_line_share
        )
    )
    passages = _with_squared_weights(
        item_passages.drop("item_id").distinct(), shared
    ).withColumn("n_words", F.size("words"))
    passages = checkpoint_and_clean_shuffle(_with_simhash(passages))

    texts = documents.select(document_key().alias("key"), "text")
    words = _tokenize("text").alias("words")
    prefilter = checkpoint_and_clean_shuffle(
        _build_shingle_prefilter(passages, min_similarity)
    )
    starts = checkpoint_and_clean_shuffle(
        _find_candidate_starts(texts.select("key", words), prefilter)
    )
    windows = (
        texts.join(materialise_distinct_keys(starts, ["key"]), "key", "left_semi")
        .dropDuplicates(["key"])
        .join(starts, "key")
        .select("key", "n_words", "starts", words)
        .withColumn("start_word", F.explode("starts"))
        .select(
            "key",
            "n_words",
            "start_word",
            F.slice("words", F.col("start_word") + 1, "n_words").alias("words"),
        )
        .withColumn("window", F.monotonically_increasing_id())
    )
    windows = checkpoint_and_clean_shuffle(_with_simhash(windows))

    candidates = checkpoint_and_clean_shuffle(
        _join_within_hamming_radius(windows, passages, radius)
    ).join(windows, "window")
    matches = _with_cosine_similarity(candidates, passages, shared).filter(
        F.col("similarity") >= min_similarity
    )
    best_match = F.min_by(
        F.struct("similarity", "distance", "start_word", "n_words"),
        F.struct(-F.col("similarity"), -F.col("n_words"), "start_word", "distance"),
    )
    return (
        salted_join(
            checkpoint_and_clean_shuffle(matches),
            item_passages.select("passage", "item_id"),
            ["passage"],
            "key",
        )
        .groupBy("key", "item_id")
        .agg(best_match.alias("best"))
        .select("key.doc_id", "key", "item_id", "best.*")
    )


def get_hamming_radius(similarity: float) -> int:
    """Return the smallest Hamming radius that achieves ``BORDERLINE_RECALL`` at this cosine similarity.

    Each bit of two SimHashes differs with probability theta / pi, where theta is the angle between the text vectors.
    """
    n_bits = sum(BLOCK_BITS)
    p_flip = math.acos(similarity) / math.pi
    pmf = (
        math.comb(n_bits, count) * p_flip**count * (1 - p_flip) ** (n_bits - count)
        for count in range(n_bits + 1)
    )
    return sum(recall < BORDERLINE_RECALL for recall in accumulate(pmf))


def _tokenize(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def _build_shingles() -> Column:
    """Return the distinct ``width``-word shingles of the ``words`` column."""
    last_start = F.size("words") - F.col("width") + 1
    starts = F.when(last_start > 0, F.sequence(F.lit(1), last_start)).otherwise(
        F.array()
    )
    return F.array_distinct(
        F.transform(
            starts, lambda start: F.array_join(F.slice("words", start, "width"), " ")
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _find_shared_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Find shingles of any width shared by differently worded items, with their squared weight as ``shingle_mass``."""
    return (
        items.select("words")
        .distinct()
        .withColumn("width", F.explode(F.sequence(F.lit(1), F.lit(shingle_words))))
        .select(F.explode(_build_shingles()).alias("shingle"))
        .groupBy("shingle")
        .agg((1 / F.count("*")).alias("shingle_mass"))
        .filter(F.col("shingle_mass") < 1)
    )


def _with_squared_weights(passages: DataFrame, shared: DataFrame) -> DataFrame:
    """Add ``masses``, a map of shingle to squared weight, and their sum as ``mass``. Input rows must be distinct."""
    shingles = passages.withColumn("shingle", F.explode(_build_shingles()))
    mass = F.coalesce("shingle_mass", F.lit(1.0))
    squared_weights = (
        salted_join(
            shingles.select("passage", "shingle"),
            shared,
            ["shingle"],
            "passage",
            "left",
        )
        .groupBy("passage")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("shingle", mass))).alias(
                "masses"
            ),
            F.sum(mass).alias("mass"),
        )
    )
    return passages.join(squared_weights, "passage")


def _build_benchmark_passages(
    items: DataFrame,
    shared: DataFrame,
    shingle_words: int,
    min_similarity: float,
    min_line_share: float,
) -> DataFrame:
    """Build the passages to match per ``item_id``: ``words``, shingle ``width`` and a hash of both as ``passage``."""
    passage = F.xxhash64("words", "width").alias("passage")
    n_words = F.size("words")
    item_and_lines = F.array_prepend(
        F.transform(F.split("text", "\n"), _tokenize), F.col("words")
    )
    segments = (
        items.select("item_id", "wording", F.explode(item_and_lines).alias("words"))
        .distinct()
        .withColumns(
            {
                "width": F.lit(shingle_words),
                "passage": F.xxhash64("item_id", "wording", "words"),
            }
        )
    )
    is_full_item = F.xxhash64("words") == F.col("wording")
    n_unique = F.size(F.filter(F.map_values("masses"), lambda mass: mass == 1)).alias(
        "n_own"
    )
    segments = checkpoint_and_clean_shuffle(
        _with_squared_weights(segments, shared).select(
            *segments.columns, "mass", n_unique
        )
    )
    lines = (
        segments.filter(~is_full_item)
        .drop("mass")
        .join(
            segments.filter(is_full_item)
            .groupBy("wording")
            .agg(F.min("mass").alias("mass")),
            "wording",
        )
        .filter(F.col("n_own") >= min_line_share * F.col("mass") - 1e-9)
    )

    # A one-word edit changes up to w of an item's n - w + 1 shingles; at least min_similarity of them must remain.
    max_width = F.floor(
        (1 - min_similarity) * (n_words + 1) / (2 - min_similarity) + 1e-9
    ).cast("int")
    full_items = items.withColumn(
        "width", F.least(F.greatest(max_width, F.lit(2)), n_words, F.lit(shingle_words))
    )
    full_items, lines = (
        df.select("item_id", passage, "words", "width") for df in (full_items, lines)
    )
    return full_items.union(lines).distinct()


def _build_shingle_prefilter(passages: DataFrame, min_similarity: float) -> DataFrame:
    """Return informative shingle hashes per passage length and width, with the minimum hit count as ``needed``.

    A match must share ``min_similarity**2`` of the passage's squared weight. Low-weight shingles, such as
    those of a common prompt, are assumed to match, since together they contribute less than half of that.
    """
    masses = F.map_values("masses")
    min_overlap = min_similarity**2 * F.col("mass")
    cutoff = min_overlap / 2 / F.size(masses)
    assumed_overlap = _array_sum(F.filter(masses, lambda mass: mass < cutoff))
    thresholds = passages.select(
        "passage",
        "n_words",
        "width",
        F.greatest(
            F.ceil((min_overlap - assumed_overlap) / F.array_max(masses) - 1e-9),
            F.lit(1),
        )
        .cast("int")
        .alias("needs"),
        F.map_keys(F.map_filter("masses", lambda _, mass: mass >= cutoff)).alias(
            "telling"
        ),
    )
    return (
        with_group_aggregates(
            thresholds, ["n_words", "width"], "passage", needed=("min", "needs")
        )
        .withColumn("shingle", F.explode("telling"))
        .select(
            "n_words",
            "width",
            "needed",
            F.xxhash64(F.split("shingle", " ")).alias("shingle_hash"),
        )
        .distinct()
    )


def _find_candidate_starts(documents: DataFrame, prefilter: DataFrame) -> DataFrame:
    """Find the ``starts`` of windows with enough prefilter hits, per document and passage length."""
    n_shingles, widths = prefilter.agg(F.count("*"), F.collect_set("width")).first()
    words = F.col("words")
    position = F.col("position")
    hashes = [
        F.xxhash64(*(F.get(words, position + offset) for offset in range(width)))
        for width in widths or [1]
    ]
    shingles = documents.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.size(words) - 1))
    ).select(
        "key",
        F.size(words).alias("length"),
        "position",
        F.explode(F.array(*hashes)).alias("shingle_hash"),
    )
    if n_shingles <= MAX_BROADCAST_SHINGLES:
        hits = shingles.join(F.broadcast(prefilter), "shingle_hash")
    else:
        hits = salted_join(shingles, prefilter, ["shingle_hash"], "key")

    positions = F.col("positions")
    last_start = F.greatest(F.col("length") - F.col("n_words"), F.lit(0))

    def get_starts(first_hit: Column, index: Column) -> Column:
        """Return start offsets of windows with ``first_hit`` as their first hit and at least ``needed`` hits."""
        last_required_hit = F.get(positions, index + F.col("needed") - 1)
        after_prev_hit = F.coalesce(F.get(positions, index - 1) + 1, F.lit(0))
        earliest = F.greatest(
            last_required_hit + F.col("width") - F.col("n_words"), after_prev_hit
        )
        latest = F.least(first_hit, last_start)
        return F.when(
            last_required_hit.isNotNull() & (earliest <= latest),
            F.sequence(earliest, latest),
        )

    return (
        hits.groupBy("key", "length", "n_words", "width", "needed")
        .agg(F.sort_array(F.collect_set("position")).alias("positions"))
        .select(
            "key",
            "n_words",
            F.flatten(F.array_compact(F.transform(positions, get_starts))).alias(
                "starts"
            ),
        )
        .filter(F.size("starts") > 0)
    )


def _with_simhash(passages: DataFrame) -> DataFrame:
    """Add the SimHash of ``words`` as ``fingerprint``: a bitwise majority vote over the distinct words' hashes."""

    def append_bit(fingerprint: Column, bit: Column) -> Column:
        votes = F.aggregate(
            "hashes", F.lit(0), lambda acc, word_hash: acc + F.getbit(word_hash, bit)
        )
        return F.shiftleft(fingerprint, 1).bitwiseOR(
            (2 * votes > F.size("hashes")).cast("long")
        )

    fingerprint = F.aggregate(
        F.sequence(F.lit(63), F.lit(0)), F.lit(0).cast("long"), append_bit
    )
    hashes = F.transform(F.array_distinct("words"), lambda word: F.xxhash64(word))
    return (
        passages.withColumn("hashes", hashes)
        .withColumn("fingerprint", fingerprint)
        .drop("hashes")
    )


def _join_within_hamming_radius(
    windows: DataFrame, passages: DataFrame, radius: int
) -> DataFrame:
    """Join each ``window`` to every ``passage`` of its length whose fingerprint differs in at most ``radius`` bits.

    Such fingerprints differ by at most ``radius // len(BLOCK_BITS)`` bits in at least one block. Each passage
    is therefore indexed under every such variant of its blocks, and windows probe the index with their exact blocks.
    """
    masks, block_variants, shift = [], [], 0
    for width in BLOCK_BITS:
        bits = [
            1 << shift + bit if shift + bit < 63 else -(1 << 63) for bit in range(width)
        ]
        masks.append(sum(bits))
        flips = (
            sum(subset)
            for count in range(radius // len(BLOCK_BITS) + 1)
            for subset in combinations(bits, count)
        )
        flips = F.from_json(F.lit(str(list(flips))), "array<long>")
        block_variants.append(
            F.struct(F.lit(sum(bits)).alias("mask"), flips.alias("flips"))
        )
        shift += width

    mask = F.col("mask")
    fingerprint = F.col("fingerprint")
    index = (
        passages.select("passage", "n_words", "fingerprint")
        .select("*", F.inline(F.array(*block_variants)))
        .withColumn("flip", F.explode("flips"))
        .withColumn("block", fingerprint.bitwiseXOR(F.col("flip")).bitwiseAND(mask))
        .select("passage", "n_words", "mask", "block", fingerprint.alias("sought"))
    )
    probes = windows.withColumn("mask", F.explode(F.lit(masks))).withColumn(
        "block", fingerprint.bitwiseAND(mask)
    )
    distance = F.bit_count(fingerprint.bitwiseXOR(F.col("sought")))
    return (
        salted_join(probes, index, ["n_words", "mask", "block"], "window")
        .filter(distance <= radius)
        .groupBy("window")
        .agg(
            F.collect_set(F.struct("passage", distance.alias("distance"))).alias("near")
        )
        .select("window", F.inline("near"))
    )


def _with_cosine_similarity(
    candidates: DataFrame, passages: DataFrame, shared: DataFrame
) -> DataFrame:
    """Compute the cosine similarity of weighted shingles for each (window, passage) pair, to 12 decimal places.

    Weights of overlapping shingles are summed within the row, so only the window's few remaining shingles
    need a lookup. Both joins are salted against skew, as one item may have leaked into much of the corpus.
    """
    in_window = F.map_from_arrays(
        "shingles", F.array_repeat(F.lit(1), F.size("shingles"))
    )
    overlap = F.map_zip_with(
        "masses",
        in_window,
        lambda _, mass, indicator: F.coalesce(mass * indicator, F.lit(0.0)),
    )
    pair_cols = [
        "key",
        "window",
        "passage",
        "mass",
        "common_mass",
        "distance",
        "start_word",
        "n_words",
    ]
    pairs = checkpoint_and_clean_shuffle(
        salted_join(
            candidates,
            passages.select("passage", "width", "masses", "mass"),
            ["passage"],
            "window",
        )
        .withColumns({"n_words": F.size("words"), "shingles": _build_shingles()})
        .withColumn("common_mass", _array_sum(F.map_values(overlap)))
        .select(
            *pair_cols, F.array_except("shingles", F.map_keys("masses")).alias("others")
        )
    )

    unmatched = pairs.filter(F.col("common_mass") > 0).select(
        *pair_cols, F.explode_outer("others").alias("shingle")
    )
    unmatched_mass = F.when(F.col("shingle").isNull(), 0.0).otherwise(
        F.coalesce("shingle_mass", F.lit(1.0))
    )
    window_mass = F.col("common_mass") + F.sum(unmatched_mass)
    return (
        salted_join(unmatched, shared, ["shingle"], "key", "left")
        .groupBy(*pair_cols)
        .agg(
            F.round(
                F.col("common_mass") / F.sqrt(F.col("mass") * window_mass), 12
            ).alias("similarity")
        )
    )
