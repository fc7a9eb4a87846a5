"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded by *binding* its three
letter vectors: each is rotated by its distance from the end, and the results are multiplied
element-wise. Text profiles and language prototypes are built by *bundling* (summing) trigram
vectors. A text is assigned the language whose prototype has the highest cosine similarity to its profile.

Trigrams are weighted by the square root of their count, so that a repeated word cannot dominate
the profile. All non-letter characters are treated as word separators.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.corpus import (
    DOCUMENTS_SCHEMA,
    document_key,
    splitmix64,
    exclude_documents,
)
from touchline.sources.folders import checkpoint_and_clean_shuffle

UNDETERMINED = "und"
DIMENSIONS = 2048

# Bits per code point when packing a trigram into a single integer.
CODE_BITS = 21

# Maximum number of characters, texts and trigram vectors that a task processes at once.
PIECE_CHARS = 1 << 20
BLOCK_TEXTS = 256
BLOCK_TRIGRAMS = 2048

# Number of shards used to bundle each language's prototype in parallel.
PROTOTYPE_SHARDS = 16


@dataclass(frozen=True)
class Prototypes:
    """The learned languages, sorted by name, and a unit vector for each."""

    languages: list[str]
    vectors: np.ndarray


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on two thirds of the documents and holding out the rest.

    Documents with a null id are never held out.
    """
    documents = spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/documents.parquet"
    )
    documents = documents.withColumn(
        "held_out", (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    )
    prototypes = learn_prototypes(documents.where(~F.col("held_out")))
    return predict_language(documents, prototypes).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def filter_identified_documents(
    documents: DataFrame, min_score_ratio: float = 1 / 3
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``.

    The expected cosine similarity depends on text length and language. A text with n distinct trigrams
    scores about sqrt(n / (n + h)), where h is fitted per language as the median over its labelled
    documents. A document is kept if it exceeds ``min_score_ratio`` times the expected score for its
    predicted language.

    Rows are not modified, and duplicate rows are kept or dropped together. If no documents are labelled
    there are no prototypes, so only those without letters are dropped. Empty input produces an empty result.
    """
    prototypes = learn_prototypes(documents)
    if not prototypes.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    scored = documents.select(
        document_key().alias("key"),
        "lang",
        _nearest_language(prototypes).alias("nearest"),
    )
    scored = checkpoint_and_clean_shuffle(scored.select("key", "lang", "nearest.*"))

    score = F.col("score")
    n_trigrams = F.col("n_trigrams")
    curve_params = (
        scored.where((F.col("lang") == F.col("lang_pred")) & (score > 0))
        .groupBy("lang_pred")
        .agg(
            F.percentile_approx(
                F.round(n_trigrams / score**2 - n_trigrams), 0.5
            ).alias("half_way")
        )
    )
    expected_score = F.zeroifnull(
        F.sqrt(F.try_divide(n_trigrams, n_trigrams + F.col("half_way")))
    )
    rejected = scored.join(F.broadcast(curve_params), "lang_pred", "left").where(
        score <= min_score_ratio * expected_score
    )
    return exclude_documents(documents, rejected)


def learn_prototypes(documents: DataFrame) -> Prototypes:
    """Build a prototype vector for each ``lang`` from all of its texts.

    Rows with a null ``lang`` or ``text`` are skipped, and duplicate rows are counted each time.
    Empty input produces no prototypes.
    """

    def count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                trigrams, counts = _count_trigrams(" ".join(texts))
                yield pd.DataFrame(
                    {"lang": language, "trigram": trigrams, "count": counts}
                )

    def bundle_shard(shard: pd.DataFrame) -> pd.DataFrame:
        vectors = _bundle_profiles(
            [(shard["trigram"].to_numpy(), shard["count"].to_numpy())]
        )
        return pd.DataFrame(
            {
                "lang": shard["lang"].iloc[0],
                "dimension": range(DIMENSIONS),
                "value": vectors[0],
            }
        )

    sums = (
        documents.select("lang", "text")
        .dropna()
        .mapInPandas(count_trigrams, "lang string, trigram long, count long")
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang", F.pmod(F.hash("trigram"), F.lit(PROTOTYPE_SHARDS)))
        .applyInPandas(bundle_shard, "lang string, dimension int, value double")
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    vectors = sums["value"].to_numpy().reshape(-1, DIMENSIONS)
    return Prototypes(
        sums["lang"].unique().to_pylist(),
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
    )


def predict_language(documents: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add the language predicted from each full text as ``lang_pred``, and its cosine similarity as ``score``.

    Existing columns with those names are overwritten. Ties are broken by language name, and negative
    scores are clipped to 0. Texts that are null or contain no letters get ``und`` and 0, as do all texts
    when there are no prototypes. All rows are preserved, including duplicates, and empty input produces
    an empty result.
    """
    prediction = _nearest_language(prototypes)
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _nearest_language(prototypes: Prototypes) -> Column:
    """Return a struct column with the ``lang_pred``, ``score`` and distinct trigram count of ``text``."""

    @F.pandas_udf("lang_pred string, score double, n_trigrams long")
    def predict_batch(texts: pd.Series) -> pd.DataFrame:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        n_trigrams = np.zeros(len(texts), np.int64)
        for start in range(0, len(texts) if prototypes.languages else 0, BLOCK_TEXTS):
            trigram_bags = [
                _count_trigrams(text or "")
                for text in texts.iloc[start : start + BLOCK_TEXTS]
            ]
            n_trigrams[start : start + BLOCK_TEXTS] = [
                len(trigrams) for trigrams, _ in trigram_bags
            ]
            profiles = _bundle_profiles(trigram_bags)
            norms = np.linalg.norm(profiles, axis=1)
            nonzero_rows = np.flatnonzero(norms)
            similarities = (
                profiles[nonzero_rows]
                @ prototypes.vectors.T
                / norms[nonzero_rows, None]
            )
            languages[start + nonzero_rows] = np.take(
                prototypes.languages, similarities.argmax(axis=1)
            )
            scores[start + nonzero_rows] = similarities.max(axis=1).clip(0, 1)
        return pd.DataFrame(
            {"lang_pred": languages, "score": scores, "n_trigrams": n_trigrams}
        )

    return predict_batch("text")


def _count_trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct lowercased trigrams centred on each letter of a text, and their counts."""
    text = f" {text.lower()} "
    partial_counts = []
    for start in range(0, len(text), PIECE_CHARS):
        code_points = np.frombuffer(
            text[start : start + PIECE_CHARS + 2].encode("utf-32-le"), np.uint32
        )
        is_letter = np.char.isalpha(code_points.view("U1"))
        code_points = np.where(is_letter, code_points, ord(" ")).astype(np.int64)
        trigrams = (
            code_points[:-2] << 2 * CODE_BITS
            | code_points[1:-1] << CODE_BITS
            | code_points[2:]
        )
        partial_counts.append(np.unique(trigrams[is_letter[1:-1]], return_counts=True))
    if len(partial_counts) == 1:
        return partial_counts[0]
    trigrams, counts = (np.concatenate(parts) for parts in zip(*partial_counts))
    trigrams, trigram_indices = np.unique(trigrams, return_inverse=True)
    return trigrams, np.bincount(trigram_indices, counts).astype(np.int64)


def _bind_trigrams(trigrams: np.ndarray) -> np.ndarray:
    """Encode each trigram as a bipolar (+1/-1) row vector.

    Letter vectors are pseudorandom bits seeded by code point, so they are identical across tasks
    for any script. Rotation shifts whole 64-bit words, and sign multiplication is implemented as XOR.
    """
    n_words = DIMENSIONS // 64
    bits = np.zeros((len(trigrams), n_words), np.uint64)
    for rotation in range(3):
        code_points = (trigrams >> rotation * CODE_BITS) % (1 << CODE_BITS)
        vectors = splitmix64(
            (code_points[:, None] * n_words + np.arange(n_words)).astype(np.uint64)
        )
        bits ^= np.roll(vectors, rotation, axis=1)
    return (1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)).astype(
        np.float32
    )


def _bundle_profiles(trigram_bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Compute one profile per ``(distinct trigrams, counts)`` pair as the weighted sum of its trigram vectors.

    Weights are rounded to multiples of 0.25 to make the floating-point sums exact, so a profile does
    not depend on the other texts in its block.
    """
    bag_indices = np.repeat(
        np.arange(len(trigram_bags)), [len(trigrams) for trigrams, _ in trigram_bags]
    )
    trigrams, counts = (np.concatenate(parts) for parts in zip(*trigram_bags))
    trigrams, trigram_indices = np.unique(trigrams, return_inverse=True)
    profiles = np.zeros((len(trigram_bags), DIMENSIONS))
    for start in range(0, len(trigrams), BLOCK_TRIGRAMS):
        vectors = _bind_trigrams(trigrams[start : start + BLOCK_TRIGRAMS])
        block_entries = np.flatnonzero(
            trigram_indices // BLOCK_TRIGRAMS == start // BLOCK_TRIGRAMS
        )
        weights = np.zeros((len(trigram_bags), len(vectors)), np.float32)
        weights[bag_indices[block_entries], trigram_indices[block_entries] - start] = (
            np.rint(4 * np.sqrt(counts[block_entries])) / 4
        )
        profiles += weights @ vectors
    return profiles
