"""Toxicity scoring with a bag-of-subwords classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A word's embedding is the sum of the embeddings of its character 3- to 6-grams, a text's embedding
is the mean of its word embeddings, and a linear softmax maps that to the probability of being toxic.
The embeddings and the softmax are trained jointly. A misspelling unseen in training still shares
most of the word's n-grams, and so has a similar embedding.

Only n-grams whose presence is informative about the label get an embedding; the rest are zero.
A few words make a long text toxic, and noise from a million uninformative embeddings would mask them.
For the same reason the embeddings need large norms, so a benign word that shares a syllable with an
insult could flip the prediction for a short text. To counter this, the more evenly an n-gram is
spread over both labels, the more its embedding is shrunk, and every bag is padded with neutral words.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.corpus import (
    BLOCK_BYTES,
    DOCUMENTS_SCHEMA,
    SLICE_BYTES,
    WORD_PATTERN,
    expand_run_lengths,
    slice_by_bytes,
)
from touchline.sources.folders import checkpoint_and_clean_shuffle

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 22
BUCKETS = 1 << BUCKET_BITS

# Minimum G statistic for an n-gram to get an embedding; 7 corresponds to p < 0.01.
MIN_EVIDENCE = 7.0

# An n-gram's contrast is the absolute log ratio of its frequencies under the two labels. It needs
# MIN_CONTRAST to get an embedding, which is scaled down below CLEAR_CONTRAST.
MIN_CONTRAST = 1.0
CLEAR_CONTRAST = 5.0

# Number of zero-vector padding words included in every text's mean embedding.
PADDING_WORDS = 30

DIMENSIONS = 8
STEPS = 200
LEARNING_RATE = 0.5
WEIGHT_DECAY = 0.003


@dataclass(frozen=True)
class SubwordModel:
    """The selected hash buckets, their embeddings, and the parameters of the softmax over (clean, toxic)."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def score_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document, training on the labels of three quarters of them and holding out the rest.

    A document with a null id is not held out.
    """
    documents = spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = spark.read.schema("doc_id long, toxic int").parquet(
        f"{data_dir}/labels.parquet"
    )
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_model(documents, labels.where(~is_held_out))
    return predict_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def train_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> SubwordModel:
    """Fit a model on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic``. Label rows with a null are dropped, a document with
    conflicting labels is toxic, an id with several texts contributes one of them, and texts are
    deduplicated. Spark selects all informative n-grams and counts them in each full text, and only
    these counts are collected. With no documents, no labels or only one class, the model gives
    every text the same score.
    """
    sample = (
        labels.select("doc_id", (F.col("toxic") == 1).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    # Near-duplicates almost always share their smallest shingle hashes. Without deduplication, every
    # rare word in a widely copied toxic text would look more informative than the insults.
    words = F.col("words")
    shingles = F.transform(
        words,
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )
    examples = checkpoint_and_clean_shuffle(
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        .withColumn("sketch", F.slice(F.sort_array(shingles), 1, 3))
        .groupBy("toxic", "sketch")
        .agg(F.max("text").alias("text"))
        .drop("sketch")
    )
    buckets, contrasts = _select_informative_buckets(examples)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slice_by_bytes(batch["text"], SLICE_BYTES):
                rows, matched_buckets, frequencies = _compute_ngram_frequencies(
                    batch["text"][block], buckets
                )
                offsets = np.searchsorted(rows, np.arange(block.stop - block.start + 1))
                columns = pa.ListArray.from_arrays(
                    offsets, np.searchsorted(buckets, matched_buckets).astype(np.int32)
                )
                features = {
                    "columns": columns,
                    "shares": pa.ListArray.from_arrays(
                        offsets, frequencies.astype(np.float32)
                    ),
                }
                yield pa.record_batch(
                    {
                        "order": batch["order"][block],
                        "toxic": batch["toxic"][block],
                        **features,
                    }
                )

    training_data = (
        examples.withColumn("order", F.xxhash64("text", "toxic"))
        .mapInArrow(
            count_ngrams,
            "order long, toxic boolean, columns array<int>, shares array<float>",
        )
        .toArrow()
        .sort_by("order")
    )
    return _fit(training_data, buckets, (contrasts / CLEAR_CONTRAST) ** 2)


def predict_toxicity(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Add or replace a ``score`` column with the probability that each full ``text`` is toxic.

    A null or empty text has a zero embedding, so it scores the same as a text with no informative n-grams.
    All rows are preserved, including duplicates, and an empty input gives an empty result.
    """

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        # Averaging and the softmax weights are both linear, so each embedding is reduced to log-odds first.
        bucket_log_odds = np.zeros(BUCKETS, np.float32)
        bucket_log_odds[model.buckets] = model.vectors @ (
            model.weights[:, 1] - model.weights[:, 0]
        )
        log_odds = np.full(len(texts), model.bias[1] - model.bias[0])
        for block in slice_by_bytes(texts, BLOCK_BYTES // 4):
            words, lengths = _split_words(texts[block])
            word_indices, buckets = _hash_subwords(words.dictionary)
            word_log_odds = np.bincount(
                word_indices, bucket_log_odds[buckets], len(words.dictionary)
            )[words.indices.to_numpy()]
            log_odds[block] += np.bincount(
                expand_run_lengths(lengths)[0], word_log_odds, len(lengths)
            ) / (lengths + PADDING_WORDS)
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    return documents.withColumn("score", predict_probability("text"))


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on whitespace, returning one dictionary-encoded array of all words and each text's word count."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(tokens.flatten(), "")
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return tokens.flatten().dictionary_encode().filter(is_word), np.bincount(
        text_indices, minlength=len(texts)
    )


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams of ``<word>``, after lowercasing the word and trimming its punctuation.

    Returns each n-gram's word index, in ascending order, and its bucket.
    """
    delimited_words = pc.binary_join_element_wise(
        "<", pc.utf8_trim(pc.utf8_lower(words), string.punctuation), ">", ""
    )
    code_points = np.frombuffer(
        "".join(delimited_words.to_numpy(zero_copy_only=False)).encode("utf-32-le"),
        np.uint32,
    )
    lengths = pc.utf8_length(delimited_words).to_numpy()
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(
        len(code_points)
    )

    hashes = np.zeros(len(code_points), np.uint32)
    buckets = []
    for length in range(1, NGRAM_LENGTHS.stop):
        hashes = (hashes ^ hashes >> 15 ^ np.roll(code_points, 1 - length)) * 0x9E3779B1
        if length in NGRAM_LENGTHS:
            buckets.append(hashes >> 32 - BUCKET_BITS)
    fits_in_word = np.column_stack(
        [remaining_chars >= length for length in NGRAM_LENGTHS]
    )
    ngrams_per_word = sum(
        np.maximum(lengths - length + 1, 0) for length in NGRAM_LENGTHS
    )
    return np.repeat(np.arange(len(lengths)), ngrams_per_word), np.column_stack(
        buckets
    )[fits_in_word].astype(np.int32)


def _compute_ngram_frequencies(
    texts: pa.Array, only: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, bucket and frequency (count / padded word count) for each bucket in each text."""
    words, lengths = _split_words(texts)
    word_indices, buckets = _hash_subwords(words.dictionary)
    if only is not None:
        is_selected = np.isin(buckets, only, kind="table")
        word_indices = word_indices[is_selected]
        buckets = buckets[is_selected]
    starts = np.searchsorted(word_indices, np.arange(len(words.dictionary) + 1))

    text_word_keys, pair_counts = np.unique(
        expand_run_lengths(lengths)[0] << 32 | words.indices.to_numpy(),
        return_counts=True,
    )
    rows, pair_word_indices = np.divmod(text_word_keys, 1 << 32)
    pair_indices, offsets = expand_run_lengths(np.diff(starts)[pair_word_indices])
    text_bucket_keys = (
        rows[pair_indices] * BUCKETS
        + buckets[starts[pair_word_indices][pair_indices] + offsets]
    )
    counts = pd.Series(pair_counts[pair_indices]).groupby(text_bucket_keys).sum()
    rows, buckets = np.divmod(counts.index.to_numpy(np.int64), BUCKETS)
    return rows, buckets, counts.to_numpy() / (lengths[rows] + PADDING_WORDS)


def _select_informative_buckets(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets whose presence depends on the label according to a G-test, and their contrasts."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int32)
        for batch in batches:
            labels = batch["toxic"].to_numpy(zero_copy_only=False).astype(int)
            for block in slice_by_bytes(batch["text"], SLICE_BYTES):
                rows, buckets, _ = _compute_ngram_frequencies(batch["text"][block])
                np.add.at(
                    counts.ravel(), labels[block][rows] * BUCKETS + buckets, np.int32(1)
                )
        seen_buckets = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {
                "bucket": seen_buckets,
                "clean": counts[0, seen_buckets],
                "toxic": counts[1, seen_buckets],
            }
        )

    def log_likelihood(toxic_count: Column, clean_count: Column) -> Column:
        return sum(
            F.when(
                count > 0, count * F.log(count / (toxic_count + clean_count))
            ).otherwise(0.0)
            for count in (toxic_count, clean_count)
        )

    total_toxic, total_clean = map(
        F.lit, examples.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    )
    toxic_count = F.sum("toxic")
    clean_count = F.sum("clean")
    split_log_likelihood = log_likelihood(toxic_count, clean_count) + log_likelihood(
        total_toxic - toxic_count, total_clean - clean_count
    )
    contrast = F.abs(
        F.log((toxic_count + 0.5) / (total_toxic + 1))
        - F.log((clean_count + 0.5) / (total_clean + 1))
    )
    informative_buckets = (
        examples.mapInArrow(count_doc_frequencies, "bucket long, clean int, toxic int")
        .groupBy("bucket")
        .agg(
            (
                2 * (split_log_likelihood - log_likelihood(total_toxic, total_clean))
            ).alias("evidence"),
            contrast.alias("contrast"),
        )
        .where(
            (F.col("evidence") >= MIN_EVIDENCE) & (F.col("contrast") >= MIN_CONTRAST)
        )
        .toArrow()
        .sort_by("bucket")
    )
    return (
        informative_buckets["bucket"].to_numpy(),
        informative_buckets["contrast"].to_numpy(),
    )


def _fit(
    training_data: pa.Table, buckets: np.ndarray, scales: np.ndarray
) -> SubwordModel:
    """Minimise the cross-entropy jointly over the embeddings and the softmax, with full-batch Adam.

    Each embedding is learned in units of its bucket's scale, so a smaller scale means stronger weight decay.
    """
    rows = pc.list_parent_indices(training_data["columns"]).to_numpy()
    columns = pc.list_flatten(training_data["columns"]).to_numpy()
    features = pc.list_flatten(training_data["shares"]).to_numpy() * scales[columns]
    targets = np.eye(2)[training_data["toxic"].to_numpy().astype(int)]

    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.01, (len(buckets), DIMENSIONS))
    weights = rng.normal(0, 0.1, (DIMENSIONS, 2))
    bias = np.zeros(2)
    parameters = [embeddings, weights, bias]
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, STEPS + 1):
        # Compute (features @ embeddings) @ weights as features @ (embeddings @ weights), which is cheaper.
        coefficients = (embeddings @ weights).T
        logits = bias + np.column_stack(
            [
                np.bincount(rows, features * coef[columns], len(training_data))
                for coef in coefficients
            ]
        )
        errors = (
            np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
            - targets
        )
        coef_gradients = np.column_stack(
            [
                np.bincount(columns, features * error[rows], len(buckets))
                for error in errors.T
            ]
        )
        gradients = [
            coef_gradients @ weights.T + WEIGHT_DECAY * embeddings,
            embeddings.T @ coef_gradients + WEIGHT_DECAY * weights,
            errors.sum(axis=0),
        ]
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            step_size = (
                LEARNING_RATE
                * (1 - step / STEPS)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
    return SubwordModel(buckets, embeddings * scales[:, None], weights, bias)
