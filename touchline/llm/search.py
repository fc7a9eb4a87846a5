"""Ranked lexical search: the top-k documents for each query, scored with integer BM25.

A score is the sum, over the query's distinct terms, of the term's IDF weight times its impact in the
document. The full score matrix is therefore a matrix product, computed in dense tiles with BLAS. A
query tile has columns only for the terms in those queries, and is multiplied by the impacts of the
same terms in a document tile. Tiles are float64 and narrow enough that no sum reaches 2^53, so the
product is exact; results are accumulated across tiles as 64-bit integers.

Documents are never shuffled. Each task keeps the top-k documents per query for its own partition.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.skew import GROUP_SALT_BUCKETS
from touchline.llm.corpus import (
    BENCHMARK_SCHEMA,
    BLOCK_BYTES,
    DOCUMENTS_SCHEMA,
    TERM_PATTERN,
    expand_run_lengths,
    slice_by_bytes,
    split_words,
)
from touchline.sources.folders import checkpoint_and_clean_shuffle

# Queries are sent to the executors in blocks of about this size, and each block scans the corpus twice.
QUERY_BLOCK_BYTES = 16 << 20

# Maximum number of queries, terms and documents per tile.
QUERY_TILE = 128
TERM_TILE = 1024
DOCUMENT_TILE = 512

MAX_IMPACT = 1_000_000

# Number of tasks whose top-k results are merged together in the first stage.
TASKS_PER_MERGE = 64


@dataclass(frozen=True)
class _Postings:
    """A document tile, its document lengths in terms, and one posting per (query term, document), sorted by term."""

    rows: pa.RecordBatch
    lengths: np.ndarray
    terms: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def search_benchmark_items(
    spark: SparkSession, data_dir: str, top: int = 50
) -> DataFrame:
    """Rank all documents for each benchmark item, to show where the item may have come from or leaked to."""
    documents = spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark = spark.read.schema(BENCHMARK_SCHEMA).parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return rank_documents(documents, benchmark, top)


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    top: int = 50,
    k1_tenths: int = 20,
    b_percent: int = 50,
) -> DataFrame:
    """Return each query's ``top`` documents scoring above 0, as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``queries`` has ``item_id`` and ``text``. Given N documents with at least one term, a term with document
    frequency df has weight floor(1000 ln((2N + 2) / (2df + 1))). Its impact is BM25's tf / (tf + k1 (1 - b +
    b length / mean length)) in millionths, with the length normalization in whole percent; both round down.

    Ties are broken by ``doc_id``, nulls last. Every row of ``documents`` is a document, so duplicate rows
    are counted and ranked separately. Rows of ``queries`` sharing an id, even null, form one query with all
    their terms. A null or empty text has no terms. The result is empty if either input is empty.
    """
    if top < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "top must be positive, k1_tenths not negative, and b_percent between 0 and 100."
        )
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    query_terms = queries.select(
        F.col("item_id").cast("long"),
        F.explode(F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)),
    )
    query_terms = checkpoint_and_clean_shuffle(
        query_terms.toDF("item_id", "term").distinct()
    )
    total_bytes = query_terms.agg(
        F.zeroifnull(F.sum(F.octet_length("term") + 16))
    ).first()[0]
    n_blocks = math.ceil(total_bytes / QUERY_BLOCK_BYTES)

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    ranked = documents.sparkSession.createDataFrame(
        [], "item_id long, rank int, doc_id long, score long"
    ).limit(0)
    for block_index in range(n_blocks):
        block = query_terms.filter(
            F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block_index
        ).toArrow()
        if len(block):
            candidates = _get_top_k_per_partition(
                texts, block, top, k1_tenths, b_percent
            )
            ranked = ranked.union(
                checkpoint_and_clean_shuffle(_merge_top_k(candidates, top))
            )
    return ranked


def _merge_top_k(candidates: DataFrame, top: int) -> DataFrame:
    """Merge per-partition top-k results in two stages, so that no single task receives all of a query's candidates."""
    merge_group = F.pmod(
        F.floor(F.spark_partition_id() / TASKS_PER_MERGE), F.lit(GROUP_SALT_BUCKETS)
    )
    candidates = candidates.withColumn("merger", merge_group)
    for partition_cols in (["item_id", "merger"], ["item_id"]):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(
                F.desc("score"), F.asc_nulls_last("doc_id")
            )
        )
        candidates = candidates.withColumn("rank", rank).filter(F.col("rank") <= top)
    return candidates.select("item_id", "rank", "doc_id", "score")


def _get_top_k_per_partition(
    texts: DataFrame, query_terms: pa.Table, top: int, k1_tenths: int, b_percent: int
) -> DataFrame:
    """Score every text against a block of (``item_id``, ``term``) rows, keeping each partition's top-k per query."""
    query_terms = query_terms.sort_by("item_id")
    queries = (
        query_terms["item_id"]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
    )
    terms = (
        query_terms["term"].combine_chunks().cast(pa.large_string()).dictionary_encode()
    )
    item_ids = queries.dictionary
    query_indices = queries.indices.to_numpy()
    vocabulary = terms.dictionary
    term_indices = terms.indices.to_numpy()

    n_documents, n_terms, doc_frequencies = _compute_corpus_statistics(
        texts, vocabulary
    )
    idf_weights = np.floor(
        1000 * np.log((2 * n_documents + 2) / (2 * doc_frequencies + 1))
    )
    tile_width = min(
        TERM_TILE, (2**53 - 1) // (int(idf_weights.max(initial=1)) * MAX_IMPACT)
    )

    def compute_impacts(postings: _Postings) -> np.ndarray:
        # The product of a document length and the document count can overflow 64 bits.
        relative_lengths = (
            b_percent * n_documents * postings.lengths.astype(object) // max(n_terms, 1)
        )
        length_norms = 100 - b_percent + relative_lengths.astype(np.int64)
        return (
            1000
            * MAX_IMPACT
            * postings.counts
            // (1000 * postings.counts + k1_tenths * length_norms[postings.owners])
        )

    def select_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_tiles = list(_tile_queries(query_indices, term_indices, tile_width))
        top_k = pa.schema(
            dict.fromkeys(["query", "doc_id", "score"], pa.int64())
        ).empty_table()
        min_scores = np.ones(len(item_ids), np.int64)
        for postings in _tile_documents(batches, vocabulary):
            impacts, candidates = compute_impacts(postings), [top_k]
            for tile_query_indices, term_tiles in query_tiles:
                scores = sum(
                    _score_tile(
                        len(tile_query_indices), *tile, idf_weights, postings, impacts
                    )
                    for tile in term_tiles
                )
                # Keep all documents tied with the k-th best score; the sort below breaks ties by doc_id.
                cutoff_index = max(scores.shape[1] - top, 0)
                thresholds = np.maximum(
                    np.partition(scores, cutoff_index)[:, cutoff_index],
                    min_scores[tile_query_indices],
                )
                rows, columns = np.nonzero(scores >= thresholds[:, None])
                hits = [
                    tile_query_indices[rows],
                    postings.rows["doc_id"].take(columns),
                    scores[rows, columns],
                ]
                candidates.append(pa.table(hits, schema=top_k.schema))

            sort_keys = [
                ("query", "ascending"),
                ("score", "descending"),
                ("doc_id", "ascending"),
            ]
            top_k = pa.concat_tables(candidates).sort_by(sort_keys)
            hit_query_indices, ranks = expand_run_lengths(
                np.bincount(top_k["query"].to_numpy())
            )
            min_scores[hit_query_indices[ranks == top - 1]] = top_k["score"].to_numpy()[
                ranks == top - 1
            ]
            top_k = top_k.filter(ranks < top)
        yield from top_k.set_column(
            0, "item_id", item_ids.take(top_k["query"])
        ).to_batches()

    return texts.mapInArrow(select_top_k, "item_id long, doc_id long, score long")


def _compute_corpus_statistics(
    texts: DataFrame, vocabulary: pa.Array
) -> tuple[int, int, np.ndarray]:
    """Return the number of texts with any term, their total term count, and each vocabulary term's document frequency."""
    totals_index = len(vocabulary)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_frequencies, occurrences = np.zeros((2, totals_index + 1), np.int64)
        for postings in _tile_documents(batches, vocabulary):
            doc_frequencies += np.append(
                np.bincount(postings.terms, minlength=totals_index),
                np.count_nonzero(postings.lengths),
            )
            occurrences[totals_index] += postings.lengths.sum()
        seen_terms = np.flatnonzero(doc_frequencies)
        yield pa.record_batch(
            {
                "term": seen_terms,
                "holders": doc_frequencies[seen_terms],
                "occurrences": occurrences[seen_terms],
            }
        )

    totals = (
        texts.select("text")
        .mapInArrow(count_terms, "term long, holders long, occurrences long")
        .groupBy("term")
        .agg(
            F.sum("holders").alias("holders"), F.sum("occurrences").alias("occurrences")
        )
        .toArrow()
    )
    doc_frequencies = np.zeros(totals_index + 1, np.int64)
    doc_frequencies[totals["term"].to_numpy()] = totals["holders"].to_numpy()
    return (
        int(doc_frequencies[totals_index]),
        int(totals["occurrences"].to_numpy().sum()),
        doc_frequencies[:totals_index],
    )


def _tile_documents(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[_Postings]:
    """Split documents into tiles and yield each tile's postings for the vocabulary terms."""
    for batch in batches:
        for start in range(0, len(batch), DOCUMENT_TILE):
            rows = batch.slice(start, DOCUMENT_TILE)
            for tile in slice_by_bytes(rows["text"], BLOCK_BYTES):
                words, lengths = split_words(
                    pc.ascii_lower(rows["text"][tile]), TERM_PATTERN
                )
                term_indices = (
                    pc.index_in(words, vocabulary)
                    .fill_null(-1)
                    .to_numpy()
                    .astype(np.int64)
                )
                term_doc_keys = term_indices * len(lengths) + np.repeat(
                    np.arange(len(lengths)), lengths
                )
                term_doc_keys, counts = np.unique(
                    term_doc_keys[term_indices >= 0], return_counts=True
                )
                yield _Postings(
                    rows[tile], lengths, *np.divmod(term_doc_keys, len(lengths)), counts
                )


def _tile_queries(
    query_indices: np.ndarray, term_indices: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """Split (query, term) pairs, sorted by query, into query tiles, and each tile's vocabulary into term tiles.

    A term tile holds up to ``width`` terms, and the row and column index of each of their pairs.
    """
    for first_query in range(0, query_indices[-1] + 1, QUERY_TILE):
        tile = slice(
            *np.searchsorted(query_indices, [first_query, first_query + QUERY_TILE])
        )
        vocabulary, columns = np.unique(term_indices[tile], return_inverse=True)
        term_tiles = []
        for start in range(0, len(vocabulary), width):
            in_term_tile = columns // width == start // width
            rows = query_indices[tile][in_term_tile] - first_query
            term_tiles.append(
                (vocabulary[start : start + width], rows, columns[in_term_tile] - start)
            )
        yield np.arange(
            first_query, query_indices[tile][-1] + 1, dtype=np.int64
        ), term_tiles


def _score_tile(
    n_queries: int,
    term_indices: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    idf_weights: np.ndarray,
    postings: _Postings,
    impacts: np.ndarray,
) -> np.ndarray:
    """Compute one term tile's contribution to the scores of a query tile against a document tile."""
    weight_tile = np.zeros((n_queries, len(term_indices)))
    weight_tile[rows, columns] = idf_weights[term_indices[columns]]

    starts, ends = np.searchsorted(postings.terms, [term_indices, term_indices + 1])
    term_rows, offsets = expand_run_lengths(ends - starts)
    posting_indices = starts[term_rows] + offsets
    impact_tile = np.zeros((len(term_indices), len(postings.lengths)))
    impact_tile[term_rows, postings.owners[posting_indices]] = impacts[posting_indices]
    return (weight_tile @ impact_tile).astype(np.int64)
