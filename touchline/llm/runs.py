"""Periodic run detection: find spans of consecutively repeated words, typical of loops and spam.

A run of period q is a maximal span that repeats every q words and has no smaller period. In a run
of at least L words, L - q consecutive words equal the word q positions ahead, so one of them lies
on a grid with that stride. The grids of all periods total about n log n points (a harmonic sum),
and the match at each point is extended in both directions.

Longest common extension queries use a run-length grammar built by recompression (Jeż, 2015; I, 2017),
which alternately replaces blocks of one symbol and selected symbol pairs with new symbols. Equal
spans of text map to equal symbols except near their boundaries, so an extension of any length takes
about log n steps. Symbols are assigned IDs rather than hashed, so results are exact.

Words are delimited by ASCII whitespace and compared without normalisation.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.corpus import (
    BLOCK_BYTES,
    DOCUMENTS_SCHEMA,
    expand_run_lengths,
    splitmix64,
    slice_by_bytes,
    split_words,
)

# Soft limit on grid points extended per batch; the grid for one period of one text is never split.
POINTS_AT_ONCE = 1 << 19


def report_periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the periodic runs in every document."""
    documents = spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/documents.parquet"
    )
    return summarise_runs(find_runs(documents))


def find_runs(
    documents: DataFrame, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Scan each document's full text and add or replace the ``runs`` and ``collapsed`` columns.

    A run needs at least ``min_words`` words and ``min_repeats`` full periods. Each holds its zero-based
    ``start``, ``length`` and ``period`` in words; runs may overlap, and are sorted by start, then
    period. The collapsed text drops every word of a run after that run's first period, and joins
    the remaining words with single spaces.

    All rows are preserved, including duplicates. Null or blank text has no runs and collapses to an
    empty string. Empty input gives empty output.
    """
    if min_repeats < 2:
        raise ValueError("min_repeats must be at least 2.")

    def scan_block(texts: pa.Array) -> pa.StructArray:
        words, n_words = split_words(texts)
        rows, starts, lengths, periods = _find_periodic_runs(
            words.dictionary_encode().indices, n_words, min_words, min_repeats
        )
        runs = pa.StructArray.from_arrays(
            [starts, lengths, periods], ["start", "length", "period"]
        )
        runs = pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)), runs
        )

        text_offsets = np.append(0, np.cumsum(n_words))
        drop_start_counts, drop_end_counts = (
            np.bincount(text_offsets[rows] + starts + offsets, minlength=len(words) + 1)
            for offsets in (periods, lengths)
        )
        keep_mask = np.cumsum(drop_start_counts - drop_end_counts)[:-1] == 0
        retained_words = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(keep_mask))[text_offsets], words.filter(keep_mask)
        )
        collapsed = pc.binary_join(retained_words, pa.scalar(" ", words.type)).cast(
            pa.string()
        )
        return pa.StructArray.from_arrays([runs, collapsed], ["runs", "collapsed"])

    @F.arrow_udf(
        "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
    def scan_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                scan_block(texts[rows])
                for rows in slice_by_bytes(texts, BLOCK_BYTES // 4)
            ]
        )

    scan_result = scan_udf("text")
    return documents.withColumns(
        {"runs": scan_result["runs"], "collapsed": scan_result["collapsed"]}
    )


def summarise_runs(scanned_documents: DataFrame) -> DataFrame:
    """Summarise ``find_runs`` output as a run count, the longest run, and digests of the runs and collapsed text.

    Ties for the longest run go to the earliest start, then the smallest period. Its fields are null if there are no runs.
    """

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")
        )

    # Runs are already sorted, so taking the first one of maximum length breaks ties correctly.
    longest_run = F.get(
        "runs",
        (F.array_position("runs.length", F.array_max("runs.length")) - 1).cast("int"),
    )
    return scanned_documents.select(
        "doc_id", "runs", "collapsed", longest_run.alias("longest")
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


class Grammar:
    """The parse tree of a sequence under recompression, for longest common extension queries.

    Nodes are numbered, leaves first. Nodes with the same ``symbol`` expand to the same ``length`` items.
    Two-row arrays hold the values for rightward and leftward traversal: a node's ``outer_child`` (first
    or last), the number of ``copies`` remaining in its block (itself included), and the ``highest``
    node that starts or ends at each position.
    """

    def __init__(self, items: np.ndarray) -> None:
        """Compress a sequence of non-negative integers less than 2^30."""
        size = len(items)
        self.symbol = np.append(items, np.zeros(size)).astype(np.int32)
        self.length = np.ones(2 * size, np.int32)
        self.copies = np.ones((2, 2 * size), np.int32)
        self.outer_child = np.zeros((2, 2 * size), np.int32)
        self.highest = np.tile(np.arange(size, dtype=np.int32), (2, 1))

        self._start = np.arange(2 * size, dtype=np.int32)
        self._n_nodes = size
        self._n_symbols = int(items.max(initial=0)) + 1
        roots = np.arange(size)
        for level in count():
            if len(roots) <= 1:
                break
            roots = self._compress_pairs(self._compress_blocks(roots), level)

    def _compress_blocks(self, roots: np.ndarray) -> np.ndarray:
        """Replace every maximal block of a repeated symbol with a single node."""
        symbols = self.symbol[roots]
        is_repeat = np.concatenate([[False], symbols[1:] == symbols[:-1], [False]])
        first_indices, last_indices = (
            np.flatnonzero(is_repeat[1:] != is_repeat[:-1]).reshape(-1, 2).T
        )
        sizes = last_indices - first_indices + 1
        block_ids, offsets = expand_run_lengths(sizes)
        self.copies[:, roots[first_indices[block_ids] + offsets]] = (
            sizes[block_ids] - offsets,
            offsets + 1,
        )
        self._add_parents(roots, first_indices, last_indices, sizes)
        return roots[~is_repeat[:-1]]

    def _compress_pairs(self, roots: np.ndarray, level: int) -> np.ndarray:
        """Partition the symbols pseudorandomly into left and right sets, and merge every adjacent left-right pair."""
        symbols = self.symbol[roots]
        is_left = (
            splitmix64(symbols.astype(np.uint64) + (level << 32)).view(np.int64) < 0
        )
        is_pair_end = np.append(False, is_left[:-1] & ~is_left[1:])
        last_indices = np.flatnonzero(is_pair_end)
        self._add_parents(roots, last_indices - 1, last_indices, symbols[last_indices])
        return roots[~is_pair_end]

    def _add_parents(
        self,
        roots: np.ndarray,
        first_indices: np.ndarray,
        last_indices: np.ndarray,
        rules: np.ndarray,
    ) -> None:
        """Replace each range's first root with a new parent node, whose symbol is keyed on that root's symbol and the rule."""
        first_child = roots[first_indices]
        last_child = roots[last_indices]
        codes, uniques = pd.factorize(
            self.symbol[first_child].astype(np.int64) << 32 | rules
        )
        starts = self._start[first_child]
        ends = self._start[last_child] + self.length[last_child]

        new_nodes = slice(self._n_nodes, self._n_nodes + len(first_indices))
        self.symbol[new_nodes], self._start[new_nodes], self.length[new_nodes] = (
            self._n_symbols + codes,
            starts,
            ends - starts,
        )
        self.outer_child[:, new_nodes] = first_child, last_child
        roots[first_indices] = self.highest[0, starts] = self.highest[1, ends - 1] = (
            np.arange(new_nodes.start, new_nodes.stop)
        )
        self._n_nodes, self._n_symbols = new_nodes.stop, self._n_symbols + len(uniques)

    def extensions(
        self,
        positions: np.ndarray,
        other_positions: np.ndarray,
        leftwards: bool = False,
    ) -> np.ndarray:
        """Return the longest common extension length for each pair of distinct positions.

        The first and last items must be unique sentinels, so that every match ends before them.
        Matching nodes are skipped a block at a time. On a mismatch the longer node is expanded,
        until two leaves differ.
        """
        side, direction = (1, -1) if leftwards else (0, 1)
        highest = self.highest[side]
        outer_child = self.outer_child[side]
        copies = self.copies[side]
        match_lengths = np.zeros(len(positions), np.int64)
        queries = np.arange(len(positions))
        nodes = highest[positions]
        other_nodes = highest[other_positions]
        while len(queries):
            length = self.length[nodes]
            other_length = self.length[other_nodes]
            is_equal = self.symbol[nodes] == self.symbol[other_nodes]
            equal_indices = np.flatnonzero(is_equal)
            advancing = queries[equal_indices]
            match_lengths[advancing] += length[equal_indices] * np.minimum(
                copies[nodes[equal_indices]], copies[other_nodes[equal_indices]]
            )

            nodes = np.where(length >= other_length, outer_child[nodes], nodes)
            other_nodes = np.where(
                length <= other_length, outer_child[other_nodes], other_nodes
            )
            nodes[equal_indices] = highest[
                positions[advancing] + direction * match_lengths[advancing]
            ]
            other_nodes[equal_indices] = highest[
                other_positions[advancing] + direction * match_lengths[advancing]
            ]

            active_indices = np.flatnonzero(is_equal | (length + other_length > 2))
            queries = queries[active_indices]
            nodes = nodes[active_indices]
            other_nodes = other_nodes[active_indices]
        return match_lengths


def _find_periodic_runs(
    word_ids: pa.Array, n_words: np.ndarray, min_words: int, min_repeats: int
) -> tuple[np.ndarray, ...]:
    """Return (text index, start, length, period) arrays for all runs in a batch of dictionary-encoded texts."""
    # The texts share one grammar, with unique sentinels before, between and after them.
    text_offsets = np.append(0, np.cumsum(n_words))
    items = np.insert(
        word_ids.to_numpy(), text_offsets, len(word_ids) + np.arange(len(text_offsets))
    )
    text_starts = text_offsets[:-1] + np.arange(1, len(text_offsets))
    grammar = Grammar(items)

    runs = [np.zeros((3, 0), np.int64)]
    for points, periods in _iter_grid_points(
        text_starts, n_words, min_words, min_repeats
    ):
        is_match = items[points] == items[points + periods]
        points = points[is_match]
        periods = periods[is_match]
        ends = points + periods + grammar.extensions(points, points + periods)

        # Points in the same span are consecutive and extend to the same end, so keep only the first.
        is_first = (np.diff(ends, prepend=0) != 0) | (np.diff(periods, prepend=0) != 0)
        points = points[is_first]
        periods = periods[is_first]
        ends = ends[is_first]
        starts = (
            points + 1 - grammar.extensions(points, points + periods, leftwards=True)
        )
        meets_min_length = ends - starts >= np.maximum(min_words, min_repeats * periods)
        runs.append(np.stack([starts, ends - starts, periods])[:, meets_min_length])

    # Small multiples of a run's period match the same span. Deduplicate, keeping the smallest period.
    runs = np.concatenate(runs, axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=0).any(axis=0)]
    starts, lengths, periods = runs[:, np.lexsort((runs[2], runs[0]))]
    rows = np.searchsorted(text_starts, starts, side="right") - 1
    return rows, starts - text_starts[rows], lengths, periods


def _iter_grid_points(
    text_starts: np.ndarray, n_words: np.ndarray, min_words: int, min_repeats: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (positions, periods) batches such that every run of period q contains p and p + q for some pair (p, q)."""
    rows, periods = expand_run_lengths(n_words // min_repeats)
    periods += 1
    strides = np.maximum(min_words, min_repeats * periods) - periods
    n_points = (n_words[rows] - periods) // strides
    batch_ids = np.cumsum(n_points) // POINTS_AT_ONCE
    for batch in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(batch_ids)) + 1):
        grid_ids, steps = expand_run_lengths(n_points[batch])
        grid_ids = batch[grid_ids]
        yield text_starts[rows[grid_ids]] + (steps + 1) * strides[
            grid_ids
        ] - 1, periods[grid_ids]
