"""Licence scanning: detect the licence notices in each document.

A template is a notice with its required key phrases in square brackets. An inverted index stores
only each template's keywords with the highest inverse document frequency (IDF) in the corpus, along
with their offsets. Each index hit in a document implies candidate start positions, and only those
supported by all of a template's postings are scored. A match needs every key phrase verbatim and
enough of the remaining words nearby. The indexed words are required, so the index produces no false
negatives.

Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. Punctuation,
comment markers and line breaks inside a notice are therefore ignored.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.corpus import (
    BLOCK_BYTES,
    DOCUMENTS_SCHEMA,
    TERM_PATTERN,
    expand_run_lengths,
    slice_by_bytes,
    split_words,
)

# Phrases used to cite the three most common licences. The scan report counts these separately.
BASE_PHRASES = (
    ("mit", "[under the MIT License]"),
    ("apache-2", "[Apache License, Version 2]"),
    ("cc-by-nc", "[CC BY-NC]"),
)

# (label, template) pairs for the standard notices, grants and SPDX tags of well-known licences.
NOTICES = (
    ("agpl-3", "under the terms of the [GNU Affero General Public License]"),
    ("all-rights-reserved", "[All rights reserved]"),
    ("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    ("apache-2", "[apache.org/licenses/LICENSE-2.0]"),
    (
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    ("bsd", "[SPDX-License-Identifier: BSD]"),
    ("cc-by", "[Creative Commons Attribution 4.0] International"),
    ("cc-by", "[CC BY 4.0]"),
    ("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    ("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    ("cc-by-nd", "[CC BY-ND]"),
    ("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    ("cc-by-sa", "[CC BY-SA]"),
    ("cc0", "[CC0 1.0] Universal"),
    ("gpl-2", "[GNU General Public License, version 2]"),
    (
        "gpl-2",
        "[GNU General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    ("gpl-2", "[SPDX-License-Identifier: GPL-2.0]"),
    ("gpl-3", "[GNU General Public License, version 3]"),
    (
        "gpl-3",
        "[GNU General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    ("gpl-3", "[SPDX-License-Identifier: GPL-3.0]"),
    (
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] "
        "is hereby granted",
    ),
    ("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    (
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software [without restriction]",
    ),
    ("mit", "[SPDX-License-Identifier: MIT]"),
    ("mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    (
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

# Number of keywords indexed per template.
INDEXED_WORDS = 3

MATCH_TYPE = pa.struct(
    {
        "start_word": pa.int64(),
        "template": pa.int64(),
        "label": pa.string(),
        "score": pa.float64(),
    },
)


@dataclass(frozen=True)
class _LicenseTemplate:
    """A parsed notice: word IDs, their offsets from the first keyword, and each key phrase's word indices."""

    words: np.ndarray
    places: np.ndarray
    phrases: list[np.ndarray]


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence labels, best score, and ``BASE_PHRASES`` match positions."""
    documents = spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/documents.parquet"
    )
    base_matches = F.filter(
        "licenses", lambda match: match["template"] < len(BASE_PHRASES)
    )

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    return (
        find_licenses(documents.select("doc_id", "text"))
        .withColumn("base", base_matches)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start_word").alias("first_word"),
            F.array_max("base.start_word").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("licenses").alias("labels"),
            F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
        )
    )


def find_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = BASE_PHRASES + NOTICES,
    slack: int = 6,
    min_score: float = 0.5,
) -> DataFrame:
    """Scan each document's full text and add or replace the ``n_words`` and ``licenses`` columns.

    Each match holds the zero-based ``start_word`` of the first key phrase, the ``template`` index, the
    ``label`` and a ``score``: the IDF-weighted fraction of template words found within ``slack`` words
    of their expected position. Later key phrases have the same tolerance. Matches are sorted by
    start, then template, and overlapping matches are all returned.

    All rows are preserved, including duplicates. Null or empty text has no words or matches, and
    empty input gives empty output. Document frequencies are computed eagerly, at call time.
    """
    if slack < 0 or not templates:
        raise ValueError("There must be a template, and slack must not be negative.")
    labels = pa.array([label for label, _ in templates])
    vocabulary, parsed_templates = _parse_templates([notice for _, notice in templates])
    idf = _compute_idf(documents, vocabulary)

    inverted_index = defaultdict(list)
    for template_id, template in enumerate(parsed_templates):
        keyword_indices = np.concatenate(template.phrases)
        for word_idx in keyword_indices[
            np.argsort(-idf[template.words[keyword_indices]], kind="stable")
        ][:INDEXED_WORDS]:
            max_shift = 0 if word_idx in template.phrases[0] else slack
            inverted_index[template.words[word_idx]].append(
                (
                    template_id,
                    template.places[word_idx] + np.arange(-max_shift, max_shift + 1),
                )
            )
    n_postings = np.bincount(
        [
            template_id
            for postings in inverted_index.values()
            for template_id, _ in postings
        ]
    )

    def scan_block(texts: pa.Array) -> pa.StructArray:
        word_ids, lengths = _encode_words(texts, vocabulary)
        ends = np.cumsum(lengths)
        hits = np.flatnonzero(np.isin(word_ids, list(inverted_index), kind="table"))
        candidates_by_template = defaultdict(list)
        for word_id in np.unique(word_ids[hits]):
            for template_id, word_offsets in inverted_index[word_id]:
                candidates_by_template[template_id].append(
                    np.unique(hits[word_ids[hits] == word_id, None] - word_offsets)
                )

        match_chunks = [(*np.zeros((3, 0), np.int64), np.zeros(0))]
        for template_id, candidate_starts in candidates_by_template.items():
            starts = reduce(np.intersect1d, candidate_starts)
            starts = starts[(starts >= 0) & (starts < len(word_ids))]
            if len(candidate_starts) == n_postings[template_id] and len(starts):
                rows = np.searchsorted(ends, starts, side="right")
                scores = _score_template(
                    parsed_templates[template_id],
                    idf,
                    slack,
                    word_ids,
                    starts,
                    (ends - lengths)[rows],
                    ends[rows],
                )
                is_match = (scores > 0) & (scores >= min_score)
                match_chunks.append(
                    (
                        rows[is_match],
                        starts[is_match],
                        np.full(is_match.sum(), template_id),
                        scores[is_match],
                    )
                )

        columns = [np.concatenate(parts) for parts in zip(*match_chunks)]
        rows, starts, template_ids, scores = (
            column[np.lexsort((columns[2], columns[1]))] for column in columns
        )
        fields = [
            starts - (ends - lengths)[rows],
            template_ids,
            labels.take(template_ids),
            scores,
        ]
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        matches = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, type=MATCH_TYPE)
        )
        return pa.StructArray.from_arrays([lengths, matches], ["n_words", "licenses"])

    @F.arrow_udf(
        "n_words long, licenses array<struct<start_word: long, template: long, label: string, score: double>>"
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
        {"n_words": scan_result["n_words"], "licenses": scan_result["licenses"]}
    )


def _parse_templates(notices: list[str]) -> tuple[pa.Array, list[_LicenseTemplate]]:
    """Build a shared vocabulary and encode each notice as a template of word IDs."""
    vocabulary = split_words(pc.ascii_lower(pa.array(notices)), TERM_PATTERN)[
        0
    ].unique()
    templates = []
    for notice in notices:
        word_ids, lengths = _encode_words(
            pa.array(re.split(r"\[(.*?)\]", notice, flags=re.DOTALL)), vocabulary
        )
        segments = np.split(np.arange(len(word_ids)), np.cumsum(lengths)[:-1])
        phrases = [segment for segment in segments[1::2] if len(segment)]
        if not phrases:
            raise ValueError(
                f"The template {notice!r} has no key phrase in square brackets."
            )
        templates.append(
            _LicenseTemplate(
                word_ids, np.arange(len(word_ids)) - phrases[0][0], phrases
            )
        )
    return vocabulary, templates


def _encode_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word IDs of all texts (-1 if out of vocabulary) and each text's word count."""
    words, lengths = split_words(pc.ascii_lower(texts), TERM_PATTERN)
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy(), lengths


def _compute_idf(documents: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each word's smoothed IDF over all documents, ln((N + 2) / (df + 1)), which is always positive."""
    vocab_size = len(vocabulary)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocab_size + 1, np.int64)
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], BLOCK_BYTES // 4):
                word_ids, lengths = _encode_words(batch["text"][rows], vocabulary)
                doc_word_keys = np.unique(
                    (expand_run_lengths(lengths)[0] * vocab_size + word_ids)[
                        word_ids >= 0
                    ]
                )
                doc_freqs += np.append(
                    np.bincount(doc_word_keys % vocab_size, minlength=vocab_size),
                    len(lengths),
                )
        yield pa.record_batch({"word": np.arange(vocab_size + 1), "holders": doc_freqs})

    partition_counts = documents.select("text").mapInArrow(
        count_doc_freqs, "word long, holders long"
    )
    totals = (
        partition_counts.groupBy("word")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(vocab_size + 1)
    doc_freqs[totals["word"].to_numpy()] = totals["holders"].to_numpy()
    return np.log((doc_freqs[vocab_size] + 2) / (doc_freqs[:vocab_size] + 1))


def _score_template(
    template: _LicenseTemplate,
    idf: np.ndarray,
    slack: int,
    word_ids: np.ndarray,
    starts: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
) -> np.ndarray:
    """Score a template at each of ``starts`` within that text's bounds; a missing key phrase scores 0."""
    shifted_starts = starts[:, None] + np.arange(-slack, slack + 1)

    def match_word(word_idx: int) -> np.ndarray:
        """Check, for each start and shift, whether the template word is at its expected position."""
        positions = shifted_starts + template.places[word_idx]
        in_bounds = (positions >= text_starts[:, None]) & (
            positions < text_ends[:, None]
        )
        return in_bounds & (
            word_ids.take(positions, mode="clip") == template.words[word_idx]
        )

    first_mask, *later_masks = (
        reduce(np.logical_and, map(match_word, phrase)) for phrase in template.phrases
    )
    has_phrases = reduce(
        np.logical_and, (mask.any(axis=1) for mask in later_masks), first_mask[:, slack]
    )
    weights = idf[template.words]
    missing_weight = sum(
        weight * ~match_word(word_idx).any(axis=1)
        for word_idx, weight in enumerate(weights)
    )
    return has_phrases * (1 - missing_weight / weights.sum())
