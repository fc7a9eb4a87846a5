"""Tests for license scanning. All files and copyright holders are fictional."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_random_words,
    run_corpus_sql,
    read_job_sql,
)
from tests.support import assert_same_rows, collect_as_dict
from touchline.llm import licenses


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_license_matches(rows, templates, slack, min_score):
    """Return each text's license matches by scoring every template at every position, without an index."""
    doc_freq = Counter(word for _, text in rows for word in set(tokenize(text)))

    def score_match(words, start, notice):
        def occurs_near(phrase, position, tolerance):
            return any(
                words[i : i + len(phrase)] == phrase
                for i in range(max(position - tolerance, 0), position + tolerance + 1)
            )

        phrase_matches = re.finditer(r"\[(.*?)\]", notice)
        key_phrases = [
            (tokenize(match[1]), len(tokenize(notice[: match.start()])))
            for match in phrase_matches
        ]
        notice_start = start - key_phrases[0][1]
        if not occurs_near(key_phrases[0][0], start, 0) or not all(
            occurs_near(phrase, notice_start + offset, slack)
            for phrase, offset in key_phrases
        ):
            return 0
        weights = [
            math.log((len(rows) + 2) / (doc_freq[word] + 1))
            for word in tokenize(notice)
        ]
        is_matched = [
            occurs_near([word], notice_start + offset, slack)
            for offset, word in enumerate(tokenize(notice))
        ]
        return math.sumprod(weights, is_matched) / sum(weights)

    return {
        text: [
            (start, template_id, label, pytest.approx(score))
            for start in range(len(words))
            for template_id, (label, notice) in enumerate(templates)
            if (score := score_match(words, start, notice)) >= min_score
        ]
        for text, words in ((text, tokenize(text)) for _, text in rows)
    }


@pytest.mark.parametrize("slack", [0, 2])
def test_indexed_scan_matches_brute_force(spark, slack):
    rng = random.Random(slack)
    templates = [
        ("one word", "[w0]"),
        ("repeating", "[w1 w1]"),
        ("rare words come late", "w2 x1 [w1 w2] x2 x3 w0 [y1 y2 y3] x4"),
        ("three phrases", "[z1] x5 x6 [w3 w1] x7 [z2] x8 x9"),
    ]
    notices = [re.findall(r"\w+", notice) for _, notice in templates[2:]]

    def generate_text():
        segments = [
            apply_random_edits(rng, rng.choice(notices), rng.randrange(4))
            + generate_random_words(rng, rng.randrange(3), 4)
            for _ in "ab"
        ]
        words = sum(segments, [])
        return " ".join(words[rng.randrange(4) : len(words) - rng.randrange(4)])

    rows = [*((doc_id, generate_text()) for doc_id in range(300)), *EDGE_CASE_ROWS]
    scanned_df = licenses.find_licenses(
        create_documents_df(spark, rows), templates, slack, 0.77
    )
    expected = brute_force_license_matches(rows, templates, slack, 0.77)

    assert set(scanned_df.columns) == {
        "doc_id",
        "text",
        "n_words",
        "licenses",
        *CONFLICTING_COLUMNS,
    }
    actual = scanned_df.collect()
    assert len(actual) == len(rows)
    assert sum(match.score < 1 for row in actual for match in row.licenses) > 20
    for row in actual:
        assert (row.n_words, list(map(tuple, row.licenses))) == (
            len(tokenize(row.text)),
            expected[row.text],
        )


def test_classifies_standard_notices_and_ignores_mentions(spark, tmp_path):
    gnu_notice = " * under the terms of the GNU {} License as published by\n"
    gnu_notice += " * the Free Software Foundation, Inc; either version {}"
    mit_notice = "# Permission is hereby granted, free of charge, to anyone obtaining a copy of Example Tool and\n"
    mit_notice += "# associated documentation files (the 'Software'), to deal in the Software {} restriction"
    labels_by_text = {
        gnu_notice.format("General Public", 2): "gpl-2",
        gnu_notice.format("General Public", 3): "gpl-3",
        gnu_notice.format("Lesser General Public", 3): "lgpl",
        mit_notice.format("without"): "mit",
        mit_notice.format("with one"): "",
        "// SPDX-License-Identifier: Apache-2.0\n// (c) Example. ALL RIGHTS RESERVED": "all-rights-reserved,apache-2",
        "The MIT license is shorter than the Apache license. Version two of it": "",
        "It ends under the MIT": "",
        "license and then begins the next": "",
    }
    create_documents_df(spark, enumerate(labels_by_text)).coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    assert collect_as_dict(
        licenses.scan_licenses(spark, str(tmp_path)), "doc_id", "labels"
    ) == dict(enumerate(labels_by_text.values()))


def test_report_handles_long_texts_and_edge_case_rows(spark, tmp_path):
    long_text = (
        "CC BY-NC "
        + "word " * 300_000
        + "all rights reserved; cc_by_nc or under THE mit\nLicense"
    )
    rows = [(1, long_text), (2, "x" * 2_000_000), *EDGE_CASE_ROWS]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    expected = [
        (doc_id, len(tokenize(text)), 0, None, None, "", "", 0.0)
        for doc_id, text in [(2, "x"), *EDGE_CASE_ROWS]
    ]
    expected.append(
        (
            1,
            300_014,
            3,
            0,
            300_010,
            "cc-by-nc,mit",
            "all-rights-reserved,cc-by-nc,mit",
            1.0,
        )
    )
    assert Counter(
        map(tuple, licenses.scan_licenses(spark, str(tmp_path)).collect())
    ) == Counter(expected)


def test_empty_input_returns_no_rows_and_template_requires_key_phrase(spark):
    empty_df = create_documents_df(spark, [])

    assert licenses.find_licenses(empty_df).collect() == []
    with pytest.raises(ValueError, match="no key phrase"):
        licenses.find_licenses(empty_df, [("vague", "some words [...]")])


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(read_job_sql(licenses.scan_licenses), sample_dir)

    assert sum(expected["n_base"].to_pylist()) > 0
    assert_same_rows(
        licenses.scan_licenses(spark, sample_dir).select(expected.column_names),
        expected,
    )
