import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_random_words,
)
from touchline.llm import runs


def brute_force_runs(text, min_words=6, min_repeats=4):
    """Return the periodic runs and the collapsed text by comparing words at every candidate period."""
    words = [word.decode() for word in (text or "").encode().split()]
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.r_[
            -1,
            np.flatnonzero(word_ids[:-period] != word_ids[period:]),
            len(words) - period,
        ]
        lengths = np.diff(boundaries) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            period_by_span.setdefault((int(boundaries[i] + 1), int(lengths[i])), period)
    dropped_positions = {
        i
        for (start, length), period in period_by_span.items()
        for i in range(start + period, start + length)
    }
    sorted_runs = sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )
    return sorted_runs, " ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )


def compute_expected_summary(doc_id, text):
    sorted_runs, collapsed = brute_force_runs(text)
    longest = min(sorted_runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in sorted_runs
    )
    longest_run_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    return (
        doc_id,
        len(sorted_runs),
        *longest_run_stats,
        *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (serialized_runs, collapsed)
        ),
    )


def generate_repetitive_words(rng, depth):
    """Generate words with nested repetitions and occasional random edits."""
    if depth == 0:
        return generate_random_words(rng, rng.randint(1, 4), vocabulary=3)
    pattern = sum(
        (generate_repetitive_words(rng, depth - 1) for _ in range(rng.randint(1, 2))),
        [],
    )
    return apply_random_edits(
        rng,
        (pattern * 7)[: rng.randint(len(pattern), 7 * len(pattern))],
        rng.randrange(2),
    )


@pytest.mark.parametrize(
    ("min_words", "min_repeats", "points"), [(6, 4, 1 << 19), (1, 2, 500), (20, 3, 500)]
)
def test_periodic_runs_match_brute_force(
    spark, monkeypatch, min_words, min_repeats, points
):
    monkeypatch.setattr(runs, "POINTS_AT_ONCE", points)
    rng = random.Random(min_words)
    fibonacci = ["a", "a b"]
    for _ in range(12):
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    texts = [
        rng.choice([" ", "\n", " \t"]).join(
            generate_repetitive_words(rng, rng.randrange(4))
        )
        for _ in range(250)
    ]
    texts += [fibonacci[-1], "a a a a a", "a a a a a a", "a A a a a a", "é é " * 6]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    scanned_df = runs.find_runs(
        create_documents_df(spark, rows), min_words, min_repeats
    )
    assert set(scanned_df.columns) == {
        "doc_id",
        "text",
        "runs",
        "collapsed",
        *CONFLICTING_COLUMNS,
    }
    actual = scanned_df.collect()
    assert len(actual) == len(rows) and sum(len(row.runs) for row in actual) > 300
    for row in actual:
        assert (list(map(tuple, row.runs)), row.collapsed) == brute_force_runs(
            row.text, min_words, min_repeats
        )


def test_grammar_computes_exact_longest_common_extensions():
    rng = random.Random(0)
    for _ in range(40):
        symbols = [
            9000,
            *(int(word[1:]) for word in generate_repetitive_words(rng, 3)),
            9001,
        ]
        pairs = np.array([rng.sample(range(len(symbols)), 2) for _ in range(200)])
        grammar = runs.Grammar(np.array(symbols))

        for step in (1, -1):
            expected = [
                len(os.path.commonprefix([symbols[i::step], symbols[j::step]]))
                for i, j in pairs
            ]
            assert grammar.extensions(*pairs.T, leftwards=step < 0).tolist() == expected


def test_long_texts_are_scanned_without_truncation(spark):
    pattern = " ".join(f"w{i}" for i in range(50_000))
    rows = [
        (1, "la " * 300_000),
        (2, f"intro {pattern} {pattern} {pattern} {pattern} w0 end"),
        (3, "x" * 2_000_000),
    ]

    actual = (
        runs.find_runs(create_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert [list(map(tuple, row.runs)) for row in actual] == [
        [(0, 300_000, 1)],
        [(1, 200_001, 50_000)],
        [],
    ]
    assert [row.collapsed for row in actual] == [
        "la",
        f"intro {pattern} end",
        rows[2][1],
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (1, "x " + "a b " * 4 + "c " * 8 + "d e f " * 2),
            (2, "a b c " * 4 + "a"),
            *EDGE_CASE_ROWS,
        ],
    ],
)
def test_report_selects_longest_run_and_breaks_ties_by_start(spark, tmp_path, rows):
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    report_df = runs.report_periodic_runs(spark, str(tmp_path))
    assert [dtype for _, dtype in report_df.dtypes] == 6 * ["bigint"] + 2 * ["string"]
    assert Counter(map(tuple, report_df.collect())) == Counter(
        compute_expected_summary(*row) for row in rows
    )
