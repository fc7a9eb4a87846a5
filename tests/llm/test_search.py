import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_random_words,
    run_corpus_sql,
    read_job_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from touchline.llm import search
from touchline.llm.corpus import BENCHMARK_SCHEMA


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(rows, items, top_k, k1_tenths=20, b_percent=50):
    documents = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in rows if tokenize(text)
    ]
    n_terms = sum(term_freq.total() for _, term_freq in documents)
    doc_freq = Counter(term for _, term_freq in documents for term in term_freq)
    queries = defaultdict(set)
    for item_id, text in items:
        queries[item_id].update(tokenize(text))

    def score_document(query, term_freq):
        length_norm = (
            100 - b_percent + b_percent * term_freq.total() * len(documents) // n_terms
        )
        return sum(
            math.floor(
                1000 * math.log((2 * len(documents) + 2) / (2 * doc_freq[term] + 1))
            )
            * (
                10**9
                * term_freq[term]
                // (1000 * term_freq[term] + k1_tenths * length_norm)
            )
            for term in query & term_freq.keys()
        )

    expected = set()
    for item_id, query in queries.items():
        hits = [
            (doc_id, score)
            for doc_id, term_freq in documents
            if (score := score_document(query, term_freq))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        expected.update(
            (item_id, rank, *hit) for rank, hit in enumerate(hits[:top_k], 1)
        )
    return Counter(expected)


def collect_rankings(spark, rows, items, *options):
    queries_df = with_conflicting_columns(
        spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    return Counter(
        map(
            tuple,
            search.rank_documents(
                create_documents_df(spark, rows), queries_df, *options
            ).collect(),
        )
    )


@pytest.mark.parametrize(
    ("limits", "options"),
    [
        ({}, (5, 20, 50)),
        (
            {
                "QUERY_TILE": 3,
                "TERM_TILE": 4,
                "DOCUMENT_TILE": 7,
                "QUERY_BLOCK_BYTES": 1500,
            },
            (3, 12, 75),
        ),
        ({"DOCUMENT_TILE": 16, "TASKS_PER_MERGE": 1}, (1000, 0, 100)),
    ],
    ids=["one tile", "tiny tiles and blocks", "every match"],
)
def test_rankings_match_brute_force_bm25(spark, monkeypatch, limits, options):
    for name, value in limits.items():
        monkeypatch.setattr(search, name, value)
    rng = random.Random(0)
    # Use few distinct texts so that tied scores span tiles, tasks and the top-k cutoff.
    texts = [
        rng.choice(" ,-_\n").join(
            generate_random_words(rng, rng.randint(1, 30), vocabulary=60)
        )
        for _ in range(40)
    ]
    rows = [(doc_id, rng.choice(texts)) for doc_id in rng.sample(range(-500, 500), 300)]
    rows += [
        *EDGE_CASE_ROWS,
        *((None, text) for text in texts[:10]),
        (2**62 + 1, "É w1"),
        (600, "é " * 200_000 + "last"),
    ]
    items = [
        (
            item_id,
            " ".join(
                generate_random_words(rng, rng.randint(1, 9), vocabulary=70)
            ).upper(),
        )
        for item_id in range(20)
    ]
    items += [
        (0, "w1 w1"),
        items[1],
        (None, "same row É"),
        (30, None),
        (31, "?!"),
        (32, "unknown"),
        (33, "LAST"),
    ]

    assert collect_rankings(spark, rows, items, *options) == brute_force_bm25(
        rows, items, *options
    )


def test_query_with_many_rare_terms_is_scored_without_precision_loss(spark):
    words = [f"w{i}" for i in range(30_000)]
    rows = [
        (1, " ".join(words * 2)),
        (2, " ".join(words[1:] * 2)),
        *((doc_id, "other") for doc_id in range(3, 40)),
    ]
    items = [(1, " ".join(words))]

    assert collect_rankings(spark, rows, items) == brute_force_bm25(rows, items, 50)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "...")], [(1, "a")])],
)
def test_empty_corpus_or_query_set_returns_no_rows(spark, rows, items):
    assert not collect_rankings(spark, rows, items)


def test_job_matches_reference_sql(spark, sample_dir):
    job = search.search_benchmark_items
    assert_same_rows(
        job(spark, sample_dir), run_corpus_sql(read_job_sql(job), sample_dir)
    )
