import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_random_words,
    run_corpus_sql,
    read_job_sql,
)
from tests.support import assert_same_rows
from touchline.llm import corpus, jaccard


def shingles(text, width):
    words = re.findall(
        corpus.WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_similar_pairs(texts, width, threshold_percent):
    shingle_sets = {text: shingles(text, width) for text in texts}
    return {
        frozenset((left, right)): len(shingle_sets[left] & shingle_sets[right])
        / len(shingle_sets[left] | shingle_sets[right])
        for left, right in combinations(
            [text for text in shingle_sets if shingle_sets[text]], 2
        )
        if (100 + threshold_percent) * len(shingle_sets[left] & shingle_sets[right])
        >= threshold_percent * (len(shingle_sets[left]) + len(shingle_sets[right]))
    }


def make_near_duplicate_corpus():
    """Build rows with near-duplicates of varying similarity, chained edits, shared passages, and short and long texts."""
    rng = random.Random(1)
    original, passage, chain, long_text = (
        generate_random_words(rng, 70),
        generate_random_words(rng, 50),
        generate_random_words(rng, 60),
        generate_random_words(rng, 40_000),
    )
    texts = [apply_random_edits(rng, original, rng.randrange(4)) for _ in range(250)]
    texts += [
        passage + generate_random_words(rng, rng.randrange(15)) for _ in range(60)
    ]
    texts += [chain := apply_random_edits(rng, chain, 1) for _ in range(30)]
    texts += [
        generate_random_words(rng, rng.randint(1, 12), vocabulary=2) for _ in range(120)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 300),
        long_text[:20_000] + generate_random_words(rng, 20_000),
    ]
    texts += [["SHOUTED", "É"], ["shouted", "É"], ["shouted", "é"]]
    rng.shuffle(texts)
    return [
        *enumerate(rng.choice(" \n\t").join(words) for words in texts),
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture
def small_limits(monkeypatch):
    """Lower the limits so a few hundred texts span multiple blocks, multiple chunks and all three shingle classes."""
    monkeypatch.setattr(corpus, "BLOCK_BYTES", 50_000)
    monkeypatch.setattr(jaccard, "CLASS_LIMITS", (3, 40))
    monkeypatch.setattr(jaccard, "CHUNK_TEXTS", 16)


def test_near_duplicate_groups_match_brute_force(spark, small_limits):
    rows = make_near_duplicate_corpus()
    groups = {text: {text} for _, text in rows}
    for left, right in brute_force_similar_pairs(groups, 4, 85):
        merged = groups[left] | groups[right]
        groups.update(dict.fromkeys(merged, merged))
    expected = Counter()
    for doc_id, text in rows:
        n_shingles = len(shingles(text, 4))
        member_ids = (
            [other_id for other_id, other_text in rows if other_text in groups[text]]
            if n_shingles
            else [doc_id]
        )
        expected[doc_id, n_shingles, min(member_ids), doc_id == min(member_ids)] += 1

    actual_df = jaccard.group_near_duplicates(create_documents_df(spark, rows), 4, 85)
    assert Counter(map(tuple, actual_df.drop("key").collect())) == expected


def test_similar_pairs_of_distinct_texts_match_brute_force(spark, small_limits):
    rows = [row for row in make_near_duplicate_corpus() if row not in EDGE_CASE_ROWS]
    pairs, members_df = jaccard.find_similar_pairs(
        create_documents_df(spark, rows), 3, 60
    )

    text_by_digest = {
        bytes(digest): rows[doc_id][1] for doc_id, digest in members_df.collect()
    }
    pairs = pairs.collect()
    actual = {
        frozenset(
            (text_by_digest[bytes(left)], text_by_digest[bytes(right)])
        ): similarity
        for left, right, similarity in pairs
    }
    assert len(actual) == len(pairs)
    assert actual == brute_force_similar_pairs(text_by_digest.values(), 3, 60)


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 100])
def test_pairs_at_similarity_threshold_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for _ in range(1500):
        n_union = int(rng.integers(1, rng.choice([12, 40, 300])))
        n_shared = -(-percent * n_union // 100)
        n_smaller_only = int(rng.integers(0, (n_union - n_shared) // 2 + 1))
        hashes = rng.integers(0, 2**63, n_union).astype(np.uint64)
        # Worst case: the shingles that the two texts don't share have the lowest frequencies.
        counts = np.sort(rng.choice(rng.choice([2, 20, 100, 500, 5000], 3), n_union))
        smaller = np.r_[:n_smaller_only, n_union - n_shared : n_union]
        larger = np.r_[n_smaller_only:n_union]

        index_signatures, _ = jaccard._compute_signatures(
            hashes[smaller], counts[smaller], percent
        )
        assert set(index_signatures) & set().union(
            *jaccard._compute_signatures(hashes[larger], counts[larger], percent)
        )


def test_single_shared_frequent_shingle_produces_no_candidates():
    hashes = corpus.splitmix64(np.arange(1, 200, dtype=np.uint64))
    counts = np.full(100, 500)
    counts[0] = 100
    texts = [
        np.r_[hashes[0], unique_hashes] for unique_hashes in np.split(hashes[1:], 2)
    ]
    left_signatures, right_signatures = (
        set().union(*jaccard._compute_signatures(text, counts, 85)) for text in texts
    )

    assert (
        left_signatures and right_signatures and not left_signatures & right_signatures
    )


@pytest.mark.parametrize(
    "texts", [[], ["x" * 2_000_000, "X" * 2_000_000, "x" * 1_999_999 + "y"]]
)
def test_handles_empty_input_and_very_long_words(spark, texts):
    groups_df = jaccard.group_near_duplicates(
        create_documents_df(spark, enumerate(texts))
    )

    assert [row.component_id for row in groups_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
    ][: len(texts)]


def test_drop_residual_duplicates_keeps_first_remaining_document(spark):
    rng = random.Random(0)
    body, unrelated_text = (" ".join(generate_random_words(rng, 200)) for _ in range(2))
    originals = [(doc_id, f"{body}\nending {doc_id}") for doc_id in range(1, 6)] + [
        (6, unrelated_text),
        *EDGE_CASE_ROWS,
    ]
    # Document 1 has already been dropped, and document 5 now has text that was not in its original.
    expected = [
        (2, "ending 2"),
        (5, "something else"),
        (6, unrelated_text),
        (7, "new"),
        *EDGE_CASE_ROWS,
    ]
    documents_df = create_documents_df(
        spark, [(3, "ending 3"), (3, "ending 3"), originals[3], *expected]
    )

    deduplicated_df = jaccard.drop_residual_duplicates(
        documents_df, create_documents_df(spark, originals)
    )
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(
        map(tuple, deduplicated_df.select("doc_id", "text").collect())
    ) == Counter(expected)


def test_job_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    job = jaccard.find_near_duplicates
    assert_same_rows(job(spark, data_dir), run_corpus_sql(read_job_sql(job), data_dir))
