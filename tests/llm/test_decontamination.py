import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
import regex
import xxhash

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import collect_as_dict
from touchline.llm import decontamination

BENCHMARK_SCHEMA = "item_id long, text string"


def words_of(text):
    return regex.findall(decontamination.WORD_PATTERN, (text or "").lower())


def simhash(words):
    hashes = [xxhash.xxh64_intdigest(word.encode(), seed=42) for word in set(words)]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def shingles(words, width):
    return set(zip(*(words[offset:] for offset in range(width))))


def brute_force_contamination(
    rows, items, max_width=5, min_similarity=0.8, radius=64, min_line_fraction=0.1
):
    """Compare every document window with every benchmark item and its eligible lines; return the best match per pair."""
    distinct_items = {tuple(words_of(text)) for _, text in items}
    widths = range(1, max_width + 1)
    item_frequency = Counter(
        shingle
        for words in distinct_items
        for width in widths
        for shingle in shingles(words, width)
    )

    def sum_weights(shingle_set):
        return sum(
            Fraction(1, max(item_frequency[shingle], 1)) for shingle in shingle_set
        )

    passages = []
    for item_id, text in items:
        if item_words := words_of(text):
            tolerance = 1 - Fraction(str(min_similarity))
            eligible_widths = [
                width
                for width in widths
                if width <= 2 or width <= tolerance * (len(item_words) - width + 1)
            ]
            passages.append(
                (item_id, item_words, min(max(eligible_widths), len(item_words)))
            )
            for line_words in map(words_of, text.split("\n")):
                n_unique = sum(
                    item_frequency[shingle] == 1
                    for shingle in shingles(line_words, max_width)
                )
                if (
                    line_words != item_words
                    and n_unique
                    and n_unique / sum_weights(shingles(item_words, max_width))
                    >= Fraction(str(min_line_fraction))
                ):
                    passages.append((item_id, line_words, max_width))

    matches = defaultdict(list)
    passages = [
        (item_id, passage, width, shingles(passage, width))
        for item_id, passage, width in passages
    ]
    for doc_id, words in ((doc_id, words_of(text)) for doc_id, text in rows):
        for item_id, passage, width, passage_shingles in passages:
            if passage_shingles.isdisjoint(shingles(words, width)):
                continue
            for start in range(max(len(words) - len(passage), 0) + 1):
                window = words[start : start + len(passage)]
                window_shingles = shingles(window, width)
                similarity = round(
                    sum_weights(window_shingles & passage_shingles)
                    / math.sqrt(
                        sum_weights(window_shingles) * sum_weights(passage_shingles)
                    ),
                    12,
                )
                if similarity >= min_similarity:
                    if (
                        distance := (simhash(window) ^ simhash(passage)).bit_count()
                    ) <= radius:
                        matches[doc_id, item_id].append(
                            (similarity, distance, start, len(window))
                        )
    return {
        pair: min(
            candidates, key=lambda match: (-match[0], -match[3], match[2], match[1])
        )
        for pair, candidates in matches.items()
    }


def collect_contaminated_pairs(spark, rows, items):
    matches_df = decontamination.find_contaminated_passages(
        create_documents_df(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    return set(collect_as_dict(matches_df, ["doc_id", "item_id"], "similarity"))


@pytest.mark.parametrize(
    ("width", "min_similarity", "radius", "broadcast"),
    [(5, 0.8, 14, 10**6), (2, 0.5, 7, 0)],
)
def test_matches_brute_force_reference(
    spark, monkeypatch, width, min_similarity, radius, broadcast
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SHINGLES", broadcast)
    rng = random.Random(width)
    prompt = generate_random_words(rng, 9)
    lines = [generate_random_words(rng, n_words) for n_words in (3, 6, 9, 14, 25)]
    passages = [
        prompt * (i % 2) + generate_random_words(rng, rng.choice([5, 12, 12, 30, 50]))
        for i in range(10)
    ]
    items = [
        *enumerate(map(" ".join, passages)),
        (0, " ".join(passages[0])),
        (20, None),
        (21, "w1"),
        (None, "la " * 8),
    ]
    items += [
        (22, "\n".join(map(" ".join, [prompt, *lines]))),
        (23, " ".join(passages[2]).upper()),
        (24, "same row"),
    ]
    leaks = [
        apply_random_edits(rng, rng.choice(passages + lines), rng.randrange(4))
        for _ in range(160)
    ]
    texts = [
        generate_random_words(rng, rng.choice([0, 1, 20]))
        + leak
        + generate_random_words(rng, rng.choice([0, 9]))
        for leak in leaks
    ]
    texts += [
        prompt + generate_random_words(rng, 12),
        passages[1] + passages[2] + passages[1],
        ["La!"] * 20,
        ["w1"],
    ]
    rows = [
        *enumerate(rng.choice([" ", ",\n"]).join(words) for words in texts),
        *EDGE_CASE_ROWS,
    ]
    rows += [rows[0], (None, " ".join(passages[3]).upper())]

    benchmark_df = with_conflicting_columns(
        spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    matches_df = decontamination.find_contaminated_passages(
        create_documents_df(spark, rows), benchmark_df, width, min_similarity, radius
    )
    expected = brute_force_contamination(rows, items, width, min_similarity, radius)
    assert sum(match[0] < 1 for match in expected.values()) > 10
    assert {item_id for _, item_id in expected} >= {21, 22, 23, 24}
    assert (
        collect_as_dict(
            matches_df,
            ["doc_id", "item_id"],
            "similarity",
            "distance",
            "start_word",
            "n_words",
        )
        == expected
    )


def test_default_radius_has_high_recall_at_similarity_threshold(spark):
    rng = random.Random(0)
    items = [
        generate_random_words(rng, rng.choice([44, 104]), vocabulary=10**6)
        for _ in range(300)
    ]
    # Replacing an item's suffix changes the most words per shingle lost.
    leaks = [
        item[: len(item) - len(item) // 5] + generate_random_words(rng, len(item) // 5)
        for item in items
    ]
    rows, items = ([*enumerate(map(" ".join, texts))] for texts in (leaks, items))

    cosine_only_matches = brute_force_contamination(rows, items)
    assert [match[0] for match in cosine_only_matches.values()] == [0.8] * 300
    actual = collect_contaminated_pairs(spark, rows, items)
    assert actual <= cosine_only_matches.keys() and len(actual) >= 0.94 * 300


@pytest.mark.parametrize("n_items", [2, 50])
def test_ignores_shared_instruction_but_flags_questions_and_short_or_edited_items(
    spark, n_items
):
    rng = random.Random(0)
    instruction, *questions = (
        " ".join(generate_random_words(rng, 15)) for _ in range(n_items + 1)
    )
    item_words = generate_random_words(rng, 20)
    items = [
        (item_id, f"{instruction}\n{question}")
        for item_id, question in enumerate(questions)
    ]
    items += [(100, "name four little words"), (101, " ".join(item_words))]
    rows = [
        (i, f"{instruction}\n{' '.join(generate_random_words(rng, i))}")
        for i in range(20)
    ]
    rows += [(30, f"see {questions[1]}"), (31, "Name four little words.")]
    rows.append((32, " ".join([*item_words[:9], "changed", *item_words[10:]])))

    assert collect_contaminated_pairs(spark, rows, items) == {
        (30, 1),
        (31, 100),
        (32, 101),
    }


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "the very same row")]), (EDGE_CASE_ROWS, [])]
)
def test_empty_corpus_or_benchmark_returns_no_matches(spark, rows, items):
    assert collect_contaminated_pairs(spark, rows, items) == set()


def test_hamming_join_finds_all_fingerprints_within_radius(spark):
    rng = random.Random(0)
    item_fingerprint = rng.getrandbits(64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(10, 17)))
        for _ in range(3000)
    ]

    def create_fingerprints_df(id_column, fingerprints):
        rows = [
            (i, 5, value - (value >> 63 << 64)) for i, value in enumerate(fingerprints)
        ]
        return spark.createDataFrame(
            rows, f"{id_column} long, n_words int, fingerprint long"
        )

    windows_df = create_fingerprints_df(
        "window", [item_fingerprint ^ mask for mask in flip_masks]
    )
    matches_df = decontamination._join_within_hamming_radius(
        windows_df, create_fingerprints_df("passage", [item_fingerprint]), 14
    )
    assert collect_as_dict(matches_df, "window", "distance") == {
        i: mask.bit_count()
        for i, mask in enumerate(flip_masks)
        if mask.bit_count() <= 14
    }


def test_drops_documents_with_trailing_leak_or_high_weight_line(spark):
    rng = random.Random(0)
    prefix, item, long_line, short_line = (
        " ".join(generate_random_words(rng, n_words))
        for n_words in (200_000, 15, 60, 9)
    )
    clean_rows = [(2, prefix), (3, f"only {short_line}"), *EDGE_CASE_ROWS]
    documents_df = create_documents_df(
        spark, [(1, f"{prefix} {item}"), (4, f"only {long_line}"), *clean_rows]
    )

    benchmark_df = spark.createDataFrame(
        [(1, item), (2, f"{long_line}\n{short_line}")], BENCHMARK_SCHEMA
    )
    decontaminated_df = decontamination.drop_contaminated(documents_df, benchmark_df)
    assert decontaminated_df.columns == documents_df.columns
    assert Counter(
        map(tuple, decontaminated_df.select("doc_id", "text").collect())
    ) == Counter(clean_rows)
