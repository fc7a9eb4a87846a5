import random
from collections import Counter

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_random_words,
)
from touchline.llm import lines


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_token != right_token),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_duplicate_lines(rows, max_edits, min_words):
    """Compute the expected deduplication results by comparing each line with all earlier lines."""
    seen, results = {}, {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        retained_lines, n_exact, n_near = [], 0, 0
        for line in [] if text is None else text.split("\n"):
            words = line.encode().split()
            tokens = words if len(words) >= min_words else b" ".join(words).decode()
            candidates = [
                other
                for other in seen.values()
                if tokens and other and type(other) is type(tokens)
            ]
            candidates = [
                other
                for other in candidates
                if len(set(tokens) ^ set(other)) <= 2 * max_edits
            ]
            if words and line in seen:
                n_exact += 1
            elif any(edit_distance(tokens, other) <= max_edits for other in candidates):
                n_near += 1
            else:
                retained_lines.append(line)
            seen[line] = tokens
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(retained_lines) + n_exact + n_near,
            n_exact,
            n_near,
        )
    return Counter(results[row] for row in rows)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_line_deduplication_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    templates = [generate_random_words(rng, rng.randint(2, 12)) for _ in range(12)]

    def generate_line():
        words = apply_random_edits(rng, rng.choice(templates), rng.randrange(4))
        words = rng.choices(
            [words, generate_random_words(rng, rng.randint(3, 9), vocabulary=3), []],
            [6, 3, 1],
        )[0]
        return rng.choice("   \t").join(words)

    doc_ids = rng.sample(range(-50, 999), 120)
    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 8))))
        for doc_id in doc_ids
    ]
    rows += [*EDGE_CASE_ROWS, rows[0]]

    deduplicated_df = lines.drop_duplicate_lines(
        create_documents_df(spark, rows), max_edits, min_words=4
    )
    assert set(deduplicated_df.columns) == {
        "doc_id",
        "text",
        "n_lines",
        "n_near",
        *CONFLICTING_COLUMNS,
    }
    actual = deduplicated_df.select(
        "doc_id", "text", "n_lines", "n_exact", "n_near"
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_duplicate_lines(
        rows, max_edits, 4
    )


def test_long_and_repetitive_lines_are_compared_without_truncation(spark):
    prefix = " ".join(generate_random_words(random.Random(0), 100_000))
    rows = [
        (1, f"{prefix} one two"),
        (2, f"kept\n{prefix} one 2"),
        (3, f"{prefix} three four"),
    ]
    rows += [
        (4, "la " * 50_000),
        (5, "la " * 20_000 + "di " + "la " * 29_999),
        (6, "la " * 50_001),
    ]

    deduplicated_df = lines.drop_duplicate_lines(create_documents_df(spark, rows))
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == dict(rows) | {
        2: "kept",
        5: "",
        6: "",
    }


def test_lines_with_few_words_use_character_edit_distance_at_any_length(spark):
    blob = random.Random(0).randbytes(500_000).hex()
    rows = [
        (1, "© 2023 Example Ltd\nSign in"),
        (2, "©  2024 Example Ltd\nSign out"),
        (3, blob),
        (4, f"{blob[:-1]}!"),
    ]

    deduplicated_df = lines.drop_duplicate_lines(create_documents_df(spark, rows))
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == dict(rows) | {
        2: "Sign out",
        4: "",
    }


def test_empty_input_returns_no_rows(spark):
    assert lines.drop_duplicate_lines(create_documents_df(spark, [])).collect() == []


def test_bounded_edit_check_matches_full_edit_distance():
    rng = random.Random(0)
    for _ in range(2000):
        left, right = (
            generate_random_words(rng, rng.randrange(7), vocabulary=2) for _ in range(2)
        )
        max_edits = rng.randrange(4)
        assert lines.is_within_edit_distance(left, right, max_edits) == (
            edit_distance(left, right) <= max_edits
        )
