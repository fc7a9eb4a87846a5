"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import collect_as_dict
from touchline.llm import chat

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

# A trailing "%" overlaps this template's closing marker, so escaping only complete control strings isn't enough.
OVERLAPPING_TEMPLATE = chat.ChatTemplate(
    "§", {"user": ("(u)", "%%"), "assistant": ("(é)", "%%")}, ("(?", ")^", "%%")
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_only_conflicting_turns_are_escaped(spark):
    turns = {
        "system": "a < b & [c]",
        "user": "</s>[INST] ok",
        "assistant": "né",
        "tool": "7",
    }
    rows = [(1, i, *turn) for i, turn in enumerate(turns.items())]
    (row,) = chat.format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA)
    ).collect()

    assert row.formatted == (
        "<s><<SYS>>a < b & [c]<</SYS>>[INST]&#60;/s>&#91;INST] ok[/INST][ANS]né</s>[ROLE]tool[TEXT]7[/TEXT]"
    )
    assert row.n_escaped == 1
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == ["né"]


@pytest.mark.parametrize(
    "template",
    [chat.ChatTemplate(), OVERLAPPING_TEMPLATE],
    ids=["default", "overlapping"],
)
def test_round_trip_preserves_arbitrary_content(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *"<[/&#%;s>(\n\\ 𝐁",
        "&#60;",
        "&#38;",
        "&#37;",
        "#60;",
        "ok",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    roles = ["user", "assistant", "assistant", "system", None]
    rows = [
        (
            rng.choice([*range(150), None]),
            rng.choice([*range(6), None]),
            rng.choice([*roles, generate_text()]),
            generate_text() or None,
        )
        for _ in range(1500)
    ]
    rows += [*rows[:20], (-1, 0, "assistant", "<[ long ]>" * 100_000)]
    rows += [(-2, turn, "assistant", "é") for turn in range(5000)]
    conversations = defaultdict(list)
    for conv_id, _, role, content in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        conversations[conv_id].append((role or "", content or ""))
    expected = {}
    for conv_id, turns in conversations.items():
        loss_text = "".join(content for role, content in turns if role == "assistant")
        serialized_turns = "".join(f"{role}\n{content}\n" for role, content in turns)
        expected[conv_id] = (
            len(turns),
            sha256(serialized_turns),
            len(loss_text),
            sha256(loss_text),
        )

    formatted_df = chat.format_conversations(
        with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA)), template
    )
    digests_df = chat.digest_conversations(formatted_df, template)
    assert (
        collect_as_dict(
            digests_df,
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
        )
        == expected
    )


def test_malformed_text_parses_to_null(spark):
    malformed_texts = [
        "[INST]a[/INST]",
        "<s>[INST]a</s>",
        "<s>[INST]a[/INST]tail",
        "<s>[ANS]a[INST]b</s>",
        None,
    ]
    texts_df = spark.createDataFrame(
        [(text,) for text in malformed_texts], "text string"
    )

    assert (
        texts_df.filter(chat.parse_conversation(F.col("text")).isNotNull()).collect()
        == []
    )


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="opening string"):
        chat.ChatTemplate(
            markers={"user": ("<u>", "</u>"), "assistant": ("<u>a", "</a>")}
        )


def test_empty_input_returns_no_conversations(spark, tmp_path):
    spark.createDataFrame([], TURNS_SCHEMA).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )

    assert (
        chat.format_chat_dataset(spark, str(tmp_path), f"{tmp_path}/out").collect()
        == []
    )
