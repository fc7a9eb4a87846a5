"""Chat formatting: render conversations as training text with a guaranteed lossless round trip.

A turn's text may contain the template's control strings, which would end the turn early or inject
another. Each turn is therefore rendered, parsed back and compared with its source, with
progressively stricter escaping until the two match. Most turns need no escaping at all.
An escape sequence encodes a character's code point, such as ``&#60;`` for ``<``.

Everything here is built from Column expressions; no Python runs on the executors.
"""

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format.

    A conversation is ``begin`` followed by its turns. ``markers`` maps each standard role to its
    opening and closing delimiters. Other roles use the three ``named_turn`` delimiters: before
    the role, between the role and the text, and after the text.
    """

    begin: str = "<s>"
    markers: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANS]", "</s>"),
        }
    )
    named_turn: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")

    @property
    def controls(self) -> list[str]:
        return sorted(
            {
                self.begin,
                *self.named_turn,
                *(marker for pair in self.markers.values() for marker in pair),
            }
        )

    def __post_init__(self) -> None:
        if any(
            not control or control[0] in "&#;0123456789" for control in self.controls
        ):
            raise ValueError(
                "A control string must not be empty, nor start with a character of an escape."
            )
        prefixes = [
            self.named_turn[0],
            *(prefix for prefix, _ in self.markers.values()),
        ]
        if sum(
            first.startswith(second) for first in prefixes for second in prefixes
        ) > len(prefixes):
            raise ValueError("No role's opening string may start with another's.")


def format_chat_dataset(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write every conversation as one training text with its loss mask, and return their digests."""
    schema = "conv_id long, turn long, role string, text string"
    turns_df = spark.read.schema(schema).parquet(f"{data_dir}/conversations.parquet")
    format_conversations(turns_df).write.parquet(output_dir)
    return digest_conversations(spark.read.parquet(output_dir))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Render each conversation's rows, ordered by ``turn``, as one ``formatted`` string.

    ``loss_spans`` holds the zero-based, end-exclusive offsets of each ``loss_role`` turn's text, in
    code points and in UTF-8 bytes. ``n_escaped`` counts the turns that needed escaping.

    Every row is a turn, including duplicates. A null role or text becomes an empty string, a null
    ``turn`` sorts last, ties are broken by role and text, and rows with a null ``conv_id`` form one
    conversation. Each conversation is one training example, so it is assembled in a single task and
    must fit in a row. Empty input produces empty output.
    """
    role, text = F.col("role"), F.col("text")
    expected_turns = F.array(F.struct(role, text))

    # Escaping levels, from least to most strict. The final fallback escapes anything that could start a control string.
    escapable_chars = _get_escapable_chars(template)
    escape_levels = [
        [],
        template.controls,
        [_to_escape_sequence(character) for character in escapable_chars]
        + template.controls,
    ]
    rendered = _render_turn(
        _escape(role, escapable_chars), _escape(text, escapable_chars), role, template
    )
    for reserved_strings in reversed(escape_levels):
        candidate = _render_turn(
            _escape(role, reserved_strings),
            _escape(text, reserved_strings),
            role,
            template,
        )
        rendered = F.when(
            _parse_turns(candidate, template) == expected_turns, candidate
        ).otherwise(rendered)

    prefix, suffix = template.markers[loss_role]
    cumulative_window = (
        Window.partitionBy("conv_id")
        .orderBy(F.asc_nulls_last("turn"), "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    char_length = F.length("rendered")
    byte_length = F.octet_length("rendered")
    span = F.struct(
        (F.col("end") - char_length + len(prefix)).alias("start"),
        (F.col("end") - len(suffix)).alias("end"),
        (F.col("byte_end") - byte_length + len(prefix.encode())).alias("byte_start"),
        (F.col("byte_end") - len(suffix.encode())).alias("byte_end"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", "rendered")))
    unescaped_turn = _render_turn(role, text, role, template)
    return (
        turns_df.select("conv_id", "turn", "role", "text")
        .fillna("", ["role", "text"])
        # Only turns that needed escaping carry a second copy of their text through the shuffle.
        .withColumn("escaped", F.nullif(rendered, unescaped_turn))
        .repartition("conv_id")
        .withColumn("rendered", F.coalesce("escaped", unescaped_turn))
        .withColumns(
            {
                "end": len(template.begin) + F.sum(char_length).over(cumulative_window),
                "byte_end": len(template.begin.encode())
                + F.sum(byte_length).over(cumulative_window),
            }
        )
        .groupBy("conv_id")
        .agg(
            F.concat(
                F.lit(template.begin), F.array_join(sorted_turns["rendered"], "")
            ).alias("formatted"),
            F.sort_array(F.collect_list(F.when(role == loss_role, span))).alias(
                "loss_spans"
            ),
            F.count("escaped").alias("n_escaped"),
        )
    )


def parse_conversation(
    formatted: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse formatted text into an array of (``role``, ``text``) structs, or null if it is malformed."""
    body = F.substr(formatted, F.lit(len(template.begin) + 1))
    return F.when(formatted.startswith(template.begin), _parse_turns(body, template))


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute checksums and counts for validation against the source.

    ``turns_sha256`` covers the role and text of each parsed turn, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text selected by the loss mask.
    """

    def extract_loss_texts(utf8_bytes: Column) -> Column:
        def extract_span_text(span: Column) -> Column:
            span_bytes = F.substr(
                utf8_bytes,
                span["byte_start"] + 1,
                span["byte_end"] - span["byte_start"],
            )
            return _unescape(span_bytes.cast("string"), template)

        return F.transform("loss_spans", extract_span_text)

    # Slicing by byte offset avoids scanning from the start, and the outer transform encodes the text only once.
    loss_text = F.array_join(
        F.flatten(
            F.transform(F.array(F.col("formatted").cast("binary")), extract_loss_texts)
        ),
        "",
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return formatted_df.withColumns(
        {"turns": parse_conversation(F.col("formatted"), template), "loss": loss_text}
    ).select(
        "conv_id",
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_escaped",
    )


def _get_escapable_chars(template: ChatTemplate) -> list[str]:
    """Return the escape character ``&``, followed by the distinct first characters of the control strings."""
    return ["&", *sorted({control[0] for control in template.controls})]


def _to_escape_sequence(character: str) -> str:
    return f"&#{ord(character)};"


def _escape(text: Column, reserved_strings: list[str]) -> Column:
    """Escape the first character of every occurrence of each reserved string, in list order."""
    for reserved in reserved_strings:
        text = F.replace(
            text,
            F.lit(reserved),
            F.lit(_to_escape_sequence(reserved[0]) + reserved[1:]),
        )
    return text


def _unescape(text: Column, template: ChatTemplate) -> Column:
    for character in reversed(_get_escapable_chars(template)):
        text = F.replace(text, F.lit(_to_escape_sequence(character)), F.lit(character))
    return text


def _render_turn(
    role_label: Column, content: Column, role: Column, template: ChatTemplate
) -> Column:
    """Render one turn for ``role``. ``role_label`` is written only if the role has no markers."""
    named_prefix, separator, named_suffix = map(F.lit, template.named_turn)
    turn = F.concat(named_prefix, role_label, separator, content, named_suffix)
    for standard_role, (prefix, suffix) in template.markers.items():
        turn = F.when(
            role == standard_role, F.concat(F.lit(prefix), content, F.lit(suffix))
        ).otherwise(turn)
    return turn


def _parse_turns(body: Column, template: ChatTemplate) -> Column:
    """Parse consecutive turns from left to right. Content ends at the first control string of any kind."""
    start_chars = "".join(map(re.escape, _get_escapable_chars(template)[1:]))
    control_pattern = "|".join(map(re.escape, template.controls))
    content_pattern = f"[^{start_chars}]*+(?:(?!{control_pattern})[{start_chars}][^{start_chars}]*+)*+"
    turn_patterns = [
        content_pattern.join(map(re.escape, markers))
        for markers in [*template.markers.values(), template.named_turn]
    ]
    named_turn_pattern = f"({content_pattern})".join(
        map(re.escape, template.named_turn)
    )

    def parse_turn(turn: Column) -> Column:
        role = _unescape(F.regexp_extract(turn, named_turn_pattern, 1), template)
        text = F.regexp_extract(turn, named_turn_pattern, 2)
        for standard_role, (prefix, suffix) in template.markers.items():
            inner_text = F.substr(
                turn, F.lit(len(prefix) + 1), F.length(turn) - len(prefix) - len(suffix)
            )
            role = F.when(turn.startswith(prefix), standard_role).otherwise(role)
            text = F.when(turn.startswith(prefix), inner_text).otherwise(text)
        return F.struct(role.alias("role"), _unescape(text, template).alias("text"))

    turns = F.regexp_extract_all(body, F.lit(rf"\G(?:{'|'.join(turn_patterns)})"), 0)
    return F.when(F.array_join(turns, "") == body, F.transform(turns, parse_turn))
