"""Secret scanning: detect fixed patterns and assignments to sensitive names in code and configuration.

Keyword patterns only match a value that directly follows the keyword. The lexer also traces a value
through quotes, constants, concatenation and ``${...}`` interpolation to the name it is assigned to:

    part = "correct horse"
    settings["db.passphrase"] = part + " battery"

Here both literals have the target ``db.passphrase``. Each literal is then scored by the sensitivity
of its target and the confidence that it is a real value.

Offsets are zero-based code points, with exclusive ends.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.corpus import DOCUMENTS_SCHEMA

# Fixed patterns by kind, as (regex, minimum value length). The last group captures the value.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

# The lexer adds two kinds: literals assigned to a sensitive name directly, or indirectly through other names.
SECRET_KINDS = [*SECRET_PATTERNS, "literal", "constant"]

# Matches a name (optionally quoted, bracketed or typed) and an assignment operator, or an XML start tag.
ASSIGNMENT_TARGET_PATTERN = re.compile(
    r"""(?<![\w.$-]) (?P<name>[\w.$-]++) ["']?+ \]?+ [ \t]*+
        (?: :[ \t]*+(?:&?str|[sS]tring|bytes|\w+\[str\])[ \t]*+= | := | => | =(?!=) | :(?![:/]) )
      | <(?P<tag>[\w.-]++)>""",
    re.VERBOSE,
)

# Match one operand of the assigned value and the "+" between operands. Calls and subscripts are excluded.
OPERAND_PATTERN = re.compile(
    r"""[ \t]*+(?:
        [rbfu]{0,2}(?:
            "{3}((?:[^"]++|"(?!""))*+)"{3}
          | '{3}((?:[^']++|'(?!''))*+)'{3}
          | "((?:[^"\\\n]++|\\.)*+)"
          | '((?:[^'\\\n]++|\\.)*+)'
          | `([^`\n]*+)`
        )
      | (?P<bare>(?:\$\{[\w.-]++\}|[^\s"'`,;:=&<>(){}\[\]])++=*+)(?![(\[])
    )""",
    re.VERBOSE,
)
CONCAT_PATTERN = re.compile(r"[ \t]*+\+\s*+")
INTERPOLATION_PATTERN = re.compile(r"\$?\{([\w.-]+)\}|\$([A-Za-z_]\w*)")

# Sensitivity weights, matched against the name in snake_case. The first matching pattern applies.
NAME_WEIGHTS = [
    (
        re.compile(
            r"_(url|uri|path|file|dir|name|id|type|length|size|count|field|label|prompt|policy|env)$"
        ),
        0.0,
    ),
    (re.compile(r"(password|passwd|passphrase|secret|credential)s?(_|$)"), 1.0),
    (
        re.compile(
            r"(^|_)(api|access|private|signing|encryption|master|license)_?key(_|$)"
        ),
        1.0,
    ),
    (re.compile(r"(^|_)(pwd|pass|token|auth|authorization|bearer)$"), 0.8),
    (re.compile(r"(^|_)(key|salt)$"), 0.5),
]
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# False-positive filters: placeholder literals and the minimum length of a secret value.
PLACEHOLDER_PATTERN = r"(?is)^(false|change_?me|example|placeholder|redacted|your[ _-].*|<.*>|\$?\{.*\}|\$\w+|(.)\2*+)$"
MIN_VALUE_CHARS = 6

FINDING_SCHEMA = "kind string, start long, end long, name string, weight double, literal string, is_bare boolean"


@dataclass
class Assignment:
    """A parsed assignment: its name, literals, references to earlier assignments and value length.

    ``target`` is the most sensitive name that the value flows into, and ``weight`` is that name's sensitivity.
    """

    name: str
    literals: list[re.Match] = field(default_factory=list)
    references: list[int] = field(default_factory=list)
    length: int = 0
    target: str | None = None
    weight: float = 0.0


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's pattern matches by kind, and list all its secrets as ``kind:start:end``.

    ``base_sha256`` is the digest of that list restricted to fixed-pattern matches.
    """
    documents = spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/documents.parquet"
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    return find_secrets(documents).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def find_secrets(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Scan each row's full text and add a ``secrets`` column, replacing any existing one.

    Each secret has a ``kind``, ``start``, ``end``, ``score`` and, for lexer findings, the ``name`` it
    is assigned to. Secrets are sorted by start, then by kind in ``SECRET_KINDS`` order. Pattern matches
    score 1 and are all reported with the span of the full match, so an ``assign`` starts at its
    keyword. A literal is reported once, under its most sensitive name, unless its span equals the value
    span of a pattern match. Null texts have no secrets, and empty input produces empty output.
    """

    @F.pandas_udf(f"array<struct<{FINDING_SCHEMA}>>")
    def scan_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [list(_iter_findings(text or "")) for text in texts], dtype=object
        )

    def score_finding(finding: Column) -> Column:
        literal = finding["literal"]
        confidence = (
            F.when(finding["kind"].isin(*SECRET_PATTERNS), 1.0)
            .when(literal.rlike(PLACEHOLDER_PATTERN), 0.0)
            .when(
                (F.length(literal) >= 16)
                & literal.rlike(r"\d")
                & literal.rlike("[A-Za-z]"),
                1.0,
            )
            .when(~finding["is_bare"], 0.8)
            .when(literal.rlike(r"[^\p{L}_.-]"), 0.7)
            .otherwise(0.4)
        )
        fields = [
            finding[name].alias(name) for name in ("kind", "start", "end", "name")
        ]
        secret = F.struct(*fields, (finding["weight"] * confidence).alias("score"))
        return F.struct(
            finding["start"],
            F.array_position(F.lit(SECRET_KINDS), finding["kind"]),
            secret.alias("secret"),
        )

    findings = F.filter(
        F.transform(scan_texts("text"), score_finding),
        lambda x: x["secret"]["score"] >= min_score,
    )
    return documents.withColumn("secrets", F.sort_array(findings)["secret"])


def _iter_findings(text: str) -> Iterator[dict]:
    """Yield fixed-pattern matches, then any other literals that flow into a sensitive name."""
    seen_spans = set()
    has_operator = any(char in text for char in ":=>")
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in pattern.finditer(text) if has_operator or kind != "assign" else []:
            start, end = match.span(pattern.groups)
            if end - start >= min_length:
                seen_spans.add((start, end))
                yield {"kind": kind, "start": match.start(), "end": end, "weight": 1.0}

    # Values only flow into later assignments, so one reverse pass propagates every target to its sources.
    assignments = _parse_assignments(text) if has_operator else []
    for assignment in reversed(assignments):
        snake_case_name = "_".join(NAME_WORD_PATTERN.findall(assignment.name)).lower()
        weight = next(
            (
                weight
                for pattern, weight in NAME_WEIGHTS
                if pattern.search(snake_case_name)
            ),
            0.0,
        )
        if assignment.length >= MIN_VALUE_CHARS and weight >= assignment.weight:
            assignment.target, assignment.weight = assignment.name, weight
        for source in (assignments[index] for index in assignment.references):
            if assignment.weight > source.weight:
                source.target, source.weight = assignment.target, assignment.weight

        for literal in assignment.literals:
            start, end = literal.span(literal.lastindex)
            if assignment.weight > 0 and start < end and (start, end) not in seen_spans:
                seen_spans.add((start, end))
                yield {
                    "kind": (
                        "literal"
                        if assignment.target == assignment.name
                        else "constant"
                    ),
                    "start": start,
                    "end": end,
                    "name": assignment.target,
                    "weight": assignment.weight,
                    "literal": text[start:end],
                    "is_bare": literal["bare"] is not None,
                }


def _parse_assignments(text: str) -> list[Assignment]:
    """Parse assignments in order, including inside comments and strings. Names resolve to their latest assignment."""
    assignments, symbol_table = [], {}
    for target in ASSIGNMENT_TARGET_PATTERN.finditer(text):
        assignment = Assignment((target["name"] or target["tag"]).lstrip("$-"))
        prev_match = target
        while prev_match and (operand := OPERAND_PATTERN.match(text, prev_match.end())):
            value = operand[operand.lastindex]
            candidate_names = (
                [value.lstrip("$"), value.rpartition(".")[2]] if operand["bare"] else []
            )
            names = [name for name in candidate_names if name in symbol_table][:1]
            if not names:
                assignment.literals.append(operand)
                assignment.length += len(value)
                names = [
                    braced or plain
                    for braced, plain in INTERPOLATION_PATTERN.findall(value)
                ]
            assignment.references += [
                symbol_table[name] for name in names if name in symbol_table
            ]
            prev_match = CONCAT_PATTERN.match(text, operand.end())
        assignment.length += sum(
            min(assignments[index].length, len(text)) for index in assignment.references
        )
        symbol_table[assignment.name] = len(assignments)
        assignments.append(assignment)
    return assignments
