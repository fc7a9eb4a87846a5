"""Tests for secret scanning. All passwords, tokens and keys are fake."""

import hashlib
import random
import re
import time
from collections import Counter

from tests.llm.support import EDGE_CASE_ROWS, create_documents_df
from touchline.llm import credentials

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)

# Maps each input text to its expected secrets as (kind, literal, assignment target).
CASES = {
    'part = "correct horse"\nsettings["db.passphrase"] = part + " battery"': [
        ("constant", "correct horse", "db.passphrase"),
        ("literal", " battery", "db.passphrase"),
    ],
    "a = 'op3n sesame'\nb = a\nself.authToken = b": [
        ("constant", "op3n sesame", "self.authToken")
    ],
    "a = 'old value'\na = 'new value'\nPWD = a": [("constant", "new value", "PWD")],
    "BASE=k9!xQ2z\nexport DB_PASS=${BASE}": [("constant", "k9!xQ2z", "DB_PASS")],
    '{"private_key": "é𝐁 not\\" real"}': [("literal", 'é𝐁 not\\" real', "private_key")],
    'signing_key: str = """two\nlines"""': [("literal", "two\nlines", "signing_key")],
    "db:\n  credentials: s3cr3t!!": [("literal", "s3cr3t!!", "credentials")],
    "<passphrase>tr0ub4dor</passphrase>": [("literal", "tr0ub4dor", "passphrase")],
    'dsn := "Server=x;Pwd=zz99zz99;"': [("literal", "zz99zz99", "Pwd")],
    "$auth => 'let me in'": [("literal", "let me in", "auth")],
    'password = "hunter2hunter2"': [("assign", 'password = "hunter2hunter2', None)],
    'title = "correct horse"\npassword_file = "/etc/app/pw1"\nkey = "colour"': [],
    'pwd = "changeme"\npass = "********"\nauth = read_auth()\nif pwd == "abc123xyz": pass': [],
    "The secrets: nobody knows them.": [],
}


def find_base_spans(text):
    spans = [
        (match.start(), 0, match.end(), "assign")
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    for rank, kind, pattern, min_length in (
        (1, "access", "AKIA[A-Z0-9]+", 20),
        (2, "hex", "[0-9a-f]+", 24),
    ):
        matches = [
            match for match in re.finditer(pattern, text) if len(match[0]) >= min_length
        ]
        spans += [(match.start(), rank, match.end(), kind) for match in matches]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]


def test_traces_literals_to_sensitive_variables(spark):
    actual = credentials.find_secrets(
        create_documents_df(spark, enumerate(CASES))
    ).collect()

    assert {
        row.text: [
            (secret.kind, row.text[secret.start : secret.end], secret.name)
            for secret in row.secrets
        ]
        for row in actual
    } == CASES


def test_counts_and_reports_all_pattern_matches(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "ToKeN",
        "api_key",
        "paſſword",
        "secret",
        "AKIA",
        "Q7" * 4,
        "0af" * 4,
        "abc",
        *"==:\"'  \n𝐁",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=60))) for i in range(600)]
    rows += [
        *EDGE_CASE_ROWS,
        (-1, "é " * 500_000 + "token=" + "ab" * 12),
        (-2, "secret: AKIA" + "Z" * 16),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    expected = Counter()
    for doc_id, text in rows:
        serialized_spans = ",".join(find_base_spans(text or ""))
        counts = [serialized_spans.count(kind) for kind in ("assign", "access", "hex")]
        expected[
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ] += 1
    actual = credentials.scan_secrets(spark, str(tmp_path)).collect()
    base_span_pattern = re.compile(r"(?:assign|access|hex)[:\d]+")
    assert (
        Counter(
            (*row[:-1], ",".join(base_span_pattern.findall(row.spans)))
            for row in actual
        )
        == expected
    )


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(
    spark, tmp_path
):
    rows = [
        (1, "𝐁 Token = 'abc123'"),
        (2, "password=short"),
        (3, "0" * 23 + "apikey:abcdef"),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    actual = {
        row.doc_id: row.base_sha256
        for row in credentials.scan_secrets(spark, str(tmp_path)).collect()
    }
    expected = {1: "assign:2:17", 2: "", 3: "hex:0:24,assign:23:36"}
    assert actual == {
        doc_id: hashlib.sha256(spans.encode()).hexdigest()
        for doc_id, spans in expected.items()
    }


def test_long_chains_and_unclosed_quotes_take_linear_time():
    assignment_chain = "".join(
        f"v{i + 1} = v{i} + v{i} + 'x{i}'\n" for i in range(20_000)
    )
    start_time = time.process_time()

    assert (
        len(
            list(
                credentials._iter_findings(f"v0 = 'x'\n{assignment_chain}pwd = v20000")
            )
        )
        == 20_001
    )
    for adversarial_text in (
        "a=" * 100_000,
        "a" * 500_000 + " >",
        'a="' + "\\" * 300_000,
        "a=b+" * 50_000,
    ):
        assert (
            list(credentials._iter_findings(adversarial_text.replace("a", "z"))) == []
        )
    assert time.process_time() - start_time < 30


def test_empty_input_returns_no_rows(spark):
    assert credentials.find_secrets(create_documents_df(spark, [])).collect() == []
