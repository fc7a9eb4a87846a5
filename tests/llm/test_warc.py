import gzip
import hashlib
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest

from tests.llm.support import run_corpus_sql, read_job_sql, with_conflicting_columns
from tests.support import assert_same_rows, collect_as_dict
from touchline.llm import warc

PAGES_SCHEMA = "page_id long, url string, html string"


def record(record_id, record_type, *concurrent_to, block=b""):
    """Build a synthetic WARC record formatted as a third-party crawler might write it."""
    headers = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n  <{record_id}>",
    ]
    headers += [
        f"WARC-Concurrent-To: <{related_id}>" for related_id in concurrent_to
    ] + [f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    shared_html = "<p>é</p>" * 40
    at_threshold_html = "é" * 50
    below_threshold_html = "x" * 99
    injection_payload = (
        "\r\n\r\n" + record("forged", "response").decode() + "WARC/1.WARC/1.\0\r\n"
    )
    pages = [
        (page_id, f"https://example.com/{page_id}", shared_html)
        for page_id in range(10, 310)
    ]
    pages += [
        (1, None, at_threshold_html),
        (2, "a\r\nWARC-Type: x", at_threshold_html),
        (3, "c", below_threshold_html),
        (4, "d", below_threshold_html),
    ]
    pages += [
        (5, "e", None),
        (6, "f", ""),
        (-7, "g", injection_payload),
        (-7, "g", injection_payload),
        (None, "h", shared_html),
    ]
    with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    expected, page_id_by_payload = Counter(), {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        record_fields = (
            ("revisit", page_id_by_payload[payload])
            if payload in page_id_by_payload and len(payload) >= 100
            else ("response", None)
        )
        page_id_by_payload.setdefault(payload, page_id)
        expected[
            page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields
        ] += 1
    assert (
        Counter(
            map(tuple, warc.archive_pages(spark, str(tmp_path)).drop("url").collect())
        )
        == expected
    )


def test_each_record_is_one_gzip_member_even_above_16_mib(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "a", "small"), (2, "b", "large " * 3_000_000)], PAGES_SCHEMA
    )
    warc.write_archives(pages_df, f"{tmp_path}/out", datetime(2024, 1, 2, tzinfo=UTC))

    members = []
    for file in (tmp_path / "out").glob("[!.]*.warc.gz"):
        data = file.read_bytes()
        while data:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(data))
            data = decompressor.unused_data
    members = [member for member in members if member]
    assert len(members) == 6
    assert all(member.startswith(b"WARC/1.1\r\n") for member in members)
    assert all(b"WARC-Date: 2024-01-02T00:00:00Z" in member for member in members)
    records_df = warc.read_records(spark, f"{tmp_path}/out")
    assert {
        len(row.payload)
        for row in records_df.filter(records_df.record_type == "response").collect()
    } == {5, 18_000_000}


def test_assembles_captures_across_files_regardless_of_link_direction(spark, tmp_path):
    binary_payload = bytes(range(256))
    records_by_file = {
        "one": [
            record("note", "metadata", "ask"),
            record("got", "response", "ask", block=binary_payload),
        ],
        "alone": [record("info", "warcinfo")],
        "two": [
            record("ask", "request"),
            record("ask", "request"),
            record("stray", "request", "lost"),
        ],
        "three": [
            record("hub", "revisit"),
            *(record(f"m{i}", "metadata", "hub") for i in range(25)),
        ],
    }
    for name, records in records_by_file.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(gzip.compress(b"".join(records)))

    rows = warc.assemble_captures(warc.read_records(spark, str(tmp_path))).collect()
    captures = {row.capture_id: row for row in rows}
    assert len(rows) == 4 and len(captures["<hub>"].metadata) == 25
    assert set(captures) == {"<got>", "<info>", "<stray>", "<hub>"}
    capture = captures["<got>"]
    assert capture.main.payload == binary_payload
    assert [
        nested.record_id
        for nested in capture.requests + capture.metadata + capture.others
    ] == ["<ask>", "<note>"]
    assert (
        captures["<stray>"].main is None
        and len(captures["<stray>"].requests) == len(captures["<info>"].others) == 1
    )

    rows = warc.assemble_captures(
        warc.read_records(spark, str(tmp_path)), records_per_row=10
    ).collect()
    metadata_counts = [len(row.metadata) for row in rows if row.capture_id == "<hub>"]
    assert len(metadata_counts) == 3 and sum(metadata_counts) == 25


def test_reads_mixed_compressed_and_uncompressed_files(spark, tmp_path):
    # Make the file large enough for Spark to split it inside a payload that looks like WARC records.
    nested_records = record("inner", "resource") * 150_000
    (tmp_path / "plain.warc").write_bytes(
        record("outer", "resource", block=nested_records) + record("next", "resource")
    )
    (tmp_path / "zipped.warc.gz").write_bytes(
        gzip.compress(record("other", "resource", block=b"x"))
    )

    payloads = collect_as_dict(
        warc.read_records(spark, str(tmp_path)), "record_id", "payload"
    )
    assert payloads == {"<outer>": nested_records, "<next>": b"", "<other>": b"x"}


@pytest.mark.parametrize(
    ("name", "pack"), [("short.warc.gz", gzip.compress), ("short.warc", bytes)]
)
def test_truncated_file_raises_error_with_file_name(spark, tmp_path, name, pack):
    # Deliberately truncate the record.
    (tmp_path / name).write_bytes(pack(record("a", "resource", block=b"x" * 50)[:-20]))

    with pytest.raises(Exception, match=f"{name} is not a whole WARC file"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_captures(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")

    assert warc.archive_pages(spark, str(tmp_path)).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        warc.archive_pages(spark, sample_dir),
        run_corpus_sql(read_job_sql(warc.archive_pages), sample_dir),
    )
