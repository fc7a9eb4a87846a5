"""Web archives (WARC 1.1): write pages as captures, read records back, and assemble each capture.

A crawler stores one fetch as several records, typically a request, a response and metadata. They
can be in different files and in any order, and are linked only by their ``WARC-Concurrent-To``
headers. Files are written and read through Spark's text source, so they can be on any storage
that Spark supports, and a retried task leaves no partial archive.
"""

import gzip
import re
from collections import defaultdict
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.functions.skew import GROUP_SALT_BUCKETS, salted_join
from touchline.sources.folders import (
    checkpoint_and_clean_shuffle,
    checkpoint_and_reset_stats,
    find_paths,
    freeing_shuffles,
    commit_staged_path,
    new_scratch_path,
    map_concurrently,
)

RECORD_START = "WARC/1."
BLANK_LINE = b"\r\n\r\n"
FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "head": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)

# Record types that represent the fetched content. A capture has one of them.
MAIN_TYPES = ["response", "revisit", "resource"]


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read the archives back, and return a summary of each page's capture.

    The page id comes from its metadata record and the URL from the request. Size and digest are
    computed from the stored payload, which for a revisit is that of the referenced response. An
    empty input gives an empty result.
    """
    pages = spark.read.schema("page_id long, url string, html string").parquet(
        f"{data_dir}/pages.parquet"
    )
    archive_dir = archive_dir or new_scratch_path(spark, "archive_pages")
    write_archives(pages, archive_dir, datetime.now(UTC))

    is_metadata = F.col("record_type") == "metadata"
    page_id = F.regexp_extract(
        F.col("payload").cast("string"), r"page-id: (-?\d+)", 1
    ).try_cast("long")
    records = read_records(spark, archive_dir).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        "target_uri",
        F.when(is_metadata, page_id).alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("record_type") == "response", F.sha2("payload", 256)).alias(
            "payload_digest"
        ),
    )
    captures = checkpoint_and_clean_shuffle(
        assemble_captures(records).select(
            F.col("main")
            .dropFields("concurrent_to", "target_uri", "page_id")
            .alias("main"),
            F.get("metadata", 0)["page_id"].alias("page_id"),
            F.get("requests", 0)["target_uri"].alias("url"),
            F.coalesce("main.refers_to", "main.record_id").alias("stored_in"),
        )
    )
    responses = captures.where(F.col("main.record_type") == "response").select(
        "stored_in",
        "main.payload_bytes",
        "main.payload_digest",
        F.col("page_id").alias("stored_page_id"),
    )
    return salted_join(captures, responses, ["stored_in"], "main.record_id").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "main.record_type",
        F.when(F.col("main.record_type") == "revisit", F.col("stored_page_id")).alias(
            "refers_to"
        ),
        "url",
    )


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
) -> None:
    """Write a request, a response or revisit, and a metadata record for each row, into a new directory.

    The payload is ``html`` in UTF-8, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the lowest ``page_id`` (nulls last) stores the payload, and the others,
    including duplicate rows, become revisits. A null ``url`` is written as ``about:blank``, and line
    breaks in URLs are percent-encoded. Each record is a separate gzip member, as WARC indexes require.
    """
    url = F.coalesce("url", F.lit("about:blank"))
    url = F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    pages = pages.select(
        F.struct(
            F.col("page_id").isNull().alias("no_id"), "page_id", url.alias("url")
        ).alias("page"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumns(
        {
            "digest": F.sha2("payload", 256),
            "salt": F.pmod(F.xxhash64("page"), F.lit(GROUP_SALT_BUCKETS)),
        }
    )
    originals = (
        pages.groupBy("digest", "salt")
        .agg(F.min("page").alias("original"))
        .withColumn("original", F.min("original").over(Window.partitionBy("digest")))
    )
    copy_number = F.row_number().over(
        Window.partitionBy("digest", "salt", "page").orderBy("page")
    )
    captures = pages.join(originals, ["digest", "salt"]).withColumn("copy", copy_number)

    def build_record_id(
        kind: str, page_col: str = "page", copy_number: Column | str = "copy"
    ) -> Column:
        id_hash = F.md5(
            F.concat_ws(" ", F.lit(kind), "digest", copy_number, F.to_json(page_col))
        )
        return F.regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    def build_record(headers: dict[str, Column], block: Column) -> Column:
        common_headers = {
            "WARC-Date": warc_date,
            "WARC-Target-URI": F.col("page.url"),
            "Content-Length": F.octet_length(block),
        }
        header_lines = [
            F.concat(F.lit(f"{name}: "), value)
            for name, value in (headers | common_headers).items()
        ]
        warc_header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines).cast(
            "binary"
        )
        return F.concat(
            warc_header, F.lit(BLANK_LINE), block.cast("binary"), F.lit(BLANK_LINE)
        )

    warc_date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    is_duplicate = (F.col("page") != F.col("original")) | (F.col("copy") > 1)
    is_revisit = is_duplicate & (F.octet_length("payload") >= min_revisit_bytes)
    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.octet_length("payload"),
    ).cast("binary")
    request = build_record(
        {
            "WARC-Type": F.lit("request"),
            "WARC-Record-ID": build_record_id("request"),
            "WARC-Concurrent-To": build_record_id("main"),
            "Content-Type": F.lit("application/http; msgtype=request"),
        },
        F.concat(
            F.lit("GET "), "page.url", F.lit(" HTTP/1.1\r\nAccept: text/html\r\n\r\n")
        ),
    )
    main = build_record(
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": build_record_id("main"),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
            "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
            "WARC-Refers-To": F.when(
                is_revisit, build_record_id("main", "original", F.lit(1))
            ),
            "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
            "Content-Type": F.lit("application/http; msgtype=response"),
        },
        F.when(is_revisit, http_header).otherwise(F.concat(http_header, "payload")),
    )
    metadata = build_record(
        {
            "WARC-Type": F.lit("metadata"),
            "WARC-Record-ID": build_record_id("metadata"),
            "WARC-Concurrent-To": build_record_id("main"),
            "Content-Type": F.lit("application/warc-fields"),
        },
        F.concat_ws("", F.lit("page-id: "), "page.page_id", F.lit("\r\n")),
    )

    # The text sink ends every row with a separator. A gzip member ends with the high byte of its
    # uncompressed size, which is 0 below 16 MiB, so that byte is dropped and the NUL separator supplies it.
    @F.pandas_udf("binary")
    def compress(records: pd.Series) -> pd.Series:
        def to_gzip_member(record: bytes) -> bytes:
            compressed = gzip.compress(record, compresslevel=1, mtime=0)
            return (
                compressed + gzip.compress(b"", mtime=0)
                if compressed[-1]
                else compressed
            )[:-1]

        return records.map(to_gzip_member)

    spark = pages.sparkSession
    records = captures.select(
        F.explode(F.array(request, main, metadata)).alias("record")
    )
    with freeing_shuffles(spark):
        records.select(compress("record").cast("string")).write.text(
            archive_dir, compression="none", lineSep="\0"
        )
    part_files = find_paths(spark, f"{archive_dir}/part-*.txt")
    map_concurrently(
        spark,
        lambda path: commit_staged_path(
            spark, path, path.removesuffix(".txt") + ".warc.gz"
        ),
        part_files,
    )


def read_records(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read one row per record from every ``.warc.gz`` and ``.warc`` file under a directory, recursively.

    An HTTP message is split into ``http_head`` and ``payload``; any other block is all payload.
    Missing headers are null. Compressed files are streamed, so they can be any size. An uncompressed
    file is loaded into memory and is limited to 2 GiB. An oversized, truncated or non-WARC file fails
    the job with an error naming the file.
    """

    def parse_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each file is split on RECORD_START, and its chunks arrive in order. The delimiter can also
        # occur inside a payload, so chunks are buffered until a record is complete.
        archive, buffer = None, bytearray()
        for batch in batches:
            records = []
            for path, chunk in zip(
                batch["archive"].to_pylist(), batch["piece"].to_pylist()
            ):
                if path != archive:
                    if buffer or chunk.strip():
                        raise ValueError(
                            f"{archive if buffer else path} is not a whole WARC file"
                        )
                    archive = path
                    continue
                buffer += RECORD_START.encode() + chunk
                if record := _parse_record(buffer, archive):
                    records.append(record)
                    buffer = bytearray()
            yield pa.RecordBatch.from_pylist(records, RECORDS_SCHEMA)
        if buffer:
            raise ValueError(f"{archive} is not a whole WARC file")

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(*batch.columns):
                chunks = pa.array(content.as_py().split(RECORD_START.encode()))
                yield pa.record_batch(
                    {"archive": pa.repeat(archive, len(chunks)), "piece": chunks}
                )

    # The text source would split an uncompressed file across tasks, possibly in the middle of a record.
    compressed = spark.read.text(
        archive_dir,
        lineSep=RECORD_START,
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    uncompressed = spark.read.load(
        archive_dir, "binaryFile", pathGlobFilter="*.warc", recursiveFileLookup=True
    )
    archive = F.col("_metadata.file_path").alias("archive")
    schema = from_arrow_schema(RECORDS_SCHEMA)
    return (
        compressed.select(archive, F.col("value").cast("binary").alias("piece"))
        .mapInArrow(parse_chunks, schema)
        .union(
            uncompressed.select(archive, "content").mapInArrow(
                lambda files: parse_chunks(split_files(files)), schema
            )
        )
        .withColumn("date", F.col("date").try_cast("timestamp"))
    )


def _parse_record(data: bytearray, archive: str) -> dict | None:
    """Parse one WARC record, or return None if its bytes are still incomplete."""
    header_end = data.find(BLANK_LINE)
    if header_end < 0:
        return None
    warc_header = data[:header_end].decode(errors="replace")
    fields = defaultdict(list)
    for line in FOLDED_LINE_PATTERN.sub(" ", warc_header).split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.lower()].append(value.strip())
    first_values = {name: values[0] for name, values in fields.items()}

    if not first_values.get("content-length", "").isdecimal():
        raise ValueError(f"{archive} has a record without a Content-Length")
    start = header_end + len(BLANK_LINE)
    end = start + int(first_values["content-length"])
    if len(data) < end:
        return None
    if data[end:].strip():
        raise ValueError(f"{archive} has a record with a wrong Content-Length")

    http_header, payload = None, data[start:end]
    if first_values.get("content-type", "").lower().startswith("application/http"):
        http_header, _, payload = payload.partition(BLANK_LINE)
        http_header = http_header.decode(errors="replace")
    return {
        "archive": archive,
        "record_id": first_values.get("warc-record-id"),
        "record_type": first_values.get("warc-type"),
        "concurrent_to": fields["warc-concurrent-to"],
        "refers_to": first_values.get("warc-refers-to"),
        "target_uri": first_values.get("warc-target-uri"),
        "date": first_values.get("warc-date"),
        "head": warc_header,
        "http_head": http_header,
        "payload": payload,
    }


def assemble_captures(
    records: DataFrame, records_per_row: int | None = None
) -> DataFrame:
    """Nest the records of each capture in one row: ``main``, ``requests``, ``metadata`` and ``others``.

    ``records`` requires ``record_id``, ``record_type`` and ``concurrent_to``. All its columns are
    nested, so drop unneeded ones first. ``capture_id`` is the id of the main record.

    Links are undirected and followed transitively. A record connected to several main records is
    assigned to the nearest, with ties broken by lowest id. A record connected to none becomes its own
    capture without ``main``, and a missing id is replaced by a content hash. Records are
    deduplicated by id. An empty input gives an empty result.

    ``part`` is 0, unless ``records_per_row`` is given for archives whose captures may be too large for a
    row. A larger capture is then split into numbered parts of about that size, with its main record in part 0.
    """
    record_id = F.coalesce("record_id", F.sha2(F.to_json(F.struct("*")), 256))
    records = records.select(
        record_id.alias("record_id"), F.struct("*").alias("record")
    )
    records = checkpoint_and_clean_shuffle(records.dropDuplicates(["record_id"]))
    is_main = F.coalesce(F.col("record.record_type").isin(MAIN_TYPES), F.lit(False))
    links = records.select(
        "record_id", F.explode("record.concurrent_to").alias("other")
    )
    links = links.union(links.select("other", "record_id"))

    # Breadth-first search that shuffles only ids. Each pass assigns the records one link away from an
    # assigned one, and a typical archive needs a single pass. AQE handles skew from heavily linked ids.
    assigned = records.where(is_main).select(
        "record_id", F.col("record_id").alias("capture_id")
    )
    unassigned = records.where(~is_main).select("record_id")
    while True:
        candidates = links.join(
            assigned.withColumnRenamed("record_id", "other"), "other"
        )
        best_matches = checkpoint_and_reset_stats(
            unassigned.join(candidates, "record_id", "left")
            .groupBy("record_id")
            .agg(F.min("capture_id").alias("capture_id"))
        )
        n_unassigned, n_matched = best_matches.agg(
            F.count("*"), F.count("capture_id")
        ).first()
        assigned = assigned.union(best_matches.dropna())
        unassigned = best_matches.where(F.col("capture_id").isNull()).select(
            "record_id"
        )
        if n_matched in (0, n_unassigned):
            break

    part = F.lit(0).cast("long")
    if records_per_row:
        part_counts = assigned.groupBy("capture_id").agg(
            F.ceil(F.count("*") / records_per_row).alias("n_parts")
        )
        assigned = assigned.join(
            checkpoint_and_clean_shuffle(part_counts.where(F.col("n_parts") > 1)),
            "capture_id",
            "left",
        )
        part = F.when(is_main, 0).otherwise(
            F.zeroifnull(F.pmod(F.xxhash64("record_id"), "n_parts"))
        )
    record = F.col("record")
    record_type = F.col("record.record_type")
    is_other = ~is_main & ~F.coalesce(
        record_type.isin("request", "metadata"), F.lit(False)
    )
    return (
        records.join(assigned, "record_id", "left")
        .groupBy(
            F.coalesce("capture_id", "record_id").alias("capture_id"),
            part.alias("part"),
        )
        .agg(
            F.first(F.when(is_main, record), ignorenulls=True).alias("main"),
            F.sort_array(
                F.collect_list(F.when(record_type == "request", record))
            ).alias("requests"),
            F.sort_array(
                F.collect_list(F.when(record_type == "metadata", record))
            ).alias("metadata"),
            F.sort_array(F.collect_list(F.when(is_other, record))).alias("others"),
        )
    )
