"""Maintain a manifest table that records the schema hash and validation status of each Parquet file in a dataset.

Spark lists the files (on the executors when there are many directories) and opens them with its
built-in readers, so a store can be on any filesystem the session has a connector and credentials
for. Scans prune files with a filter built from the manifest, which Spark applies before opening
them. The Python driver only collects one row per schema and the paths of hidden and corrupt files.

A file is valid if the number of rows Spark decodes matches the row count in its footer. Failed
files are retried once, and again on every later run, in case of a transient storage error. A
footer larger than ``MAX_FOOTER_BYTES`` is treated as corrupt.
"""

import hashlib
import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from urllib.parse import quote, unquote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.sources.folders import (
    get_batched_listing_conf,
    copy_file,
    count_paths,
    get_current_version_path,
    ensure_checkpoint_dir,
    find_paths,
    get_next_version_path,
    new_scratch_path,
    session_settings,
    map_concurrently,
)

logger = logging.getLogger(__name__)

# path is a URI and layout is a hash of the file's schema. error is null for valid files.
MANIFEST_SCHEMA = "path string, size long, modified long, layout string, n_rows long, checksum long, error string"
FILE_METADATA_COLUMNS = ["path", "size", "modified"]

# Staging directories where Spark and this library write uncommitted output.
STAGING_PATH_PATTERN = "/(_temporary|_draft-[^/]*|[.]spark-staging-[^/]*)/"

# The vectorized reader decodes dictionary values lazily, so failures bypass Spark's corrupt-file handling.
NON_VECTORIZED_READER_CONF = {"spark.sql.parquet.enableVectorizedReader": "false"}

# Every page header starts with this byte, so splitting a file on it yields chunks no larger than a page.
PAGE_HEADER_PREFIX = b"\x15"
MAX_FOOTER_BYTES = 16 << 20


@dataclass(frozen=True)
class FileTree:
    """The ".parquet" files at or below a list of glob patterns.

    ``copies`` maps the scratch directory name of each copied hidden file to its original URI.
    """

    spark: SparkSession
    roots: list[str]
    copies: dict[str, str]

    def scan(
        self,
        source: str,
        only: DataFrame | None = None,
        schema: StructType | None = None,
        **options: str | bool,
    ) -> DataFrame:
        """Read the files with a Spark data source, optionally restricted to the ``path`` values in ``only``."""
        options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": "*.parquet",
            "ignoreMissingFiles": False,
        } | options
        with session_settings(self.spark, get_batched_listing_conf(self.spark)):
            df = self.spark.read.load(self.roots, source, schema, **options)
        if only is None:
            return df
        # Collect the hashes in the JVM, where Spark's file index already holds a much larger entry per file.
        path_hashes = getattr(only.select(F.xxhash64("path"))._jdf, "as")(
            _get_encoders(self.spark).LONG()
        ).collectAsList()
        return df.where(
            Column(F.xxhash64("_metadata.file_path")._jc.isInCollection(path_hashes))
        )

    def original(self, path: Column) -> Column:
        """Resolve the URI of a scratch copy to that of the original file. Other URIs are unchanged."""
        if not self.copies:
            return path
        original_uris = F.create_map(
            *(F.lit(part) for pair in self.copies.items() for part in pair)
        )
        return F.coalesce(original_uris[F.element_at(F.split(path, "/"), -2)], path)


def find_files(spark: SparkSession, pattern: str, hidden_too: bool = True) -> FileTree:
    """Find the Parquet files at or below a glob pattern. Uncommitted output is logged and skipped.

    Spark ignores names that start with a dot or an underscore. ``hidden_too`` includes them by
    globbing each directory level. That listing is not distributed across executors, so disabling
    it speeds up loading a large store that has no hidden paths.
    """
    success_marker = "_SUCCESS"
    non_marker_globs = (
        f"{success_marker[:end]},{success_marker[:end]}[^{success_marker[end]}]*"
        for end in range(1, len(success_marker))
    )
    hidden_glob = f"{{.*,{','.join(non_marker_globs)},{success_marker}?*}}"

    hidden_dirs = []
    hidden_files = []
    level_glob = pattern
    while hidden_too and count_paths(spark, f"{level_glob}/*"):
        for path in find_paths(spark, f"{level_glob}/{hidden_glob}"):
            if re.search(STAGING_PATH_PATTERN, f"{path}/"):
                logger.warning("Leaving out %s, which is unfinished output", path)
            elif count_paths(spark, f"{_escape_glob(path)}/*"):
                hidden_dirs.append(path)
            elif path.endswith(".parquet"):
                hidden_files.append(path)
        level_glob += "/*"

    # Spark reads a hidden directory when given its path, but never a hidden file, so those must be copied.
    copies = {new_scratch_path(spark, "hidden"): file for file in hidden_files}
    map_concurrently(
        spark,
        lambda scratch_dir: copy_file(
            spark, copies[scratch_dir], f"{scratch_dir}/copy.parquet"
        ),
        copies,
    )
    original_uris = {
        scratch_dir.rpartition("/")[2]: quote(file, safe="/:@=")
        for scratch_dir, file in copies.items()
    }
    return FileTree(
        spark, [pattern, *map(_escape_glob, [*hidden_dirs, *copies])], original_uris
    )


def update_manifest(tree: FileTree, manifest_dir: str) -> DataFrame:
    """Write the next manifest version and return a DataFrame that reads it.

    Files that were valid in the previous version are revalidated only if their size or modification time changed.
    """
    spark = tree.spark
    ensure_checkpoint_dir(spark)
    files = _list_files(tree)
    previous_manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(
        *filter(None, [get_current_version_path(spark, manifest_dir)])
    )
    is_valid = F.col("layout").isNotNull() & F.col("error").isNull()
    manifest = files.join(previous_manifest, FILE_METADATA_COLUMNS, "left").checkpoint()
    with session_settings(spark, NON_VECTORIZED_READER_CONF):
        for _ in range(2):
            pending_files = manifest.where(~is_valid).select(*FILE_METADATA_COLUMNS)
            if not pending_files.isEmpty():
                manifest = (
                    manifest.where(is_valid)
                    .unionByName(_validate_files(tree, pending_files))
                    .checkpoint()
                )
    version_path = get_next_version_path(spark, manifest_dir)
    manifest.write.parquet(version_path)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(version_path)


def group_files_by_schema(files: DataFrame) -> Iterator[tuple[StructType, DataFrame]]:
    """Yield each distinct schema with its error-free rows of ``files``, ordered by each group's first path."""
    first_paths = (
        files.where(F.col("error").isNull())
        .groupBy("layout")
        .agg(F.min("path").alias("path"))
    )
    for path, schema_hash in sorted(first_paths.select("path", "layout").collect()):
        schema = files.sparkSession.read.parquet(_escape_glob(unquote(path))).schema
        yield schema, files.where(
            F.col("error").isNull() & (F.col("layout") == schema_hash)
        )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _get_encoders(spark: SparkSession):
    return spark._jvm.org.apache.spark.sql.Encoders


def _list_files(tree: FileTree) -> DataFrame:
    """Return the ``FILE_METADATA_COLUMNS`` of every file.

    Scans return no rows for zero-byte files, so paths come from the file index.
    """
    spark = tree.spark
    listing = tree.scan("binaryFile")
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        listing._jdf.inputFiles()
    )
    paths = spark._jsparkSession.createDataset(paths, _get_encoders(spark).STRING())
    file_metadata = listing.select(
        "_metadata.file_path", "length", F.unix_millis("modificationTime")
    ).toDF(*FILE_METADATA_COLUMNS)
    return (
        DataFrame(paths.toDF(), spark)
        .select(F.regexp_replace("value", "^([^:]*):///", "$1:/").alias("path"))
        .unionByName(file_metadata, allowMissingColumns=True)
        .where(~F.col("path").rlike(STAGING_PATH_PATTERN))
        .groupBy("path")
        .agg(
            F.zeroifnull(F.max("size")).alias("size"),
            F.max("modified").alias("modified"),
        )
    )


def _validate_files(tree: FileTree, files: DataFrame) -> DataFrame:
    """Build manifest rows for ``files`` by reading their footers and then decoding every value."""
    footers = files.join(
        _read_footers(tree, files), F.xxhash64("path") == F.col("file"), "left"
    )
    missing_footer_error = F.when(F.col("size") == 0, "The file is empty.").otherwise(
        "Its bytes cannot be read."
    )
    footers = (
        footers.withColumn("error", F.nvl2("file", "error", missing_footer_error))
        .drop("file")
        .checkpoint()
    )

    row_hash_dfs = [
        tree.spark.createDataFrame([], "path string, row_hash long").limit(0)
    ]
    for schema, schema_files in group_files_by_schema(footers):
        options = {
            "ignoreCorruptFiles": True,
            "parquet.page.verify-checksum.enabled": True,
        }
        df = tree.scan("parquet", schema_files, schema, **options)
        hash_columns = [
            F.col(f"`{name}`").cast("string") if "map<" in dtype else f"`{name}`"
            for name, dtype in df.dtypes
        ]
        row_hash_dfs.append(
            df.select("_metadata.file_path", F.xxhash64(F.lit(0), *hash_columns))
        )
    file_stats = (
        reduce(DataFrame.union, row_hash_dfs)
        .groupBy("path")
        .agg(F.count("*"), F.bit_xor("row_hash"))
    )

    n_decoded = F.zeroifnull("n_decoded")
    row_count_error = F.format_string(
        "Only %d of its %d rows can be decoded.", n_decoded, "n_rows"
    )
    return (
        footers.join(file_stats.toDF("path", "n_decoded", "checksum"), "path", "left")
        .withColumn(
            "error",
            F.coalesce("error", F.when(n_decoded != F.col("n_rows"), row_count_error)),
        )
        .drop("n_decoded")
    )


def _read_footers(tree: FileTree, files: DataFrame) -> DataFrame:
    """Return each file's path hash as ``file``, with ``layout`` and ``n_rows`` from its footer, or an ``error``.

    Uses the text source because it streams files of any size, whereas binaryFile loads each one into memory.
    """

    def extract_tails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_split_chunks() -> Iterator[tuple[tuple[int, int], bytes]]:
            for batch in batches:
                split_keys = np.stack([batch["file"], batch["start"]])
                boundaries = [
                    0,
                    *np.flatnonzero(np.diff(split_keys).any(axis=0)) + 1,
                    len(batch),
                ]
                for start_index, end_index in zip(boundaries, boundaries[1:]):
                    pieces = batch["piece"][start_index:end_index].to_numpy(
                        zero_copy_only=False
                    )
                    yield tuple(
                        split_keys[:, start_index].tolist()
                    ), PAGE_HEADER_PREFIX.join([b"", *pieces])

        for (path_hash, split_offset), split_chunks in groupby(
            iter_split_chunks(), lambda chunk: chunk[0]
        ):
            tail = b""
            for _, content in split_chunks:
                tail = (tail + content)[-MAX_FOOTER_BYTES:]
            if tail.endswith(b"PAR1"):
                tail = tail[-8 - int.from_bytes(tail[-8:-4], "little") :]
            yield pa.record_batch(
                {"file": [path_hash], "start": [split_offset], "tail": [tail]}
            )

    @F.pandas_udf("layout string, n_rows long, error string")
    def parse_footers(tails: pd.Series) -> pd.DataFrame:
        def parse_footer(tail: bytes) -> tuple[str | None, int | None, str | None]:
            try:
                footer = pq.read_metadata(pa.BufferReader(b"PAR1" + tail))
                schema = footer.schema.to_arrow_schema().remove_metadata()
                return (
                    hashlib.sha256(str(schema).encode()).hexdigest()[:16],
                    footer.num_rows,
                    None,
                )
            except (pa.ArrowException, OSError, UnicodeError) as error:
                return None, None, f"{type(error).__name__}: {error}"

        return pd.DataFrame(
            map(parse_footer, tails), columns=["layout", "n_rows", "error"]
        )

    block_start = F.col("_metadata.file_block_start")
    block_length = F.col("_metadata.file_block_length")
    sorted_tails = F.sort_array(F.collect_list(F.struct("start", "tail")))["tail"]
    return (
        tree.scan(
            "text", files, lineSep=PAGE_HEADER_PREFIX.decode(), ignoreCorruptFiles=True
        )
        .where(
            block_start + block_length > F.col("_metadata.file_size") - MAX_FOOTER_BYTES
        )
        .select(
            F.xxhash64("_metadata.file_path"),
            block_start,
            F.col("value").cast("binary"),
        )
        .toDF("file", "start", "piece")
        .mapInArrow(extract_tails, "file long, start long, tail binary")
        .groupBy("file")
        .agg(
            F.aggregate(
                sorted_tails, F.lit(b""), lambda acc, tail: F.concat(acc, tail)
            ).alias("tail")
        )
        .select("file", parse_footers("tail").alias("footer"))
        .select("file", "footer.*")
    )
