"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import touchline.llm

# Column names that the jobs use internally.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "digest",
    "node",
    "words",
    "lines",
    "score",
    "secrets",
    "count",
    "first",
    "n_exact",
    "_salt",
]
CONFLICTING_COLUMNS += [
    "term",
    "rank",
    "n_words",
    "licenses",
    "base",
    "runs",
    "start",
    "length",
    "longest",
]

# Covers a null id; null, empty and blank texts; a duplicate row; and an id with two different texts.
EDGE_CASE_ROWS = [
    (None, "a text without any id"),
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\n"),
    (9004, "the very same row twice"),
    (9004, "the very same row twice"),
    (9005, "one id and its first text"),
    (9005, "Ünïcödé 𝐁eyond the basic plane stays whole"),
]


def generate_random_words(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) or 1)
        n_deleted, n_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        words[position : position + n_deleted] = generate_random_words(rng, n_inserted)
    return words


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a checkpointed, two-partition DataFrame of (doc_id, text, ...) rows and add the conflicting columns."""
    documents_df = spark.createDataFrame(
        list(rows), "doc_id long, text string" + extra_schema
    )
    return with_conflicting_columns(documents_df.coalesce(2).checkpoint())


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages", "conversations", "benchmark"):
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def read_job_sql(job) -> str:
    return (
        Path(touchline.llm.__file__).parent / "sql" / f"{job.__name__}.sql"
    ).read_text(encoding="utf-8")
