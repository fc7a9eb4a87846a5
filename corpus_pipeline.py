"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All stages but the last return the documents schema, and none propagates extra columns.
Every stage processes full texts and returns empty output for empty input. Deduplication keeps the
document or line with the lowest id (nulls last), breaking ties by a hash of the text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.corpus import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA, WORD_PATTERN
from touchline.llm.decontamination import drop_contaminated
from touchline.llm.jaccard import drop_near_duplicates, drop_residual_duplicates
from touchline.llm.language import filter_identified_documents
from touchline.llm.lines import drop_duplicate_lines
from touchline.llm.mixing import PRETRAINING_RECIPE, mix_documents
from touchline.sources.folders import (
    get_current_version_path,
    find_paths,
    compute_input_fingerprint,
    get_next_version_path,
    new_scratch_path,
    session_settings,
)

# Keep Arrow batches small: executors and Python workers retain their peak batch memory across stages.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus languages, including null and empty texts.

    Documents with a null ``lang`` are classified but not used for training. Duplicate rows are kept or dropped together.
    """
    with session_settings(spark, SMALL_ARROW_BATCH_CONF):
        return filter_identified_documents(docs.select(*DOCUMENTS_SCHEMA.names))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, recompute ``n_chars``, and drop documents that lose all their words.

    Null and blank texts pass through unchanged. Duplicate rows count as one document and are all kept.
    """
    with session_settings(spark, SMALL_ARROW_BATCH_CONF):
        deduplicated_df = drop_duplicate_lines(docs.select(*DOCUMENTS_SCHEMA.names))
    is_changed = F.col("n_exact") + F.col("n_near") > 0
    return (
        deduplicated_df.filter(~is_changed | F.col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars", F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(*DOCUMENTS_SCHEMA.names)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.8.

    Line deduplication can both hide and create near-duplicates, so documents are compared first on their
    original text, if the data directory has it, and then on their current text. Null and blank texts never
    match and are kept. Duplicate rows are reduced to one.
    """
    docs = docs.select(*DOCUMENTS_SCHEMA.names)
    originals_path = f"{sf_dir}/documents.parquet"
    with session_settings(spark, SMALL_ARROW_BATCH_CONF):
        if find_paths(spark, originals_path):
            docs = drop_residual_duplicates(
                docs,
                spark.read.schema(DOCUMENTS_SCHEMA).parquet(originals_path),
                shingle_words=5,
                percent=80,
            )
        return drop_near_duplicates(docs, shingle_words=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts are kept; duplicate rows are kept or dropped together."""
    benchmark_df = spark.read.schema(BENCHMARK_SCHEMA).parquet(
        f"{sf_dir}/benchmark.parquet"
    )
    return drop_contaminated(docs.select(*DOCUMENTS_SCHEMA.names), benchmark_df)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, returning one row, including the text, each time a document is sampled.

    A null language or source forms its own group, texts with no words are never sampled, and
    duplicate rows are counted separately.
    """
    return mix_documents(docs, PRETRAINING_RECIPE)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline, writing each stage's output to Parquet and reading it back.

    Pass the ``output_dir`` of an earlier run to skip stages already completed on the same input files.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus_pipeline")
    input_paths = [f"{sf_dir}/documents.parquet", f"{sf_dir}/benchmark.parquet"]
    fingerprint = compute_input_fingerprint(spark, input_paths, PRETRAINING_RECIPE)
    docs = spark.read.schema(DOCUMENTS_SCHEMA).parquet(input_paths[0])
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        if not (get_current_version_path(spark, stage_dir) or "").endswith(fingerprint):
            stage(spark, docs, sf_dir).write.parquet(
                f"{get_next_version_path(spark, stage_dir)}-{fingerprint}"
            )
        docs = spark.read.parquet(get_current_version_path(spark, stage_dir))
    return docs
