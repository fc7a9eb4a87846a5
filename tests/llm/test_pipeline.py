import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_random_words
from tests.support import assert_same_rows
from touchline.llm.corpus import DOCUMENTS_SCHEMA
from touchline.sources.folders import get_current_version_path


def create_corpus_df(spark, rows):
    """Create a documents DataFrame with edge-case rows tagged as English and the rest as a synthetic language."""
    lang = F.when(F.col("doc_id") < 9000, "xx").otherwise("en")
    return create_documents_df(spark, rows).withColumns(
        {
            "lang": lang,
            "source": F.lit(None).cast("string"),
            "n_chars": F.length("text").cast("long"),
        }
    )


def write_corpus(spark, data_dir, rows, benchmark_items):
    create_corpus_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(0)

    def generate_line(n_words):
        """Generate a line of random five-letter words."""
        return " ".join("".join(rng.choices("etaoinshrd", k=5)) for _ in range(n_words))

    original = generate_line(200)
    footer = generate_line(12)
    benchmark_text = generate_line(20)
    body = generate_line(30)
    rows = [
        (1, f"{original}\n{footer}"),
        (2, "1234 5678"),
        (3, f"{original}\n{footer}"),
        (4, f"{body}\n{footer} too"),
        (5, f"two more {original}"),
        (6, f"{generate_line(40)} {benchmark_text} {generate_line(40)}"),
        (7, f"{original}\n{generate_line(9)}"),
        (8, "ξζψ φχω"),
        *EDGE_CASE_ROWS[:6],
    ]
    data_dir = write_corpus(spark, tmp_path, rows, [(1, benchmark_text)])
    output_dir = f"{tmp_path}/out"
    mixture_df = corpus_pipeline.run(spark, data_dir, output_dir)

    stage_dfs = [
        spark.read.parquet(get_current_version_path(spark, f"{output_dir}/{name}"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.schema == DOCUMENTS_SCHEMA for stage_df in stage_dfs)
    assert [
        [row.doc_id for row in stage_df.orderBy("doc_id").collect()]
        for stage_df in stage_dfs
    ] == [
        [None, 1, 3, 4, 5, 6, 7, 9004, 9004],
        [None, 1, 4, 5, 6, 7, 9004, 9004],
        [None, 1, 4, 6, 9004],
        [None, 1, 4, 9004],
    ]
    assert stage_dfs[-1].filter(F.col("doc_id") == 4).select(
        "text", "n_chars"
    ).collect() == [(body, len(body))]
    # English is underrepresented and upsampled to two epochs, displacing the other language's last ten tokens.
    sample_counts = Counter(
        (row.doc_id, row.n_tokens, row.tokens_used) for row in mixture_df.collect()
    )
    assert sample_counts == {
        (None, 5, 5): 2,
        (9004, 5, 5): 2,
        (4, 30, 30): 1,
        (1, 212, 202): 1,
    }

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert_same_rows(corpus_pipeline.run(spark, data_dir, output_dir), mixture_df)


def test_handles_empty_corpus_and_recomputes_stages_when_input_changes(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [], [])
    output_dir = f"{tmp_path}/out"
    assert corpus_pipeline.run(spark, data_dir, output_dir).collect() == []

    create_corpus_df(spark, [(1, "one late document")]).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    assert [
        row.text for row in corpus_pipeline.run(spark, data_dir, output_dir).collect()
    ] == ["one late document"]


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("language_id", 6),
        ("line_dedup", 9),
        ("jaccard_join", 8),
        ("decontamination", 9),
        ("mixing", 11),
    ],
)
def test_stage_handles_edge_case_rows_conflicting_columns_and_long_text(
    spark, tmp_path, name, n_rows
):
    long_text = (
        " ".join(generate_random_words(random.Random(0), 100_000))
        + " "
        + "x" * 1_000_000
    )
    rows = [(1, long_text), *EDGE_CASE_ROWS]
    data_dir = write_corpus(spark, tmp_path, rows, [(1, "an item that leaked nowhere")])

    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, create_corpus_df(spark, rows), data_dir
    )
    assert name == "mixing" or result_df.columns == DOCUMENTS_SCHEMA.names
    texts = [row.text for row in result_df.collect()]
    assert len(texts) == n_rows and long_text in texts
