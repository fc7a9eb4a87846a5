import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_scan_metrics
from touchline.functions import skew
from touchline.sources import lookups
from touchline.sources.lookups import get_or_create_lookup


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch):
    monkeypatch.setattr(lookups, "ROWS_PER_BUCKET", 200)


def create_games_df(spark, n_rows):
    row_id = F.col("id")
    return spark.range(n_rows).select(
        (row_id * 3).alias("goals"),
        (row_id % 7).cast("string").alias("league"),
        row_id.alias("game_id"),
    )


@pytest.mark.parametrize("count", [600, 6000])
def test_point_lookup_scans_one_bucket_regardless_of_table_size(
    spark, tmp_path, spread_out, count
):
    lookup = get_or_create_lookup(
        create_games_df(spark, count), ["game_id"], str(tmp_path)
    )
    matched_df = lookup.matching(spark.range(8, 9).toDF("game_id"))

    [(n_files, n_rows)] = collect_scan_metrics(matched_df)
    assert n_files == 1 and n_rows < 300
    assert matched_df.collect() == [(24, "1", 8)]


@pytest.mark.parametrize("limit", [1000, 1], ids=["broadcast", "shuffled"])
def test_lookup_matches_semi_join_with_duplicate_null_and_missing_keys(
    spark, tmp_path, spread_out, monkeypatch, limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", limit)
    games_df = create_games_df(spark, 1000)
    key_cols = ["league", "game_id"]
    probe_keys = [
        ("1", 8),
        ("1", 8),
        ("2", 8),
        (None, 9),
        ("3", None),
        ("5", 999),
        ("6", 5000),
    ]
    probe_keys = spark.createDataFrame(
        probe_keys, "league string, game_id int"
    ).withColumn("bucket", F.lit("clash"))

    matched_df = get_or_create_lookup(games_df, key_cols, str(tmp_path)).matching(
        probe_keys
    )
    assert sorted(matched_df.collect()) == [(24, "1", 8), (2997, "5", 999)]


def test_lookup_reuses_first_complete_version_even_if_empty(spark, tmp_path):
    (tmp_path / "v00000001-buckets9" / "bucket=0").mkdir(parents=True)
    games_df = create_games_df(spark, 10)

    get_or_create_lookup(games_df.limit(0), ["game_id"], str(tmp_path))
    assert_same_rows(
        get_or_create_lookup(games_df, ["game_id"], str(tmp_path)).matching(games_df),
        games_df.limit(0),
    )
