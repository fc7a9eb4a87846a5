import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import NAN, assert_same_rows, collect_as_dict
from touchline.functions import skew
from touchline.functions.skew import (
    connected_components,
    highest_first,
    number_rows,
    salted_join,
    with_group_aggregates,
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 6,000 teams, half in one league, with many ties and some nulls."""
    team_id = F.col("id")
    return spark.range(6000, numPartitions=5).select(
        F.when(team_id % 2 == 0, "hot")
        .otherwise((team_id % 101).cast("string"))
        .alias("league"),
        team_id.alias("team"),
        F.when(team_id % 13 != 0, team_id * 7919 % 17).alias("points"),
    )


def test_number_rows_matches_window_when_groups_span_many_slices(
    lopsided, spread_out, either_ranks
):
    order_by = [F.desc_nulls_last("points"), "team"]
    row_number = (
        F.row_number()
        .over(Window.partitionBy("league").orderBy(*order_by))
        .cast("long")
    )
    expected_df = lopsided.withColumns(
        {
            "mean": F.avg("points").over(Window.partitionBy("league")),
            "place": row_number,
        }
    )

    numbered_df = number_rows(
        lopsided,
        ["league"],
        [highest_first("points"), "team"],
        "place",
        mean=("mean", "points"),
    )
    assert_same_rows(numbered_df, expected_df)


@pytest.mark.parametrize(
    ("rows_per_slice", "bits"), [(3, 14), (1, 3)], ids=["many", "bounded"]
)
def test_number_rows_is_independent_of_range_boundaries(
    lopsided, spread_out, lazy_ranks, monkeypatch, rows_per_slice, bits
):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", rows_per_slice)
    monkeypatch.setattr(skew, "SPLITTER_BITS", bits)
    row_number = (
        F.row_number()
        .over(Window.partitionBy("league").orderBy("points", "team"))
        .cast("long")
    )

    numbered_df = number_rows(lopsided, ["league"], ["points", "team"], "place")
    assert_same_rows(numbered_df, lopsided.withColumn("place", row_number))
    assert (
        numbered_df.filter(F.col("league") == "hot")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_number_rows_assigns_unique_numbers_to_ties(
    lopsided, spread_out, either_ranks, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 2)
    row_number = (
        F.row_number().over(Window.partitionBy("league").orderBy("points")).cast("long")
    )

    numbered_df = number_rows(lopsided, ["league"], ["points"], "place")
    assert_same_rows(
        numbered_df.drop("team"), lopsided.drop("team").withColumn("place", row_number)
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("long", [2**63 - 1, 2**63 - 2, 0, 1 - 2**63, -(2**63), None]),
        ("double", [NAN, math.inf, 1e-300, -math.inf, None]),
    ],
)
def test_highest_first_sorts_extreme_values(spark, kind, values):
    df = spark.createDataFrame(
        list(enumerate(values))[::-1], f"place int, value {kind}"
    )

    assert [row.place for row in df.orderBy(highest_first("value")).collect()] == list(
        range(len(values))
    )


def test_number_rows_handles_empty_input(lopsided, either_ranks):
    assert (
        number_rows(
            lopsided.filter(F.col("team") < 0), ["league"], ["team"], "place"
        ).collect()
        == []
    )


def test_group_aggregates_match_window_aggregates(lopsided, spread_out):
    league_window = Window.partitionBy("league")
    window_aggs = {
        "sum": F.sum("points").over(league_window),
        "min": F.min("points").over(league_window),
        "max": F.max("points").over(league_window),
        "mean": F.avg("points").over(league_window),
    }
    result_df = with_group_aggregates(
        lopsided, ["league"], "team", **{name: (name, "points") for name in window_aggs}
    )

    assert_same_rows(result_df, lopsided.withColumns(window_aggs))
    partition_ids_df = result_df.withColumn("task", F.spark_partition_id()).checkpoint()
    partition_counts = collect_as_dict(
        partition_ids_df.groupBy("league").agg(F.count_distinct("task").alias("tasks")),
        "league",
        "tasks",
    )
    assert partition_counts.pop("hot") == 8 and set(partition_counts.values()) == {1}


def test_sketch_finds_hot_keys_in_high_cardinality_data(spark):
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, -1).when(row_id % 500 == 1, -2).otherwise(row_id)

    hot_keys_df = skew.find_hot_keys(
        spark.range(600_000, numPartitions=6).select(key.alias("key")), ["key"]
    )
    assert_same_rows(
        hot_keys_df, spark.range(-2, 0).select(F.xxhash64("id").alias("_hot_hash"))
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(102, True), (101, False)])
def test_keys_are_broadcast_only_within_limit(
    lopsided, spread_out, monkeypatch, capsys, limit, is_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", limit)
    matched_df = lopsided.join(
        skew.materialise_distinct_keys(lopsided, ["league"]), "league", "left_semi"
    )

    matched_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert matched_df.count() == 6000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(
    spark, lopsided, spread_out, how
):
    notes_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4), ("none", 5)],
        "league string, note int",
    )
    joined_df = salted_join(lopsided, notes_df, ["league"], "team", how)

    assert_same_rows(joined_df, lopsided.join(notes_df, "league", how))
    assert (
        joined_df.filter(F.col("note") == 1)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 4
    )


def test_connected_components_handles_long_chains_in_separate_graphs(spark, spread_out):
    nodes = random.Random(0).sample(range(2**60), 900)
    chains = [("one", nodes[:500]), ("one", nodes[500:]), ("two", nodes[400:600])]
    edges = [
        (graph, *pair) for graph, chain in chains for pair in zip(chain, chain[1:])
    ] + [("two", 1, 1)]

    components_df = connected_components(
        spark.createDataFrame(edges, "graph string, node long, other long"), ["graph"]
    )
    assert collect_as_dict(components_df, ["graph", "node"], "component") == {
        (graph, node): min(chain)
        for graph, chain in chains
        for node in sorted(chain)[1:]
    }
