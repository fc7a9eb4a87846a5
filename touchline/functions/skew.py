"""Skew-tolerant transformations for groups that may be too large for one task.

A window function processes each partition in a single task. That is fine for a team's season, which
the calendar bounds, but a league can have any number of teams and one league can hold a large
share of all rows. Use this module to rank, aggregate or join across such groups.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.sources.folders import checkpoint_and_reset_stats, ensure_checkpoint_dir

# Maximum number of salt buckets per group or key.
GROUP_SALT_BUCKETS = 1024

# A key table is broadcast only after a count confirms it has at most this many rows.
MAX_BROADCAST_KEYS = 200_000

# A key is hot if it has more than ROWS_PER_SALT rows. At most MAX_SALTED_KEYS keys are salted.
ROWS_PER_SALT = 200
MAX_SALTED_KEYS = 10_000

# Number of frequent-items sketches that keys are hashed across, and counters per sketch.
NUM_SKETCHES = 64
SKETCH_COUNTERS = 700

# When this session config is enabled, number_rows splits each group into slices averaging ROWS_PER_SLICE
# rows, using fewer than 2 ** SPLITTER_BITS splitters (range boundaries) in total.
LAZY_RANKS_CONF_KEY = "spark.touchline.lazyRanks"
ROWS_PER_SLICE = 500
SPLITTER_BITS = 14

AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max, "mean": F.avg}

# (function name in AGGREGATES, input column)
AggregateSpec = tuple[str, Column | str]


def with_reusable_shuffle(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Add an optimiser barrier so plan branches can reuse upstream scans and shuffles without caching.

    Spark reuses an exchange only if it is identical in both branches, which per-branch column pruning
    and predicate pushdown prevent. This barrier blocks both optimisations. Columns listed in
    ``partition_columns`` bypass it, so Spark still knows the output partitioning.
    """
    return rows.select(
        *partition_columns,
        F.inline(F.array(F.struct(*rows.drop(*partition_columns).columns))),
    )


def highest_first(number: Column | str) -> Column:
    """Return an ascending sort key for ``number_rows`` that orders numbers like ``desc_nulls_last``."""
    negated = F.try_subtract(F.lit(0), number)
    priority = (
        F.when(F.isnull(number), 3)
        .when(negated.isNull(), 2)
        .when(F.isnan(number), 0)
        .otherwise(1)
    )
    return F.struct(priority, negated)


def number_rows(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    **totals: AggregateSpec,
) -> DataFrame:
    """Add ``row_number()`` over ``group`` and the ascending sort keys ``order`` as the bigint column ``name``.

    Rows are range-partitioned into slices so a large group spans many tasks. Each slice's row numbers are
    offset by the group's row count in preceding slices. By default the slices are sorted and checkpointed
    eagerly. With ``LAZY_RANKS_CONF_KEY`` enabled, nothing is checkpointed and no job runs until an action
    is called, but the plan is larger and takes about a second longer to start.

    Keyword arguments add group aggregates, as in ``with_group_aggregates``, at no extra cost. ``group``
    columns must not be null. Rows that tie on every sort key are numbered in nondeterministic order.
    """
    is_lazy = rows.sparkSession.conf.get(LAZY_RANKS_CONF_KEY, "false").lower() == "true"
    return (_number_rows_by_splitters if is_lazy else _number_rows_by_global_sort)(
        rows, group, order, name, totals
    )


def _number_rows_by_global_sort(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    totals: dict[str, AggregateSpec],
) -> DataFrame:
    """Number rows by their positions within the partitions of a global sort.

    The sort samples its partition boundaries, so it is checkpointed: both downstream branches, and any
    retried task, must see the same partitions.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    sorted_df = (
        rows.orderBy(*group, *order)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
        .checkpoint()
    )
    partial_aggs, final_aggs = _build_two_phase_aggregates(totals, group)
    running_count = F.sum("_rows").over(Window.partitionBy(*group).orderBy("_slice"))
    offsets_df = (
        sorted_df.groupBy(*group, "_slice")
        .agg(
            F.count("*").alias("_rows"),
            F.max("_position").alias("_last_position"),
            *partial_aggs,
        )
        .select(
            *group,
            "_slice",
            (running_count - F.col("_last_position")).alias("_shift"),
            *final_aggs,
        )
    )
    new_columns = [
        *(F.col(f"_{alias}").alias(alias) for alias in totals),
        (F.col("_position") + F.col("_shift")).alias(name),
    ]
    return sorted_df.join(offsets_df, [*group, "_slice"]).select(
        *rows.columns, *new_columns
    )


def _number_rows_by_splitters(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    totals: dict[str, AggregateSpec],
) -> DataFrame:
    """Number rows using range slices derived only from their keys, which must be deterministic.

    Splitters are sampled from the sort keys by hash, so groups get them in proportion to size and most
    get none. Only the splitters and their slice counts are broadcast, and ``SPLITTER_BITS`` bounds both.
    """
    sort_key = F.col("_key")
    key_hash = F.xxhash64(*group, "_key")
    keyed_df = with_reusable_shuffle(rows).withColumn("_key", F.struct(*order))
    splitters_df = (
        keyed_df.where(key_hash % ROWS_PER_SLICE == 0)
        .groupBy(F.pmod(key_hash, F.lit(2**SPLITTER_BITS - 1)).alias("_lane"))
        .agg(F.min_by(F.struct(*group, sort_key), key_hash).alias("_drawn"))
        .groupBy(*(F.col("_drawn")[column].alias(column) for column in group))
        .agg(
            F.min("_lane").alias("_split_group"),
            F.sort_array(F.collect_list("_drawn._key")).alias("_splitters"),
        )
    )

    # Find each row's slice with a 4-ary search of the group's splitters (two bits per step). The loop is unrolled
    # for codegen, and explode stops the optimiser from inlining each step into the next several times.
    sliced_df = keyed_df.join(
        F.broadcast(splitters_df), list(group), "left"
    ).withColumn("_slice", F.lit(0))
    for step in (2**bit for bit in reversed(range(0, SPLITTER_BITS, 2))):
        cases = (
            f"WHEN get(_splitters, _slice + {n * step - 1}) < _key THEN {n * step}"
            for n in (3, 2, 1)
        )
        sliced_df = sliced_df.withColumn(
            "_slice",
            F.expr(f"explode(array(_slice + CASE {' '.join(cases)} ELSE 0 END))"),
        )
    sliced_df = with_reusable_shuffle(
        sliced_df.drop("_splitters", "_key").repartition(*group, "_slice"),
        *group,
        "_slice",
    )

    partial_aggs, final_aggs = _build_two_phase_aggregates(totals, ["_split_group"])
    preceding_count = F.sum("_rows").over(
        Window.partitionBy("_split_group").orderBy("_slice")
    ) - F.col("_rows")
    offsets_df = (
        sliced_df.where(F.col("_split_group").isNotNull())
        .groupBy(*group, "_slice", "_split_group")
        .agg(F.count("*").alias("_rows"), *partial_aggs)
        .select("_split_group", "_slice", preceding_count.alias("_shift"), *final_aggs)
    )

    slice_window = Window.partitionBy(*group, "_slice")
    row_number = F.zeroifnull("_shift") + F.row_number().over(
        slice_window.orderBy(*order)
    )
    return sliced_df.join(
        F.broadcast(offsets_df), ["_split_group", "_slice"], "left"
    ).select(
        *rows.columns,
        *_finalise_aggregates(totals, F.col("_shift").isNotNull(), slice_window),
        row_number.alias(name),
    )


def _build_two_phase_aggregates(
    totals: dict[str, AggregateSpec], group: Sequence[str]
) -> tuple[list[Column], list[Column]]:
    """Build partial aggregates for each slice and the window expressions that merge them per group."""
    group_window = Window.partitionBy(*group)
    partial_aggs, final_aggs = [], []
    for alias, (func_name, column) in totals.items():
        if func_name == "mean":
            partial_aggs += [
                F.sum(column).alias(alias),
                F.count(column).alias(f"{alias}_count"),
            ]
            final_agg = F.try_divide(
                F.sum(alias).over(group_window),
                F.sum(f"{alias}_count").over(group_window),
            )
        else:
            partial_aggs.append(AGGREGATES[func_name](column).alias(alias))
            final_agg = AGGREGATES[func_name](alias).over(group_window)
        final_aggs.append(final_agg.alias(f"_{alias}"))
    return partial_aggs, final_aggs


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the hashes of up to ``MAX_SALTED_KEYS`` frequent values of ``key`` as ``_hot_hash``.

    Tasks keep fixed-size frequent-items sketches, which avoids shuffling the long tail of rare keys.
    Every key with over 1% of its sketch's rows (about 1 in 6,000 of all rows) is detected.
    """
    top_k = F.expr(
        f"approx_top_k(_hot_hash, {MAX_SALTED_KEYS // NUM_SKETCHES}, {SKETCH_COUNTERS})"
    )
    return (
        rows.select(F.xxhash64(*key).alias("_hot_hash"))
        .groupBy(F.pmod("_hot_hash", F.lit(NUM_SKETCHES)))
        .agg(top_k.alias("frequent"))
        .select(F.inline("frequent"))
        .where(F.col("count") > ROWS_PER_SALT)
        .select(F.col("item").alias("_hot_hash"))
    )


def with_group_aggregates(
    rows: DataFrame, group: Sequence[str], salt_by: str, **totals: AggregateSpec
) -> DataFrame:
    """Add group-level aggregates to every row, as an unordered window would.

    Each keyword argument defines a new column, as in ``league_mean=("mean", "goals")``. Non-skewed groups
    use a window. Groups detected by ``find_hot_keys`` are aggregated in two phases and the results are
    broadcast, while their rows are salted across tasks by a hash of ``salt_by``.

    ``group`` columns must not be null.
    """
    shared_df = with_reusable_shuffle(rows)
    hot_aggs_df = (
        shared_df.join(
            F.broadcast(find_hot_keys(shared_df, group)),
            F.xxhash64(*group) == F.col("_hot_hash"),
            "left_semi",
        )
        .groupBy(*group)
        .agg(
            *(
                AGGREGATES[func_name](column).alias(f"_{alias}")
                for alias, (func_name, column) in totals.items()
            )
        )
        .withColumn("_is_hot", F.lit(True))
    )
    salt = F.when(
        F.col("_is_hot"), F.pmod(F.xxhash64(salt_by), F.lit(GROUP_SALT_BUCKETS))
    )
    return (
        shared_df.join(F.broadcast(hot_aggs_df), list(group), "left")
        .withColumn("_salt", salt)
        .select(
            *rows.columns,
            *_finalise_aggregates(
                totals, F.col("_is_hot"), Window.partitionBy(*group, "_salt")
            ),
        )
    )


def _finalise_aggregates(
    totals: dict[str, AggregateSpec], is_split: Column, piece: WindowSpec
) -> list[Column]:
    """Use the precomputed aggregates for groups split across tasks; otherwise aggregate over the ``piece`` window."""
    return [
        F.when(is_split, F.col(f"_{alias}"))
        .otherwise(AGGREGATES[func_name](column).over(piece))
        .alias(alias)
        for alias, (func_name, column) in totals.items()
    ]


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    strategy: str | None = None,
) -> DataFrame:
    """Inner- or left-join ``rows``, whose join key may be skewed, to a non-skewed ``lookup_df``.

    Rows of the ``MAX_SALTED_KEYS`` most frequent keys are salted across tasks by a hash of
    ``salt_by``, and only those keys' lookup rows are replicated. Only the hot key list is
    broadcast, and any other key holds less than 1 / ``MAX_SALTED_KEYS`` of the rows.

    ``strategy`` is a join hint such as "merge", for when the planner misestimates the lookup size.
    """
    key = list(key)
    hot_keys_df = F.broadcast(
        rows.groupBy(*key)
        .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts"))
        .where(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), *key)
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = F.least(F.coalesce("_salts", F.lit(1)), F.lit(GROUP_SALT_BUCKETS))
    salted_df = rows.join(hot_keys_df, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    replicated_df = replicated_df.hint(strategy) if strategy else replicated_df
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*key, "_salt"], how)
        .drop("_salt")
    )


def connected_components(edges: DataFrame, graph_key: Sequence[str] = ()) -> DataFrame:
    """Label each node of an undirected graph with the minimum node in its connected component.

    ``edges`` has the columns ``node`` and ``other``, and ``graph_key`` lists columns that identify
    independent graphs. The result has ``node`` and ``component`` for every node except the minimum
    of each component, which is its own label.

    Each batch of edges is first contracted to stars, which resolves most small components. Then
    alternating large-star and small-star steps (Kiveris et al., 2014) shorten every path by a
    factor per iteration, until each component is a star around its minimum node. Between steps, edges
    point from the larger node to the smaller. The iterations run eagerly.
    """

    def contract_to_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            endpoints = batch.melt(list(graph_key), value_name="end").groupby(
                [*graph_key, "end"]
            )
            nodes = endpoints.size().index.to_frame(index=False)
            pairs = endpoints.ngroup().to_numpy().reshape(2, -1)
            roots = np.arange(len(nodes))
            while (roots[pairs[0]] != roots[pairs[1]]).any():
                np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
            yield nodes.assign(other=nodes["end"].to_numpy()[roots]).rename(
                columns={"end": "node"}
            )

    ensure_checkpoint_dir(edges.sparkSession)
    node = F.col("node")
    neighbour = F.col("other")
    min_node = F.col("least")
    edges = (
        edges.select(*graph_key, node, neighbour)
        .distinct()
        .sortWithinPartitions(*graph_key, "node")
    )
    edges = (
        edges.mapInPandas(contract_to_stars, edges.schema)
        .where(neighbour < node)
        .distinct()
        .checkpoint()
    )
    while True:
        symmetric_edges = edges.unionByName(
            edges.select(*graph_key, neighbour.alias("node"), node.alias("other"))
        )
        node_stats = symmetric_edges.groupBy(*graph_key, "node").agg(
            F.min(neighbour).alias("least"), F.count("*").alias("degree")
        )
        if node_stats.where((min_node < node) & (F.col("degree") > 1)).count() == 0:
            return edges.withColumnRenamed("other", "component")

        large_star_edges = checkpoint_and_reset_stats(
            with_group_aggregates(
                symmetric_edges,
                [*graph_key, "node"],
                "other",
                least=("min", F.least(node, neighbour)),
            )
            .where(neighbour > node)
            .select(*graph_key, neighbour.alias("node"), min_node.alias("other"))
        )
        edges = checkpoint_and_reset_stats(
            with_group_aggregates(
                large_star_edges,
                [*graph_key, "node"],
                "other",
                least=("min", neighbour),
            )
            .select(
                *graph_key,
                F.explode(F.array(node, neighbour)).alias("node"),
                min_node.alias("other"),
            )
            .where(neighbour < node)
            .distinct()
        )


def materialise_distinct_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Checkpoint and count the distinct values of ``key``, for use in filtering a larger table.

    Up to ``MAX_BROADCAST_KEYS`` keys get a broadcast hint, so a semi or anti join filters the larger
    table during its scan. Above that limit the join shuffles. Because the keys are checkpointed,
    Spark then shuffles both sides, which lets adaptive query execution split a skewed partition.
    It can't do that when one side comes directly from an aggregate on the join key.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    keys_df = rows.select(*key).distinct().checkpoint()
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df
