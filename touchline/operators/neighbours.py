"""Find past games similar to each unplayed fixture with an exact k-nearest-neighbour join.

Each game is an eight-dimensional point made of both teams' previous-four averages. A k-d tree partitions
that space into cells with roughly equal game counts. Each fixture first searches its own cell to get an
upper bound on the search radius, and then all cells within that radius. The number of cells searched
levels off as the data grows, which avoids a cross join. Tasks emit only the games within the radius,
so a cell with no matches adds no rows to the ranking.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.copies import distinct_in_order
from touchline.functions.football import (
    LEAGUE_SEASON_KEY,
    RECENT_GAMES,
    TEAM_SEASON_KEY,
    has_result,
)
from touchline.functions.skew import salted_join
from touchline.sources.folders import checkpoint_and_clean_shuffle
from touchline.sources.schemas import PREVIOUS_FOUR_COLUMN_PAIRS
from touchline.sources.tables import Source, read_table

FEATURE_COLUMNS = [
    columns[side] for side in (0, 1) for columns in PREVIOUS_FOUR_COLUMN_PAIRS.values()
]

# Target number of games per cell, and of games or fixtures per block within a cell.
# A fixture is replicated to every cell within its search radius, so larger cells mean less replication.
CELL_GAMES = 8000

# Number of fixtures compared with a block of games at a time.
FIXTURE_BATCH_SIZE = 32

# The tree is fitted on a sample of SAMPLE_PER_CELL games per cell. MAX_DEPTH caps both the tree size and
# the sample size; beyond that limit, more games result in larger cells.
SAMPLE_PER_CELL = 32
MAX_DEPTH = 16


def similar_games(spark: SparkSession, data: Source, game_count: int = 10) -> DataFrame:
    """Return the ``game_count`` most similar past games, from any league, for each unplayed fixture.

    The features are each team's mean goals scored and conceded, shots on target and corners over its
    previous four games, and the distance is Euclidean. Ties are broken by game ID. Fixtures and games
    missing any of the eight features are excluded.
    """
    is_finite = F.forall("point", lambda value: F.abs(value) < math.inf)
    games = read_table(spark, data, "game_statistics").filter(has_result())
    games = games.select(
        "game_id", F.array(*FEATURE_COLUMNS).alias("point"), "fthg", "ftag"
    ).filter(is_finite)
    # Among games with identical features, only the first few can be nearest neighbours. The hash speeds up the sort.
    point_window = Window.partitionBy(F.hash("point"), "point").orderBy(
        "game_id", "fthg", "ftag"
    )
    games = checkpoint_and_clean_shuffle(
        distinct_in_order(games, point_window, game_count + 1)
    )
    fixtures = checkpoint_and_clean_shuffle(_build_fixture_features(spark, data))

    tree = _fit_kd_tree(games)
    game_blocks = _pack_blocks_by_cell(games, *tree)
    same_cell_neighbours = _find_nearest_games(
        _pack_blocks_by_cell(fixtures, *tree), game_blocks, game_count
    )
    radii = same_cell_neighbours.filter(F.col("place") == game_count).select(
        "game_id", F.col("distance").alias("reach")
    )
    fixtures = checkpoint_and_clean_shuffle(
        fixtures.join(radii, "game_id", "left").fillna(math.inf, ["reach"])
    )
    return _find_nearest_games(
        _pack_blocks_by_cell(fixtures, *tree), game_blocks, game_count
    )


def _build_fixture_features(spark: SparkSession, data: Source) -> DataFrame:
    """Return each unplayed fixture's ``game_id`` and features (``point``) from its teams' latest games that season."""
    stat_columns = ["gs", "gc", "st", "c"]
    team_games = read_table(spark, data, "team_games").select(
        *TEAM_SEASON_KEY, "match_day", *stat_columns
    )
    latest_first = Window.partitionBy(*TEAM_SEASON_KEY).orderBy(
        F.desc("match_day"), *stat_columns
    )
    means = (
        distinct_in_order(team_games, latest_first, RECENT_GAMES)
        .dropna(subset=stat_columns)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.count("*").alias("games"),
            F.array(*map(F.avg, stat_columns)).alias("means"),
        )
        .filter(F.col("games") == RECENT_GAMES)
        .drop("games")
    )
    fixtures = read_table(spark, data, "fixtures").filter(
        ~F.col("played") & (F.col("home_team") != F.col("away_team"))
    )
    fixtures = fixtures.select(
        "game_id", *LEAGUE_SEASON_KEY, "home_team", "away_team"
    ).distinct()
    for side in ("home", "away"):
        fixtures = fixtures.join(
            means.toDF(*LEAGUE_SEASON_KEY, f"{side}_team", side),
            [*LEAGUE_SEASON_KEY, f"{side}_team"],
        )
    return fixtures.select("game_id", F.concat("home", "away").alias("point"))


def _fit_kd_tree(games: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit a k-d tree on a sample of games and return each internal node's split axis and threshold.

    Node 1 is the root, and node n has children 2n and 2n + 1.
    """
    n_games = games.count()
    depth = min((n_games // CELL_GAMES).bit_length(), MAX_DEPTH)
    sample_size = SAMPLE_PER_CELL << depth
    sample = (
        games.filter(F.xxhash64("game_id") % (n_games // sample_size + 1) == 0)
        .select("point")
        .limit(sample_size)
    )
    points = (
        sample.toArrow()["point"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_COLUMNS))
    )

    axes = np.zeros(2**depth, int)
    thresholds = np.full(2**depth, np.inf)
    node_points = {1: points}
    for node in range(1, 2**depth):
        points = node_points.pop(node)
        if len(points):
            axes[node] = points.std(axis=0).argmax()
            thresholds[node] = np.median(points[:, axes[node]])
        right_mask = points[:, axes[node]] > thresholds[node]
        node_points[2 * node], node_points[2 * node + 1] = (
            points[~right_mask],
            points[right_mask],
        )
    return axes, thresholds


def _pack_blocks_by_cell(
    df: DataFrame, axes: np.ndarray, thresholds: np.ndarray
) -> DataFrame:
    """Assign each row to its k-d tree ``cell`` and collect each cell's rows into ``block`` arrays.

    If ``df`` has a ``reach`` column, each row is also replicated to every cell within that radius.
    """

    @F.arrow_udf("array<long>")
    def find_cells(points: pa.Array, radii: pa.Array) -> pa.Array:
        points = points.flatten().to_numpy().reshape(-1, len(FEATURE_COLUMNS))
        radii = radii.to_numpy()
        point_idx = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        offsets = np.zeros(points.shape)
        for _ in range(len(axes).bit_length() - 1):
            split_offsets = points[point_idx, axes[nodes]] - thresholds[nodes]
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(nodes)), axes[nodes]] = split_offsets
            visit_far = np.linalg.norm(far_offsets, axis=1) <= radii[point_idx] * (
                1 + 1e-9
            )
            nodes = 2 * nodes + (split_offsets > 0)
            point_idx = np.append(point_idx, point_idx[visit_far])
            nodes = np.append(nodes, nodes[visit_far] ^ 1)
            offsets = np.concatenate([offsets, far_offsets[visit_far]])
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(np.bincount(point_idx))),
            nodes[np.argsort(point_idx)],
        )

    radius = F.col("reach") if "reach" in df.columns else F.lit(-1.0)
    # The cell list is never empty. A plain explode would add an emptiness check that evaluates the UDF twice.
    cell_rows = df.withColumn("cell", F.explode_outer(find_cells("point", radius)))
    return checkpoint_and_clean_shuffle(
        cell_rows.join(F.broadcast(cell_rows.groupBy("cell").count()), "cell")
        .groupBy(
            "cell",
            F.pmod(F.xxhash64("game_id"), F.ceil(F.col("count") / CELL_GAMES)).alias(
                "part"
            ),
        )
        .agg(F.collect_list(F.struct(*df.columns)).alias("block"))
    )


def _euclidean_distances(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(
            (queries[..., axis] - candidates[..., axis]) ** 2
            for axis in range(len(FEATURE_COLUMNS))
        )
    )


def _find_pairs_within_radius(
    queries: np.ndarray, candidates: np.ndarray, radii: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the query indices, candidate indices and distances of all pairs within the query's radius.

    An infinite radius is first reduced to one that contains ``k`` candidates. A matrix product then gives a
    lower bound on each squared distance, allowing for rounding error, and exact distances are computed only
    for the pairs that this bound does not prune.
    """
    query_sq_norms, candidate_sq_norms = (
        (1 - 1e-9) * (points**2).sum(axis=1) for points in (queries, candidates)
    )
    left = np.column_stack([-2 * queries, query_sq_norms, np.ones(len(queries))])
    right = np.vstack([candidates.T, np.ones(len(candidates)), candidate_sq_norms])

    pairs = []
    for start in range(0, len(queries), FIXTURE_BATCH_SIZE):
        batch = slice(start, start + FIXTURE_BATCH_SIZE)
        lower_bounds = left[batch] @ right
        radius = radii[batch]
        if np.isinf(radius).any() and len(candidates) > k:
            top_k_idx = np.argpartition(lower_bounds, k)[:, :k]
            radius = np.minimum(
                radius,
                _euclidean_distances(queries[batch, None], candidates[top_k_idx]).max(
                    axis=1
                ),
            )
        rows, columns = np.divmod(
            np.flatnonzero(~(lower_bounds > radius[:, None] ** 2)), len(candidates)
        )
        distances = _euclidean_distances(queries[start + rows], candidates[columns])
        within_radius = distances <= radius[rows]
        pairs.append(
            (
                start + rows[within_radius],
                columns[within_radius],
                distances[within_radius],
            )
        )
    return [np.concatenate(parts) for parts in zip(*pairs)]


def _find_nearest_games(
    fixture_blocks: DataFrame, game_blocks: DataFrame, game_count: int
) -> DataFrame:
    """Return each fixture's nearest games in its assigned cells, limited to its search radius (``reach``) if set."""

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fixtures, games in zip(batch["block"], batch["games"]):
                fixtures, games = (
                    pa.RecordBatch.from_struct_array(block.values)
                    for block in (fixtures, games)
                )
                points = (
                    block["point"].flatten().to_numpy().reshape(len(block), -1)
                    for block in (fixtures, games)
                )
                has_radius = "reach" in fixtures.schema.names
                radii = (
                    fixtures["reach"].to_numpy()
                    if has_radius
                    else np.full(len(fixtures), np.inf)
                )
                # Request one extra neighbour, as the fixture may match itself. All ties are kept.
                fixture_idx, game_idx, distances = _find_pairs_within_radius(
                    *points, radii, game_count + 1
                )
                neighbour_columns = (
                    games.select(["game_id", "fthg", "ftag"]).take(game_idx).columns
                )
                names = ["game_id", "distance", "similar_game_id", "fthg", "ftag"]
                yield pa.record_batch(
                    [
                        fixtures["game_id"].take(fixture_idx),
                        distances,
                        *neighbour_columns,
                    ],
                    names,
                )

    rank = F.row_number().over(
        Window.partitionBy("game_id").orderBy("distance", "similar_game_id")
    )
    # Force a sort-merge join: the planner sizes each block as a single game and would broadcast them all.
    game_blocks = game_blocks.select("cell", F.col("block").alias("games"))
    return (
        salted_join(fixture_blocks, game_blocks, ["cell"], "part", strategy="merge")
        .mapInArrow(
            compare_blocks,
            "game_id long, distance double, similar_game_id long, fthg int, ftag int",
        )
        .filter(F.col("game_id") != F.col("similar_game_id"))
        .withColumn("place", rank)
        .filter(F.col("place") <= game_count)
        .select(
            "game_id",
            F.col("place").cast("long"),
            "similar_game_id",
            "distance",
            "fthg",
            "ftag",
        )
    )
