import math
import random

from pyspark.sql import functions as F

from tests.support import (
    NAN,
    game,
    collect_as_dict,
    make_unplayed_fixture,
    collect_shuffle_row_counts,
    make_team_row,
    write_tables,
)
from touchline.operators import neighbours

COUNT_COLUMNS = ["gs", "gc", "st", "c"]


def test_neighbours_match_brute_force_search(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_GAMES", 20)
    rng = random.Random(0)
    counts = {f"team {number}": rng.choices(range(4), k=4) for number in range(20)} | {
        "far off": [90, 0, 0, 90]
    }
    team_games = [
        make_team_row(team, day, **dict(zip(COUNT_COLUMNS, counts[team])))
        for team in counts
        for day in (2, 3, 4, 5)
    ]
    team_games += [
        make_team_row("team 0", 1),
        *(make_team_row("no shots", day, gs=1, gc=1, c=1) for day in range(1, 5)),
    ]
    pairings = dict(enumerate([rng.sample(sorted(counts), 2) for _ in range(60)]))
    targets = {
        game_id: counts[home] + counts[away]
        for game_id, (home, away) in pairings.items()
    }
    # A third of the games, including game 0 itself, share the feature vector of fixture 0.
    points = {
        game_id: rng.choices(range(4), k=8) if game_id % 3 else targets[0]
        for game_id in range(900)
    }
    features = points | {-1: [NAN] * 8, -2: [math.inf] * 8, -3: [None] * 8}
    games = [
        game(
            game_id,
            "A",
            "B",
            1,
            0,
            **dict(zip(neighbours.FEATURE_COLUMNS, features[game_id])),
        )
        for game_id in features
    ]
    fixtures = [
        make_unplayed_fixture(game_id, *pair)
        for game_id, pair in (pairings | {99: ["team 1", "no shots"]}).items()
    ]
    data_dir = write_tables(
        tmp_path,
        team_games=2 * team_games,
        game_statistics=2 * games,
        fixtures=2 * fixtures,
    )

    expected = {}
    for game_id, target in targets.items():
        other_ids = points.keys() - {game_id}
        squared_distances = [
            (sum((a - b) ** 2 for a, b in zip(target, points[other_id])), other_id)
            for other_id in other_ids
        ]
        for rank, (squared_distance, other_id) in enumerate(
            sorted(squared_distances)[:10], 1
        ):
            expected[game_id, rank] = other_id, math.sqrt(squared_distance)
    actual = neighbours.similar_games(spark, data_dir)
    assert (
        collect_as_dict(actual, ["game_id", "place"], "similar_game_id", "distance")
        == expected
    )


def test_fixtures_are_assigned_only_to_nearby_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_GAMES", 100)
    point = F.array(*(F.rand(axis) for axis in range(8))).alias("point")
    games = spark.range(25_000).select(F.col("id").alias("game_id"), point).checkpoint()
    fixtures = games.filter(F.col("game_id") < 200).withColumn("reach", F.lit(0.25))

    n_assignments = (
        neighbours._pack_blocks_by_cell(fixtures, *neighbours._fit_kd_tree(games))
        .agg(F.sum(F.size("block")))
        .first()[0]
    )
    assert 200 < n_assignments < 200 * 256 / 8


def test_games_outside_search_radius_are_filtered_before_ranking(spark):
    # Use points far from the origin, where a matrix product lacks the precision to distinguish these distances.
    point = F.array(F.col("id") + 1e9, *[F.lit(1e9)] * 7).alias("point")
    points = spark.range(50).select(F.col("id").alias("game_id"), point)
    games = points.withColumns({"fthg": F.lit(1), "ftag": F.lit(0)})
    fixtures = points.filter(F.col("game_id") == 20).withColumn("reach", F.lit(2.0))

    tree = neighbours._fit_kd_tree(games)
    actual = neighbours._find_nearest_games(
        *(neighbours._pack_blocks_by_cell(df, *tree) for df in (fixtures, games)), 10
    )
    assert collect_as_dict(actual, "similar_game_id", "distance") == {
        18: 2.0,
        19: 1.0,
        21: 1.0,
        22: 2.0,
    }


def test_only_latest_match_days_per_team_are_shuffled(spark, tmp_path):
    rows = [
        make_team_row(team, day, gs=day, gc=0, st=1, c=2)
        for team in "AB"
        for day in range(1, 101)
    ]
    data_dir = write_tables(
        tmp_path,
        team_games=[*rows, rows[-1]],
        fixtures=[make_unplayed_fixture(1, "A", "B")],
    )

    features = neighbours._build_fixture_features(spark, data_dir)
    # Four rows per team, the duplicate, and one extra row per team at which Spark detects that the limit is exceeded.
    assert max(collect_shuffle_row_counts(features)) == 11
    assert collect_as_dict(features, "game_id", "point") == {1: 2 * [98.5, 0, 1, 2]}


def test_game_blocks_are_not_broadcast(spark, capsys):
    points = spark.range(50).select(
        F.col("id").alias("game_id"), F.array(*[F.col("id") / 2] * 8).alias("point")
    )
    games = points.withColumns({"fthg": F.lit(1), "ftag": F.lit(0)})

    tree = neighbours._fit_kd_tree(games)
    neighbours._find_nearest_games(
        *(neighbours._pack_blocks_by_cell(df, *tree) for df in (points, games)), 10
    ).explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_empty_input_returns_no_neighbours(spark, tmp_path):
    assert neighbours.similar_games(spark, write_tables(tmp_path)).collect() == []
