"""Tests for query plan properties that matter at scale but are not visible in the results of small inputs."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    game,
    collect_as_dict,
    collect_shuffle_row_counts,
    make_team_row,
    derive_team_rows,
    write_tables,
)
from touchline.operators import leagues, standings, teams
from touchline.sources import store
from touchline.sources.folders import (
    checkpoint_and_clean_shuffle,
    checkpoint_by_key,
    ensure_checkpoint_dir,
)


@pytest.fixture
def plans_of(spark, monkeypatch, capsys):
    """Return a function that captures the physical plans of a DataFrame and its upstream checkpoints."""
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    def capture_plans(df):
        df.explain("formatted")
        return capsys.readouterr().out.splitlines()

    monkeypatch.setattr(dataframe_class, "checkpoint", explain_and_checkpoint)
    return capture_plans


@pytest.mark.parametrize(
    "page",
    [
        leagues.league_overview,
        teams.team_overview,
        standings.standings,
        standings.standings_latest,
    ],
)
def test_league_and_season_filters_are_pushed_down_to_every_scan(
    spark, messy_dir, plans_of, page
):
    plan = plans_of(page(spark, messy_dir, "north", "2022/2023"))

    filters = [line for line in plan if line.startswith("PushedFilters")]
    schemas = [line for line in plan if line.startswith("ReadSchema")]
    assert len(filters) == len(schemas) > 0
    assert all(
        "EqualTo(league,north)" in line and "EqualTo(season,2023)" in line
        for line in filters
    )
    assert not any("hpkgs" in line for line in schemas)


def test_large_league_is_ranked_across_multiple_tasks(
    spark, tmp_path, spread_out, either_ranks
):
    data_dir = write_tables(
        tmp_path,
        team_games=[
            make_team_row(f"team {number}", 1, pts=1) for number in range(4000)
        ],
    )

    rows_per_task = (
        standings.standings(spark, data_dir)
        .groupBy(F.spark_partition_id())
        .agg(F.count("ranking"))
    )
    assert max(row_count for _, row_count in rows_per_task.collect()) < 2500


def test_checkpoint_by_key_is_not_reshuffled_or_sorted_for_join(
    spark, spread_out, capsys
):
    edges = checkpoint_and_clean_shuffle(
        spark.range(900, numPartitions=3).withColumn("other", F.col("id") % 30)
    )
    nodes = spark.range(40).select((F.col("id") + 5).alias("other"))
    joined = checkpoint_by_key(edges, "other").join(nodes, "other")

    joined.explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1), plan
    assert_same_rows(joined, edges.join(nodes, "other"))


@pytest.fixture
def corrected_season(spark, tmp_path, spread_out):
    """Return 30 games and their team rows, all duplicated, and a correction of the first game from 1-0 to 1-4."""
    played_games = [game(number, "A", "B", 1, 0) for number in range(1, 31)]
    rows = [row | {"st": row["match_day"]} for row in derive_team_rows(played_games)]
    data_dir = write_tables(
        tmp_path, game_statistics=2 * played_games, team_games=2 * rows
    )
    games, team_games = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("game_statistics", "team_games")
    )
    report = {"action": "corrected", "ftag": 4} | dict.fromkeys(
        ["hst", "ast", "hc", "ac"], -1
    )
    correction = (
        games.filter("game_id = 1")
        .distinct()
        .withColumns({name: F.lit(report[name]) for name in report})
    )
    return SimpleNamespace(games=games, team_games=team_games, correction=correction)


def test_team_page_shuffles_match_days_once(corrected_season):
    page = teams.build_team_page(corrected_season.team_games)

    assert [
        row_count for row_count in collect_shuffle_row_counts(page) if row_count >= 60
    ] == [120]
    assert len(collect_as_dict(page, ["team", "match_day"], "scored")) == 60


def test_import_excludes_file_path_from_forecast_checkpoint(
    spark, tmp_path, messy_dir, monkeypatch
):
    store.export_league_folders(spark, messy_dir, f"{tmp_path}/store")
    dataframe_class = type(spark.range(0))
    checkpointed_columns = []
    original_checkpoint = dataframe_class.checkpoint
    monkeypatch.setattr(
        dataframe_class,
        "checkpoint",
        lambda df: checkpointed_columns.append(df.columns) or original_checkpoint(df),
    )

    store.import_league_folders(spark, f"{tmp_path}/store")

    assert [
        "file_path" in columns
        for columns in checkpointed_columns
        if "forecast_id" in columns
    ] == [False]


def get_max_tasks_per_stage(spark, job_group, run_job):
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    context.setJobGroup(job_group, "counting tasks")
    run_job()
    context.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def test_load_does_not_launch_one_task_per_folder(spark, tmp_path):
    n_leagues = 40 + 4 * spark.sparkContext.defaultParallelism
    for number in range(n_leagues):
        write_tables(tmp_path / f"league {number}", team_games=[make_team_row("A", 1)])

    def load():
        assert (
            store.load_files(
                spark, f"{tmp_path}/*/team_games*", "team_games"
            ).rows.count()
            == n_leagues
        )

    assert get_max_tasks_per_stage(spark, "load", load) < n_leagues


def test_export_does_not_launch_one_task_per_league(spark, tmp_path):
    n_leagues = 40 + 4 * spark.sparkContext.defaultParallelism
    rows = [
        make_team_row("A", 1, league=f"league {number}") for number in range(n_leagues)
    ]
    data_dir = write_tables(tmp_path / "data", team_games=rows)

    def export():
        summary = store.export_league_folders(spark, data_dir, f"{tmp_path}/store")
        assert [
            row.row_count for row in summary.filter("dataset = 'team_games'").collect()
        ] == [1] * n_leagues

    assert get_max_tasks_per_stage(spark, "export", export) < n_leagues


def test_export_parses_paths_only_after_aggregating_by_file(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "data", team_games=[make_team_row("A", 1), make_team_row("A", 2)]
    )
    summary = store.export_league_folders(spark, data_dir, f"{tmp_path}/store").filter(
        "dataset = 'team_games'"
    )

    summary.explain()
    _, file_aggregate, upstream_plan = capsys.readouterr().out.rpartition(
        "keys=[file_path"
    )
    assert file_aggregate and "split(" not in upstream_plan
    assert [row.row_count for row in summary.collect()] == [2]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
