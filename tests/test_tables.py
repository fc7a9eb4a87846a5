"""Jobs on other sources than a flat data folder: loaded stores, views, season folders and catalog tables."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    THREE_TEAM_GAMES,
    assert_same_rows,
    collect_as_dict,
    collect_scan_metrics,
    make_team_row,
    derive_team_rows,
    write_tables,
)
from touchline.operators import leagues, standings, teams
from touchline.sources import store
from touchline.sources.catalog import save_to_catalog
from touchline.sources.folders import get_current_version_path
from touchline.sources.tables import FilteredSource, read_table

EDGE_CASE_SEASON_ROWS = [
    make_team_row("A", 1, season=season)
    for season in ("", "02024", "2024", "2023/24 *")
]


@pytest.fixture(scope="module")
def loaded(spark, messy_dir):
    return store.load_datasets(spark, messy_dir)


@pytest.fixture(scope="module")
def in_catalog(spark, messy_dir):
    save_to_catalog(spark, messy_dir, "messy")
    return "catalog:messy"


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job", [standings.standings, teams.team_overview, teams.fixture_team_profile]
)
def test_job_output_matches_across_folder_store_and_catalog(
    spark, messy_dir, loaded, in_catalog, job
):
    expected = job(spark, messy_dir).toArrow()

    assert_same_rows(job(spark, loaded), expected)
    assert_same_rows(job(spark, in_catalog), expected)


def test_reads_tables_from_temp_views_and_dataframes(spark, tmp_path):
    df = read_table(
        spark,
        write_tables(tmp_path, team_games=derive_team_rows(THREE_TEAM_GAMES)),
        "team_games",
    )
    df = df.filter(F.col("team") != "B").withColumn("wins", F.lit("an extra column"))
    df.createTempView("team_games")
    try:
        for source in ("catalog:", {"team_games": df}):
            assert collect_as_dict(
                teams.season_outcomes(spark, source), "team", "wins", "losses"
            ) == {"A": (1, 1), "O'C": (1, 0)}
    finally:
        spark.catalog.dropTempView("team_games")


@pytest.mark.parametrize("job", [leagues.league_summary])
def test_filtered_source_restricts_job_to_league_and_season(spark, messy_dir, job):
    expected = job(spark, messy_dir).filter(
        (F.col("league") == "north") & (F.col("season") == "2023")
    )

    assert_same_rows(
        job(spark, FilteredSource(messy_dir, "north", "2022/2023")), expected
    )


@pytest.mark.parametrize("layout", ["season folders", "catalog"])
def test_season_partitions_preserve_strings_and_support_pruning(
    spark, tmp_path, capsys, lazy_ranks, layout
):
    data = write_tables(tmp_path, team_games=EDGE_CASE_SEASON_ROWS)
    if layout == "catalog":
        save_to_catalog(
            spark,
            write_tables(tmp_path / "earlier", team_games=[make_team_row("B", 1)]),
            "seasons",
        )
        save_to_catalog(spark, data, "seasons")
    else:
        store.compact_datasets(spark, data, f"{tmp_path}/out", season_folders=True)
    partitioned_source = (
        "catalog:seasons"
        if layout == "catalog"
        else get_current_version_path(spark, f"{tmp_path}/out")
    )
    assert_same_rows(
        read_table(spark, partitioned_source, "team_games"),
        read_table(spark, data, "team_games"),
    )

    standings_df = standings.standings(
        spark, partitioned_source, season_label="2023/2024"
    )
    filters = [
        line
        for line in get_query_plan(standings_df, capsys).splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert filters and all("= 2024" in line for line in filters)
    assert collect_scan_metrics(standings_df) == [(1, 1)]


def test_bucketed_tables_aggregate_by_team_without_shuffle(
    spark, messy_dir, in_catalog, capsys, monkeypatch
):
    monkeypatch.setattr(teams, "number_rows", lambda df, *_: df)

    def detect_shuffles(source):
        team_games = read_table(spark, source, "team_games")
        game_sides = read_table(spark, source, "game_sides")
        summaries = [
            teams.summarise_seasons(team_games),
            teams.summarise_recent_games(team_games),
        ]
        return [
            "Exchange" in get_query_plan(df, capsys)
            for df in [*summaries, leagues.get_latest_side_averages(game_sides)]
        ]

    assert (
        detect_shuffles(messy_dir) == [True] * 3
        and detect_shuffles(in_catalog) == [False] * 3
    )
