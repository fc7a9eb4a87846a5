import pytest

from tests.support import (
    NAN,
    THREE_TEAM_GAMES,
    game,
    collect_as_dict,
    run_sql,
    make_team_row,
    derive_team_rows,
    write_tables,
)
from touchline.operators import leagues


def test_current_match_day_advances_unless_season_is_exactly_full_length(
    spark, tmp_path
):
    season_lengths = {"2021": 36, "2022": 37, "2023": 38, "2024": 46}
    rows = [
        make_team_row("A", last_match_day, season=season)
        for season, last_match_day in season_lengths.items()
    ]
    seasons_df = leagues.season_list(
        spark, write_tables(tmp_path, team_games=rows), first_season="2020"
    )

    assert collect_as_dict(
        seasons_df, "season_label", "place", "current_match_day"
    ) == {
        "2023/2024": (1, 47),
        "2022/2023": (2, 38),
        "2021/2022": (3, 38),
        "2020/2021": (4, 37),
        "2019/2020": (5, None),
    }


def test_season_teams_sorts_by_code_point_and_ranks_opening_day_teams_separately(
    spark, tmp_path
):
    rows = [
        make_team_row("\U0001d405C", 1),
        make_team_row("ＦC", 1),
        make_team_row("ash", 2),
        make_team_row("Birch", 1),
    ]
    teams_df = leagues.season_teams(spark, write_tables(tmp_path, team_games=rows))

    assert collect_as_dict(teams_df, "team", "place", "opening_place") == {
        "Birch": (1, 1),
        "ash": (2, None),
        "ＦC": (3, 2),
        "\U0001d405C": (4, 3),
    }


def test_goals_per_game_includes_league_mean(spark, tmp_path):
    late_entrant_row = make_team_row("Latecomer", 2, gscum=50)
    data_dir = write_tables(
        tmp_path, team_games=[*derive_team_rows(THREE_TEAM_GAMES), late_entrant_row]
    )

    metrics_df = leagues.goals_per_game(spark, data_dir)
    scored = collect_as_dict(
        metrics_df.where(metrics_df.metric == "scored_per_game"),
        "team",
        "metric_value",
        "league_mean",
        "place",
    )
    assert scored == {
        "A": (2.5, 11 / 6, 1),
        "O'C": (2.5, 11 / 6, 2),
        "B": (0.5, 11 / 6, 3),
    }


def test_league_overview_filters_by_league_and_season(spark, tmp_path):
    rows = [make_team_row(team, 1) for team in "ABC"]
    excluded_rows = [
        make_team_row("A", 1, season="2023"),
        make_team_row("A", 1, league="south"),
    ]
    games = [
        game(1, "A", "B", 0, 0, avg_goal_shh=9.0, avg_goal_saa=0.125),
        game(2, "A", "C", 0, 0, avg_goal_shh=NAN, avg_goal_saa=0.375),
        game(3, "B", "A", 0, 0, avg_goal_shh=2.675),
    ]
    data_dir = write_tables(
        tmp_path, team_games=rows + excluded_rows, game_statistics=games
    )

    overview_df = leagues.league_overview(
        spark, data_dir, league="north", season_label="2023/2024"
    )
    assert collect_as_dict(
        overview_df, "team", "scored_home", "scored_away", "scored_home_place"
    ) == {
        "B": (2.68, 0.12, 1),
        "A": (None, None, 2),
        "C": (None, 0.38, 3),
    }


def test_league_summary_assigns_no_outcome_to_games_with_null_goals(spark, tmp_path):
    prior_season_games = [
        game(4, "A", "B", 2, None, season="2023"),
        game(5, "A", "B", 0, 1, season="2023"),
    ]
    summary_df = leagues.league_summary(
        spark,
        write_tables(tmp_path, game_statistics=THREE_TEAM_GAMES + prior_season_games),
    )

    assert collect_as_dict(summary_df, "season", *summary_df.columns[2:]) == {
        "2024": (3, 66.67, 0.0, 33.33, 3.67, 3.33, 0.33),
        "2023": (2, 0.0, 50.0, 0.0, 0.5, 1.0, 0.5),
    }


def test_season_over_season_compares_non_consecutive_seasons(spark, tmp_path):
    rows = [
        make_team_row(team, 1, season=season)
        for season, teams in (("2020", "AB"), ("2024", "BC"))
        for team in teams
    ]
    changes_df = leagues.season_over_season(
        spark, write_tables(tmp_path, team_games=rows)
    )

    assert collect_as_dict(
        changes_df, "team", "previous_season", "season", "movement"
    ) == {
        "A": ("2020", "2024", "left"),
        "B": ("2020", "2024", "stayed"),
        "C": ("2020", "2024", "joined"),
    }


def test_constant_metric_has_null_slope_and_correlation_regardless_of_partitioning(
    spark, tmp_path, spread_out
):
    # x / n * n isn't always x in floating point, so merging per-partition moments can leave a tiny nonzero variance.
    rows = [
        make_team_row(
            "A",
            match_day,
            league=f"league {corners}",
            gs=match_day % 3,
            st=2 * (match_day % 3),
            c=corners,
        )
        for corners in range(1, 41)
        for match_day in range(390)
    ]
    effects = leagues.shot_and_corner_effect(
        spark, write_tables(tmp_path, team_games=rows)
    ).collect()

    assert len(effects) == 80
    for effect in effects:
        expected = (
            (None, None) if effect.metric == "corners" else pytest.approx((0.5, 1.0))
        )
        assert (effect.slope, effect.correlation) == expected


@pytest.mark.parametrize("tables", ["messy", "sf0.1"])
def test_approx_coverage_counts_are_close_to_exact_counts(
    spark, data_root, messy_dir, tables
):
    data_dir = messy_dir if tables == "messy" else str(data_root / tables)
    games_pdf = run_sql("SELECT * FROM game_statistics", data_dir).to_pandas()
    estimates = leagues.approx_coverage_counts(spark, data_dir)
    estimates = collect_as_dict(estimates, "season", *estimates.columns[1:])

    assert set(estimates) == set(games_pdf.season)
    all_teams, all_pairings = set(), set()
    for season, season_pdf in games_pdf.groupby("season"):
        teams = {
            *zip(season_pdf.league, season_pdf.home_team),
            *zip(season_pdf.league, season_pdf.away_team),
        }
        pairings = {
            (row.league, frozenset([row.home_team, row.away_team]))
            for row in season_pdf.itertuples()
        }
        all_teams |= teams
        all_pairings |= pairings
        exact_counts = [
            season_pdf.game_id.nunique(),
            len(teams),
            len(pairings),
            len(all_teams),
            len(all_pairings),
        ]
        assert estimates[season][0] == len(season_pdf)
        assert estimates[season][1:] == pytest.approx(exact_counts, rel=0.03, abs=1)
