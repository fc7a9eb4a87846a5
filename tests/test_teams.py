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
from touchline.operators import teams


def request(request_id, selected_teams, stat="Points", season_label="2023/2024"):
    return {
        "request_id": request_id,
        "teams": selected_teams,
        "stat": stat,
        "season_label": season_label,
    }


def test_team_filter_preserves_league_wide_rank(spark, tmp_path):
    rows = [*derive_team_rows(THREE_TEAM_GAMES), make_team_row("A", 1, season="2023")]
    overview_df = teams.team_overview(
        spark, write_tables(tmp_path, team_games=rows), "north", "2023/2024", "A"
    )

    assert collect_as_dict(
        overview_df,
        "match_day",
        "ranking",
        "points",
        "wins",
        "draws",
        "losses",
        "difference",
    ) == {
        1: (2, 3, 1, 0, 1, 5),
        2: (2, 3, 1, 0, 1, 1),
    }


def test_recent_form_counts_duplicates_towards_last_four_games(spark, tmp_path):
    rows = [
        make_team_row("A", match_day, res=0, gs=None, gc=1) for match_day in range(1, 6)
    ]
    rows += 2 * [make_team_row("A", 6, res=3, gs=2, gc=0, form=1.0625)]
    form_df = teams.recent_form(spark, write_tables(tmp_path, team_games=rows))

    assert collect_as_dict(
        form_df, "team", "wins", "losses", "scored", "conceded", "form"
    ) == {"A": (2, 2, 4, 2, 1.062)}


def test_metric_series_filters_to_selected_teams(spark, tmp_path):
    data = write_tables(tmp_path, team_games=derive_team_rows(THREE_TEAM_GAMES))

    series_df = teams.metric_series(spark, data, ["Goal difference"], ["O'C"])
    assert collect_as_dict(series_df, "match_day", "metric_value") == {1: 0.0, 2: 4.0}
    assert teams.metric_series(spark, data, teams=[]).count() == 0


def test_chart_requests_select_distinct_teams(spark, tmp_path):
    requests = [
        request(1, ["O'C", "O'C", None, "o'c"]),
        request(2, ["A", "All"]),
        request(3, []),
        request(4, None),
        request(5, ["A"], season_label="2024"),
        request(6, ["A", "B"], stat="points"),
    ]
    data = write_tables(
        tmp_path,
        chart_requests=requests,
        team_games=derive_team_rows(THREE_TEAM_GAMES),
        game_statistics=THREE_TEAM_GAMES,
    )

    comparison_df = teams.compare_teams(spark, data)
    assert collect_as_dict(
        comparison_df.where(comparison_df.match_day == 2),
        ["request_id", "team"],
        "metric_value",
    ) == {
        (1, "O'C"): 4.0,
        (2, "A"): 3.0,
        (2, "B"): 1.0,
        (2, "O'C"): 4.0,
    }
    games_df = teams.either_side_games(spark, data)
    assert collect_as_dict(
        games_df.where(games_df.request_id == 6), "game_id", "chosen_side"
    ) == {
        1: "both",
        2: "home",
        3: "away",
    }


def test_rolling_series_has_no_gaps_with_many_duplicates(spark, tmp_path):
    num_copies = 2 * teams.COPIES_PER_PIECE + 5
    games = [game(1, "A", "B", 0, 0, hpkgs=1.0), game(2, "B", "A", 0, 0, apkgs=NAN)]
    games += num_copies * [game(3, "B", "A", 0, 0, apkgs=2.0)] + [
        game(4, "A", "B", 0, 0, hpkgs=3.0)
    ]
    series_df = teams.rolling_venue_series(
        spark, write_tables(tmp_path, game_statistics=games)
    )

    assert collect_as_dict(series_df, "match_day", "metric_value") == dict(
        enumerate([1.0, *num_copies * [2.0], 3.0], 5)
    )


def test_missing_match_day_or_null_score_ends_streak(spark, tmp_path):
    conceded = {1: 0, 2: 0, 4: 0, 5: None, 6: 0, 7: 0}
    rows = [
        make_team_row("A", match_day, res=3, gc=goals)
        for match_day, goals in conceded.items()
    ]
    streaks_df = teams.team_streaks(
        spark, write_tables(tmp_path, team_games=rows + rows)
    )

    streaks = collect_as_dict(
        streaks_df, "streak", "longest_run", "longest_from", "current_run"
    )
    assert (streaks["won"], streaks["clean_sheet"], streaks["lost"]) == (
        (4, 4, 4),
        (2, 1, 2),
        (0, None, 0),
    )


@pytest.mark.parametrize("tables", ["messy", "sf0.1"])
def test_approx_metric_bands_rank_error_is_within_one_percent(
    spark, data_root, messy_dir, tables
):
    data = messy_dir if tables == "messy" else str(data_root / tables)
    metrics_pdf = run_sql(
        "SELECT match_day, pts, gscum, gccum, gd, form FROM team_games", data
    ).to_pandas()
    groups = (
        metrics_pdf.melt("match_day").dropna().groupby(["variable", "match_day"]).value
    )
    bands = {
        (band.metric, band.match_day): band
        for band in teams.approx_metric_bands(spark, data).collect()
    }

    assert set(bands) == set(groups.groups)
    for key, values in groups:
        band = bands[key]
        assert (band.value_count, band.lowest, band.highest) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, quantile in (
            (0.1, band.p10),
            (0.5, band.p50),
            (0.9, band.p90),
        ):
            assert (values == quantile).any()
            assert (
                (values < quantile).mean() - 0.01
                <= probability
                <= (values <= quantile).mean() + 0.01
            )
