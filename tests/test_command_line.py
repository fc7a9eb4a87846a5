import pytest

from tests.support import (
    THREE_TEAM_GAMES,
    collect_as_dict,
    derive_team_rows,
    write_tables,
)
from touchline.__main__ import build_parser, main


def test_runs_job_with_options_and_saves_result(spark, tmp_path):
    data_dir = write_tables(tmp_path, team_games=derive_team_rows(THREE_TEAM_GAMES))
    main(
        [
            "recent_form",
            "--data-dir",
            data_dir,
            "--recent-games",
            "1",
            "--save-to",
            f"{tmp_path}/result",
        ]
    )

    assert collect_as_dict(
        spark.read.parquet(f"{tmp_path}/result"), "team", "scored"
    ) == {"A": 0, "B": 1, "O'C": 4}


def test_option_types_are_inferred_from_job_defaults():
    parse_args = build_parser().parse_args

    assert parse_args(
        ["forecast_model_tuning", "--data-dir", "data", "--half-lives", "30", "60"]
    ).half_lives == [30, 60]
    assert (
        parse_args(["outcome_model", "--data-dir", "data", "--retrain"]).retrain is True
    )
    with pytest.raises(SystemExit):
        parse_args(["stream_standings", "--source-dir", "feed"])
