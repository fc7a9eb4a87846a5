"""Helpers for building small tables and comparing results."""

import datetime
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.sources.schemas import (
    CHART_REQUESTS_SCHEMA,
    DATASET_SCHEMAS,
    REPORTS_SCHEMA,
)

SCHEMAS = DATASET_SCHEMAS | {
    "match_reports": REPORTS_SCHEMA,
    "result_updates": REPORTS_SCHEMA,
    "chart_requests": CHART_REQUESTS_SCHEMA,
}
NAN = float("nan")

# Default values for columns that a test doesn't set; any other omitted column is null.
DEFAULTS = {
    "league": "north",
    "season": "2024",
    "reported_at": datetime.datetime(2024, 1, 17, 12),
}


def day(day_number: int) -> datetime.date:
    """Return the date of the nth day of a synthetic season; day 1 is a Monday."""
    return datetime.date(2023, 8, 6) + datetime.timedelta(days=day_number)


def game(
    game_id: int, home: str, away: str, fthg: int | None, ftag: int | None, **overrides
) -> dict:
    """Build a game_statistics or fixtures row, deriving its game number and date from ``game_id``."""
    schedule = {
        "game_id": game_id,
        "game_number": game_id,
        "game_date": day(game_id),
        "played": True,
    }
    return (
        schedule
        | {"home_team": home, "away_team": away, "fthg": fthg, "ftag": ftag}
        | overrides
    )


def make_unplayed_fixture(game_id: int, home: str, away: str, **overrides) -> dict:
    """Build a fixtures row for an unplayed game."""
    return game(game_id, home, away, None, None) | {"played": False} | overrides


def make_reports(games: Iterable[dict], first_id: int = 1) -> list[dict]:
    """Build one report per game, assigning sequential report IDs in input order."""
    return [
        row | {"report_id": report_id} for report_id, row in enumerate(games, first_id)
    ]


def make_team_row(team: str, match_day: int, **overrides) -> dict:
    """Build a team_games row; ``res`` defaults to a draw."""
    return {
        "team": team,
        "match_day": match_day,
        "game_number": match_day,
        "res": 1,
    } | overrides


def derive_team_rows(games: Iterable[dict]) -> list[dict]:
    """Derive team_games rows with running totals from one league-season's games, which must be in order."""
    rows, running_totals = [], {}
    for row in games:
        home = (row["home_team"], row["fthg"])
        away = (row["away_team"], row["ftag"])
        for (team, gs), (_, gc) in ((home, away), (away, home)):
            res = 3 if gs > gc else 1 if gs == gc else 0
            running_totals[team] = [
                sum(pair)
                for pair in zip(running_totals.get(team, [0] * 4), [1, res, gs, gc])
            ]
            match_day, pts, gscum, gccum = running_totals[team]
            totals = {"pts": pts, "gscum": gscum, "gccum": gccum, "gd": gscum - gccum}
            rows.append(
                make_team_row(
                    team,
                    match_day,
                    game_number=row["game_number"],
                    res=res,
                    gs=gs,
                    gc=gc,
                )
                | totals
            )
    return rows


# A league small enough to calculate expected results by hand.
THREE_TEAM_GAMES = [
    game(1, "A", "B", 5, 0),
    game(2, "B", "O'C", 1, 1),
    game(3, "O'C", "A", 4, 0),
]


def to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the named table's declared schema, applying ``DEFAULTS``."""
    return pa.Table.from_pylist(
        [DEFAULTS | row for row in rows], to_arrow_schema(SCHEMAS[table_name])
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, which can cause this optimizer to eliminate NaN checks.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for name in SCHEMAS:
            path = Path(data_dir.removeprefix("file:"), f"{name}.parquet")
            if path.exists():
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame, rel: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use relative tolerance ``rel``."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"

    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if actual[name].equals(expected[name]):
            continue
        for index, (actual_val, expected_val) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            is_equal = repr(actual_val) == repr(expected_val)
            if isinstance(actual_val, float) and isinstance(expected_val, float):
                is_equal = is_equal or math.isclose(
                    actual_val, expected_val, rel_tol=rel, abs_tol=1e-10
                )
            assert (
                is_equal
            ), f"{name}: {actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"


def collect_as_dict(
    df: DataFrame, key_cols: str | Sequence[str], *value_cols: str
) -> dict:
    """Collect a DataFrame into a dict. Multiple key or value columns become tuples. Keys must be unique."""
    rows = df.collect()
    values_by_key = {}
    for row in rows:
        row_key = (
            row[key_cols]
            if isinstance(key_cols, str)
            else tuple(row[name] for name in key_cols)
        )
        values_by_key[row_key] = (
            row[value_cols[0]]
            if len(value_cols) == 1
            else tuple(row[name] for name in value_cols)
        )
    assert len(values_by_key) == len(rows), f"{key_cols} is not unique"
    return values_by_key


def collect_scan_metrics(df: DataFrame) -> list[tuple[int, int]]:
    """Execute ``df`` and return (files read, rows read) for each file scan in the executed plan."""

    def get_scan_metrics(node) -> list[tuple[int, int]]:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return [
                tuple(
                    node.metrics().apply(name).value()
                    for name in ("numFiles", "numOutputRows")
                )
            ]
        if node_type == "AdaptiveSparkPlanExec":
            return get_scan_metrics(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return get_scan_metrics(node.plan())
        children = node.children()
        return [
            scan
            for index in range(children.size())
            for scan in get_scan_metrics(children.apply(index))
        ]

    df.toArrow()
    return get_scan_metrics(df._jdf.queryExecution().executedPlan())


def collect_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle in the executed plan."""

    def get_row_counts(node) -> list[int]:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return get_row_counts(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return get_row_counts(node.plan())
        counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node_type == "ShuffleExchangeExec"
            else []
        )
        children = node.children()
        return counts + [
            count
            for index in range(children.size())
            for count in get_row_counts(children.apply(index))
        ]

    df.toArrow()
    return get_row_counts(df._jdf.queryExecution().executedPlan())
