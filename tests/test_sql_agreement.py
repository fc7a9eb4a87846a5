"""Check that every football job with a reference SQL query returns exactly the same rows as that query."""

import importlib
import pkgutil
from pathlib import Path

import pytest

import touchline
from tests.support import assert_same_rows, run_sql

PACKAGE_DIR = Path(touchline.__file__).parent
SQL_FILES = [
    file
    for package in ("operators", "plans", "sources")
    for file in sorted(PACKAGE_DIR.glob(f"{package}/sql/*"))
]


def get_job_for_sql_file(sql_file):
    package_dir = sql_file.parent.parent
    modules = [
        importlib.import_module(f"touchline.{package_dir.name}.{module.name}")
        for module in pkgutil.iter_modules([str(package_dir)])
    ]
    (job,) = {
        getattr(module, sql_file.stem)
        for module in modules
        if hasattr(module, sql_file.stem)
    }
    return job


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda file: file.stem)
def test_job_matches_reference_sql(spark, request, sql_file, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(sql_file.read_text(encoding="utf-8"), data_dir)

    assert expected.num_rows > 0
    assert_same_rows(get_job_for_sql_file(sql_file)(spark, data_dir), expected)
