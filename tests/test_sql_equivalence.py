"""Every job with a SQL statement of its result returns the same rows as DuckDB running that SQL."""

import os

import pytest

from shoplens.plans import jobs, jobs_sql
from tests.compare import compare_rows, duckdb_rows

CASES = sorted(
    k[:-4].lower() for k in dir(jobs_sql) if k.endswith("_SQL") and not k.startswith("_") and hasattr(jobs, k[:-4].lower())
)
ORDERED = {"sort_rows", "run_summary", "event_type_counts", "hourly_activity", "daily_event_counts"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_its_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    df = getattr(jobs, name)(spark, data_dir)
    names, expected = duckdb_rows(data_dir, getattr(jobs_sql, name.upper() + "_SQL"))
    assert df.columns == names
    assert compare_rows(df.collect(), expected, ordered=name in ORDERED) is None


def test_every_sql_has_a_job():
    names = [k[:-4].lower() for k in dir(jobs_sql) if k.endswith("_SQL") and not k.startswith("_")]
    orphans = [n for n in names if not hasattr(jobs, n) and n not in ("staged_events", "clean_events")]
    assert orphans == []
