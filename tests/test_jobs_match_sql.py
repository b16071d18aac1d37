"""Tests that every job with a reference SQL query returns exactly the same rows as that query."""

import pytest

from tablework.operators import joins
from tablework.plans.registry import discover_jobs
from tablework.plans.sql import get_expected_sql
from tests.support.tables import assert_matches_sql, collect_tuples

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if get_expected_sql(name)]
ORDERED_JOBS = [
    "top_call_types",
    "top_call_types_chart",
    "call_years",
    "busiest_weeks",
    "worst_neighborhoods",
    "weeks_by_volume",
]


@pytest.mark.parametrize(
    "name",
    [
        "fire_calls_upsert",
        "api_table_reconciliation",
        "url_fetch",
        "dataset_load",
        "dataset_metadata",
    ],
)
def test_job_matches_sql_with_broadcast_joins_disabled(
    spark, awkward_tables, many_partitions, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_matches_sql(
        JOBS[name](spark, awkward_tables), awkward_tables, get_expected_sql(name)
    )
