"""Tests that every job runs on empty input tables and still returns a non-empty schema."""

import pytest

from tablework.plans.registry import discover_jobs
from tablework.sources.tables import SCHEMAS
from tests.support.tables import add_file

JOBS = discover_jobs()

# Jobs that return rows even for empty input: a zero count, or one row per hour, week, column or catalog entry.
EXPECTED_ROW_COUNTS = {
    "fire_calls_report": 10,
    "call_time_audit": 10,
    "call_column_profile": 35,
    "calls_by_weekday_hour": 168,
    "weekly_call_forecast": 52,
    **dict.fromkeys(
        [
            "call_row_count",
            "call_type_count",
            "response_summary",
            "distinct_call_count",
        ],
        1,
    ),
    **dict.fromkeys(
        [
            "total_alarms",
            "mean_delay",
            "shortest_delay",
            "longest_delay",
            "dataset_metadata",
        ],
        1,
    ),
}


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        add_file(
            data_dir,
            name,
            (
                [{"dataset_id": 53, "dataset_name": "Unfilled"}]
                if name == "dataset_catalog"
                else []
            ),
        )
    return str(data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(spark, empty_tables, name):
    result_df = JOBS[name](spark, empty_tables)
    assert result_df.columns and len(result_df.collect()) == EXPECTED_ROW_COUNTS.get(
        name, 0
    )
