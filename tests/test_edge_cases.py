"""Tests for ties, nulls and boundary conditions, using synthetic rows and hand-computed expected results."""

from datetime import datetime, timedelta

import pytest

from tablework.plans import call_reports, retail_reports
from tests.support.awkward import format_timestamp
from tests.support.tables import add_file, assert_rows, collect_tuples

NOON = datetime(2023, 6, 1, 12)


def timestamp_after_noon(seconds):
    return format_timestamp(NOON + timedelta(seconds=seconds))


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on a table built from space-separated column names and row tuples."""

    def run_job(job, column_names, rows, table="fire_calls", **options):
        return job(
            spark,
            add_file(
                tmp_path, table, [dict(zip(column_names.split(), row)) for row in rows]
            ),
            **options,
        )

    return run_job


def test_slow_responses_excludes_delay_of_exactly_five_minutes(run):
    arrivals = [
        timestamp_after_noon(300),
        timestamp_after_noon(301),
        timestamp_after_noon(301).lower(),
        timestamp_after_noon(-400),
        f" {timestamp_after_noon(900)}",
        "02/30/2023 01:00:00 PM",
        None,
    ]
    rows = [(timestamp_after_noon(0), arrival) for arrival in arrivals]
    assert collect_tuples(
        run(call_reports.slow_responses, "received_dttm on_scene_dttm", rows)
    ) == [(301,), (301,)]


def test_response_summary_excludes_alarms_without_positive_delay(run):
    rows = [
        (timestamp_after_noon(0), timestamp_after_noon(10), 1),
        (timestamp_after_noon(0), timestamp_after_noon(21), None),
        (timestamp_after_noon(0), timestamp_after_noon(0), 50),
        (timestamp_after_noon(0), timestamp_after_noon(-5), 50),
        (None, timestamp_after_noon(9), 50),
    ]
    result_df = run(
        call_reports.response_summary, "received_dttm on_scene_dttm num_alarms", rows
    )
    assert collect_tuples(result_df) == [(1, 15.5, 10, 21)]


def test_top_call_types_breaks_ties_by_code_point_and_excludes_nulls(run):
    rows = [(name,) for name in ["é", "é", "b", "a", "B", "", None, None, None]]
    assert collect_tuples(run(call_reports.top_call_types, "call_type", rows, k=4)) == [
        ("é", 2),
        ("", 1),
        ("B", 1),
        ("a", 1),
    ]


def test_first_and_last_day_of_year_can_share_week_number(run):
    days = [
        "01/01/2023",
        "12/31/2023",
        "01/09/2023",
        "01/02/2023",
        "12/31/2022",
        "1/3/2023",
    ]
    assert collect_tuples(
        run(call_reports.busiest_weeks, "call_date", [(day,) for day in days])
    ) == [(52, 2), (1, 1), (2, 1)]


def test_response_percentiles_are_not_interpolated(run):
    rows = [
        ("06/01/2023", "Hill", timestamp_after_noon(0), timestamp_after_noon(delay))
        for delay in (*range(0, 100, 10), 1000)
    ]
    result_df = run(
        call_reports.response_percentiles,
        "call_date neighborhood received_dttm on_scene_dttm",
        rows,
    )
    assert collect_tuples(result_df) == [(2023, "Hill", 10, 50, 90, 1000)]


def test_first_response_breaks_ties_by_smallest_unit_id(run):
    rows = [
        (1, "b", timestamp_after_noon(5), timestamp_after_noon(60)),
        (1, "B", timestamp_after_noon(0), timestamp_after_noon(60)),
        (1, None, None, timestamp_after_noon(60)),
        (1, "A", None, timestamp_after_noon(61)),
    ]
    rows += [
        (2, "A", timestamp_after_noon(0), "n/a"),
        (None, "A", timestamp_after_noon(0), timestamp_after_noon(1)),
    ]
    result_df = run(
        call_reports.call_first_response,
        "call_number unit_id received_dttm on_scene_dttm",
        rows,
    )
    assert_rows(
        result_df,
        [
            (1, 3, NOON, NOON + timedelta(minutes=1), "B", 60),
            (2, 1, NOON, None, None, None),
        ],
    )


def test_unit_busy_time_merges_overlapping_and_adjacent_intervals(run):
    intervals = [(0, 10), (0, 10), (10, 30), (12, 14), (31, 40), (50, 50), (70, 60)]
    rows = [
        ("E1", timestamp_after_noon(start), timestamp_after_noon(end))
        for start, end in intervals
    ]
    result_df = run(
        call_reports.unit_busy_time, "unit_id dispatch_dttm available_dttm", rows
    )
    assert collect_tuples(result_df) == [("E1", 4, 2, 39, 30)]


def test_repeat_call_window_includes_thirty_day_boundary_and_excludes_same_second(run):
    window_secs = 30 * 86_400
    rows = [
        (1, "é st", timestamp_after_noon(0)),
        (2, " É  ST", timestamp_after_noon(window_secs)),
        (3, "É ST ", timestamp_after_noon(window_secs)),
        (4, "é st", timestamp_after_noon(window_secs + 1)),
    ]
    result_df = run(
        call_reports.repeat_address_calls,
        "call_number address received_dttm",
        [*rows, (5, " ", timestamp_after_noon(0))],
    )
    assert_rows(
        result_df.drop("received_at", "address_key"),
        [(1, 0, None), (2, 1, window_secs), (3, 1, window_secs), (4, 2, 1)],
    )


def test_linked_incident_groups_handles_long_chain_and_star_graphs(
    run, many_partitions
):
    chain_edges = [(call, call + step) for call in range(100, 400) for step in (0, 1)]
    star_edges = [(call, 5) for call in range(1000, 1500)]
    # Call 5 and incident 5 are distinct nodes, and rows with a null call number create no edges.
    rows = [*chain_edges, *star_edges, (5, None), (None, 5), (None, 100)]
    expected = [(call, 100, 300, 301) for call in range(100, 400)] + [
        (call, 1000, 500, 1) for call, _ in star_edges
    ]
    result_df = run(
        call_reports.linked_incident_groups, "call_number incident_number", rows
    )
    assert_rows(result_df, [*expected, (5, 5, 1, 0)])


def test_diagonally_adjacent_cells_form_separate_regions(run):
    cells = [*((x, -1) for x in range(-20, 20)), (20, 0)]
    rows = [(f"POINT ({(x + 0.5) / 500:.3f} {(y + 0.5) / 500:.3f})",) for x, y in cells]
    expected = [(x, y, 1, -20, -1, 40, 40) for x, y in cells[:-1]] + [
        (20, 0, 1, 20, 0, 1, 1)
    ]
    assert_rows(run(call_reports.call_hotspot_regions, "case_location", rows), expected)


def test_return_matches_latest_sale_as_of_return_time_and_breaks_ties_by_max_invoice(
    run,
):
    later = NOON + timedelta(seconds=1)
    next_morning = NOON + timedelta(hours=13)
    sales = [(invoice, "p", 1, 1, NOON) for invoice in ("9", "10", None)] + [
        ("11", "p", 1, 1, later)
    ]
    returns = [
        ("C1", "p", 1, -1, NOON),
        ("12", "p", 1, -5, next_morning),
        ("C2", "p", None, -1, later),
    ]
    column_names = "invoice_no stock_code customer_id quantity invoice_date"
    rows = [*sales, ("13", "p", None, 1, NOON), *returns]
    result_df = run(
        retail_reports.retail_return_matching, column_names, rows, "retail_lines"
    )
    matches_df = result_df.select("invoice_no", "sale_invoice_no", "days_to_return")
    assert_rows(matches_df, [("C1", "9", 0), ("12", "11", 1), ("C2", None, None)])
