"""Tests that approximate aggregations and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tablework.operators.estimates import sample_keys
from tablework.plans import call_reports, lookups
from tablework.plans.sql import get_expected_sql
from tablework.sources.tables import read_table
from tests.support.tables import assert_rows, run_sql, collect_tuples


@pytest.fixture(params=["large", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_typed_calls(data_dir, query):
    return collect_tuples(
        run_sql(data_dir, f"WITH calls AS ({get_expected_sql('calls_typed')}) {query}")
    )


def test_approx_distinct_counts_are_within_error_bounds(spark, data_dir):
    exact = query_typed_calls(
        data_dir,
        """SELECT neighborhood, year(incident_date) AS y, count(*), count(DISTINCT call_number), count(DISTINCT address)
        FROM calls WHERE neighborhood IS NOT NULL AND incident_date IS NOT NULL GROUP BY neighborhood, ROLLUP (y)""",
    )
    estimated = {
        row[:2]: row[2:]
        for row in collect_tuples(call_reports.approx_distinct_calls(spark, data_dir))
    }
    assert len(estimated) == len(exact)
    for neighborhood, year, n_rows, *exact_counts in exact:
        n_responses, *estimates = estimated[neighborhood, year]
        assert n_responses == n_rows
        assert all(
            abs(estimate - exact_count) <= max(3, 0.05 * exact_count)
            for estimate, exact_count in zip(estimates, exact_counts)
        )


def test_approx_percentiles_are_within_rank_error_bounds(spark, data_dir):
    delay_col = "response_delayed_in_secs"
    query = f"""
        SELECT call_type, list({delay_col} ORDER BY {delay_col}) FROM calls
        WHERE {delay_col} > 0 AND call_type IS NOT NULL GROUP BY 1
    """
    exact = dict(query_typed_calls(data_dir, query))
    estimated = collect_tuples(call_reports.approx_delay_percentiles(spark, data_dir))
    assert {row[0]: row[1] for row in estimated} == {
        call_type: len(delays) for call_type, delays in exact.items()
    }
    for call_type, n, *values in estimated:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert value in exact[call_type]
            assert bisect_left(exact[call_type], value) / n <= quantile + 0.005
            assert bisect_right(exact[call_type], value) / n >= quantile - 0.005


def test_approx_frequent_addresses_are_within_error_bounds(spark, data_dir):
    query = (
        "SELECT address, count(*) FROM fire_calls WHERE address IS NOT NULL GROUP BY 1"
    )
    exact = dict(collect_tuples(run_sql(data_dir, query)))
    total = sum(exact.values())
    estimated = collect_tuples(call_reports.approx_frequent_addresses(spark, data_dir))
    assert {address for address, n in exact.items() if n > 0.001 * total} <= {
        row[0] for row in estimated
    }
    for address, estimate, n_total in estimated:
        assert n_total == total and exact[address] >= 0.0005 * total
        assert abs(estimate - exact[address]) <= 0.0005 * total


def test_sample_is_unbiased_and_includes_all_rows_of_sampled_calls(spark, data_dir):
    rows = collect_tuples(
        run_sql(
            data_dir,
            "SELECT call_number, row_id, unit_id, call_type, call_date FROM fire_calls",
        )
    )
    sample = collect_tuples(call_reports.call_sample(spark, data_dir))
    sampled_calls = {row[0] for row in sample}
    assert None not in sampled_calls
    assert_rows(sample, [row for row in rows if row[0] in sampled_calls])

    calls = {
        (group, row[0])
        for row in rows
        if row[0] is not None
        for group in ("all", ("type", row[3]))
    }
    sample_counts = Counter(group for group, call in calls if call in sampled_calls)
    for group, n in Counter(group for group, _ in calls).items():
        assert abs(sample_counts[group] - 0.1 * n) <= 1.2 * math.sqrt(n) + 1


def test_sample_keys_ignores_row_order_and_handles_boundary_fractions(
    spark, awkward_tables
):
    calls_df = read_table(spark, awkward_tables, "fire_calls")
    assert_rows(
        sample_keys(calls_df.repartition(5), "call_number", 0.3),
        collect_tuples(sample_keys(calls_df, "call_number", 0.3)),
    )
    assert sample_keys(calls_df, "call_number", 0).isEmpty()
    assert (
        sample_keys(calls_df, "call_number", 1).count()
        == calls_df.dropna(subset=["call_number"]).count()
    )


def test_any_calls_returns_subset_of_source_rows(spark, awkward_tables):
    preview_counts = Counter(collect_tuples(lookups.any_calls(spark, awkward_tables)))
    assert preview_counts.total() == 20 and preview_counts <= Counter(
        collect_tuples(run_sql(awkward_tables, "FROM fire_calls"))
    )
