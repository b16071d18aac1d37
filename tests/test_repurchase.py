"""Tests that the repurchase model outperforms the base rate and has no data leakage from after the cutoff."""

from datetime import date, datetime

import numpy as np
import pytest

from tablework.plans import retail_reports
from tablework.retail.repurchase import predict_repurchase
from tablework.sources.tables import read_table
from tests.support.tables import assert_rows, make_dataframe, run_sql, collect_tuples

CUTOFF = date(2023, 10, 1)

OUTCOMES_SQL = """
    SELECT customer_id, bool_or(invoice_date >= DATE '2023-10-01' AND invoice_date < DATE '2023-12-30')
    FROM retail_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0
    GROUP BY customer_id HAVING min(invoice_date) < DATE '2023-10-01'
"""


@pytest.mark.parametrize("source", ["large", "awkward_tables"])
def test_outcomes_and_accuracy(spark, request, source):
    data_dir = request.getfixturevalue(source)
    rows = collect_tuples(retail_reports.retail_repurchase_model(spark, data_dir))
    assert_rows(
        [row[:2] for row in rows], collect_tuples(run_sql(data_dir, OUTCOMES_SQL))
    )
    _, outcomes, probabilities = np.array(rows, float).T
    assert ((0 <= probabilities) & (probabilities <= 1)).all()
    assert (
        source != "large"
        or np.mean((probabilities - outcomes) ** 2) <= 0.8 * outcomes.var()
    )


def test_post_cutoff_and_undated_lines_do_not_affect_probabilities(spark, small):
    lines_df = read_table(spark, small, "retail_lines")
    pre_cutoff_df = lines_df.filter("invoice_date < TIMESTAMP_NTZ '2023-10-01'")
    expected_df, actual_df = (
        predict_repurchase(df, CUTOFF) for df in (lines_df, pre_cutoff_df)
    )
    assert_rows(
        actual_df.drop("bought_again"), collect_tuples(expected_df.drop("bought_again"))
    )


def test_frequent_buyer_scores_higher_without_training_history(spark):
    purchase_times = {
        1: [datetime(2023, 9, day) for day in (1, 10, 20)],
        2: [datetime(2023, 9, 30, 23, 59, 59)],
    }
    purchase_times[1].append(datetime(2023, 12, 30))
    purchase_times[2].append(datetime(2023, 10, 1))
    lines = [
        {"customer_id": customer_id, "invoice_date": timestamp, "quantity": 1}
        for customer_id, timestamps in purchase_times.items()
        for timestamp in timestamps
    ]
    frequent_buyer, one_time_buyer = sorted(
        predict_repurchase(
            make_dataframe(spark, "retail_lines", lines), CUTOFF
        ).collect()
    )
    assert (frequent_buyer.bought_again, one_time_buyer.bought_again) == (False, True)
    assert (
        1
        > frequent_buyer.repurchase_probability
        > one_time_buyer.repurchase_probability
        > 0
    )
    (only_buyer,) = predict_repurchase(
        make_dataframe(spark, "retail_lines", lines[:1]), CUTOFF
    ).collect()
    assert 0 < only_buyer.repurchase_probability < 1
