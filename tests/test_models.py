"""Tests that models beat simple baselines on held-out data, avoid data leakage, and score every edge-case row."""

import math
import re
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablework.calls import models as call_models
from tablework.datasets import models as dataset_models
from tablework.datasets.catalog import Catalog
from tablework.plans import call_reports, dataset_reports, retail_reports
from tablework.plans.sql import get_expected_sql
from tablework.retail import recommendations
from tablework.retail.recommendations import recommend
from tablework.sources.tables import read_table
from tests.support.tables import (
    assert_rows,
    make_dataframe,
    read_rows,
    run_sql,
    collect_tuples,
)


@pytest.fixture(params=["large", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_typed_calls(data_dir, query):
    return collect_tuples(
        run_sql(data_dir, f"WITH calls AS ({get_expected_sql('calls_typed')}) {query}")
    )


def get_cell_value(record, position):
    text = record["cells"][position - 1] if position <= len(record["cells"]) else None
    return None if text in ("", "?") else text


def number(text):
    return float(text) if text and re.fullmatch(r"[+-]?\d+(\.\d+)?", text) else None


def datasets(data_dir, task):
    """Yield the variables and records of each dataset with the given task type."""
    variables = read_rows(data_dir, "dataset_variables")
    records = read_rows(data_dir, "dataset_records")
    for entry in read_rows(data_dir, "dataset_catalog"):
        if entry["task"] == task:
            yield (
                [row for row in table if row["dataset_id"] == entry["dataset_id"]]
                for table in (variables, records)
            )


def iter_train_test_splits(data_dir, task, parse_target):
    """Yield each dataset's training targets and test {record_id: target}, skipping those with no training targets."""
    for variables, records in datasets(data_dir, task):
        position = min(
            (v["var_position"] for v in variables if v["var_role"] == "Target"),
            default=None,
        )
        targets = {
            record["record_id"]: parse_target(get_cell_value(record, position))
            for record in records
            if position
        }
        if train_targets := [
            target
            for record_id, target in targets.items()
            if record_id % 5 and target is not None
        ]:
            yield train_targets, {
                record_id: target
                for record_id, target in targets.items()
                if record_id % 5 == 0
            }


def test_classifier(spark, data_dir, large):
    results = {
        row.record_id: row
        for row in dataset_reports.dataset_classifier(spark, data_dir).collect()
    }
    for train_targets, test_targets in iter_train_test_splits(
        data_dir, "Classification", lambda text: text
    ):
        rows = [results.pop(record_id) for record_id in test_targets]
        assert [row.actual for row in rows] == list(test_targets.values())
        assert {row.predicted for row in rows} <= set(train_targets)
        if data_dir == large:
            majority_class, labelled_rows = Counter(train_targets).most_common(1)[0][
                0
            ], [row for row in rows if row.actual]
            n_errors = sum(row.predicted != row.actual for row in labelled_rows)
            assert (
                n_errors
                <= sum(row.actual != majority_class for row in labelled_rows) / 2
            )
    assert not results


def test_regressor(spark, data_dir, large):
    results = {
        row.record_id: row
        for row in dataset_reports.dataset_regressor(spark, data_dir).collect()
    }
    for train_targets, test_targets in iter_train_test_splits(
        data_dir, "Regression", number
    ):
        rows = [results.pop(record_id) for record_id in test_targets]
        assert [row.actual for row in rows] == list(test_targets.values())
        assert all(math.isfinite(row.predicted) for row in rows)
        if data_dir == large:
            actual, predicted = np.array(
                [(row.actual, row.predicted) for row in rows if row.actual is not None]
            ).T
            assert np.linalg.norm(actual - predicted) <= 0.6 * np.linalg.norm(
                actual - np.mean(train_targets)
            )
    assert not results


@pytest.mark.parametrize("model", [dataset_models.classify, dataset_models.regress])
def test_held_out_targets_do_not_leak_into_training(spark, awkward_tables, model):
    catalog = Catalog.read(spark, awkward_tables)
    cells = F.expr(
        "transform(cells, (text, place) -> IF(place = 1 AND record_id % 5 = 0, '99', text))"
    )
    altered_catalog = replace(
        catalog, shared_records=catalog.records.withColumn("cells", cells)
    )
    assert_rows(
        model(altered_catalog).drop("actual"),
        collect_tuples(model(catalog).drop("actual")),
    )


def test_dataset_clusters(spark, data_dir, large):
    results = {
        row.record_id: row.cluster_no
        for row in dataset_reports.dataset_clusters(spark, data_dir).collect()
    }
    for variables, records in datasets(data_dir, "Clustering"):
        labels = np.array([results.pop(record["record_id"]) for record in records])
        assert set(labels) <= {1, 2, 3, 4}
        if data_dir == large:
            features = [
                variable for variable in variables if variable["var_role"] == "Feature"
            ]
            positions = [
                v["var_position"]
                for v in features
                if v["var_type"] in ("Continuous", "Integer")
            ]
            raw_pdf = pd.DataFrame(
                [
                    [number(get_cell_value(record, pos)) for pos in positions]
                    for record in records
                ],
                dtype=float,
            )
            points = (
                ((raw_pdf - raw_pdf.mean()) / raw_pdf.std(ddof=0)).fillna(0).to_numpy()
            )
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
            )
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assert (distances.argmin(axis=1) + 1 == labels).mean() >= 0.98
            assert (
                distances[np.arange(len(labels)), labels - 1].sum()
                <= 0.6 * (points**2).sum()
            )
    assert not results


def test_demand_centres(spark, data_dir, large):
    locations = (
        row["case_location"] or "" for row in read_rows(data_dir, "fire_calls")
    )
    matches = (
        re.fullmatch(r"POINT \((-?[\d.]+) (-?[\d.]+)\)", location)
        for location in locations
    )
    points = np.array(
        [[float(match[1]), float(match[2])] for match in matches if match]
    )
    points = points[points.any(axis=1) & (np.abs(points) <= [180, 90]).all(axis=1)]
    rows = sorted(collect_tuples(call_reports.call_location_clusters(spark, data_dir)))
    centroids = np.array([row[1:3] for row in rows])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    labels = distances.argmin(axis=1)

    assert [row[0] for row in rows] == list(
        range(1, 13)
    ) and centroids.tolist() == sorted(centroids.tolist())
    assert [row[3] for row in rows] == np.bincount(labels).tolist() and min(
        row[3] for row in rows
    ) > 0
    for label, centroid in enumerate(centroids):
        assert np.hypot(*(points[labels == label].mean(axis=0) - centroid)) <= 0.0005
    assert (
        distances.min(axis=1).sum()
        <= 0.12 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_fewer_locations_than_centres(spark):
    locations = ["POINT (2 1)", "POINT (2.0 1)", "POINT (1 4)", "POINT (0 0)", None]
    calls_df = make_dataframe(
        spark, "fire_calls", [{"case_location": location} for location in locations]
    )
    assert_rows(
        call_models.find_demand_centres(calls_df), [(1, 1.0, 4.0, 1), (2, 2.0, 1.0, 2)]
    )
    assert_rows(call_models.find_demand_centres(calls_df, k=1), [(1, 5 / 3, 2.0, 3)])


def test_slow_response_risk(spark, data_dir, large):
    result = call_reports.slow_response_model(spark, data_dir).toPandas()
    delay_col = "response_delayed_in_secs"
    expected_sql = f"SELECT row_id, {delay_col} > 300 FROM calls WHERE {delay_col} > 0 AND year(incident_date) >= 2024"
    assert_rows(
        list(zip(result.row_id, result.is_slow.tolist())),
        query_typed_calls(data_dir, expected_sql),
    )
    assert result.slow_probability.between(0, 1).all()
    if data_dir == large:
        n_slow = result.is_slow.sum()
        n_fast = (~result.is_slow).sum()
        rank_sum = result.slow_probability.rank()[result.is_slow].sum()
        roc_auc = (rank_sum - n_slow * (n_slow + 1) / 2) / (n_slow * n_fast)
        assert (
            roc_auc >= 0.85
            and abs(result.slow_probability.mean() - result.is_slow.mean()) <= 0.02
        )


def test_risk_model_ignores_post_dispatch_timestamps(spark, awkward_tables):
    calls_df = read_table(spark, awkward_tables, "fire_calls")
    is_test_row = F.col("call_date").endswith("2024") & F.col("on_scene_dttm").endswith(
        "M"
    )
    filtered_df = calls_df.where(~F.col("call_date").endswith("2024") | is_test_row)

    def predict_with_arrival(text):
        post_dispatch_cols = dict.fromkeys(
            ["response_dttm", "transport_dttm", "hospital_dttm", "available_dttm"],
            F.lit(text),
        )
        arrival = F.when(is_test_row, text).otherwise(F.col("on_scene_dttm"))
        altered_df = filtered_df.withColumns(
            {**post_dispatch_cols, "on_scene_dttm": arrival}
        )
        return call_models.predict_slow_response_risk(altered_df).select(
            "row_id", F.round("slow_probability", 6)
        )

    assert_rows(
        predict_with_arrival("01/01/2024 03:01:00 AM"),
        collect_tuples(predict_with_arrival("06/01/2024 01:00:00 AM")),
    )


def test_weekly_forecast(spark, data_dir, large):
    weekly_volume_sql = (
        "SELECT date_trunc('week', incident_date)::DATE, count(*) FROM calls GROUP BY 1"
    )
    volumes = dict(query_typed_calls(data_dir, weekly_volume_sql))
    rows = sorted(collect_tuples(call_reports.weekly_call_forecast(spark, data_dir)))
    mondays = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(52)]
    assert [row[:2] for row in rows] == [
        (monday, volumes.get(monday, 0)) for monday in mondays
    ]
    assert all(0 <= forecast < math.inf for *_, forecast in rows)
    if data_dir == large:
        baseline_error = sum(
            abs(actual - volumes[monday - timedelta(weeks=52)])
            for monday, actual, _ in rows
        )
        assert (
            sum(abs(actual - forecast) for _, actual, forecast in rows)
            <= 0.95 * baseline_error
        )


@pytest.mark.parametrize("first_year", [2023, 2022])
def test_forecast_with_short_history_beats_seasonal_naive_baseline(
    spark, large, first_year
):
    calls_df = read_table(spark, large, "fire_calls").where(
        F.right("call_date", F.lit(4)) >= str(first_year)
    )
    rows = collect_tuples(call_models.forecast_weekly_volume(calls_df))
    prior_year_rows = collect_tuples(
        call_models.forecast_weekly_volume(calls_df, date(2023, 1, 2))
    )
    baseline_error = sum(
        abs(current[1] - prior[1])
        for current, prior in zip(sorted(rows), sorted(prior_year_rows))
    )
    assert (
        sum(abs(actual - forecast) for _, actual, forecast in rows)
        <= 0.95 * baseline_error
    )


def test_single_week_of_history_gives_constant_forecast(spark):
    forecast_df = call_models.forecast_weekly_volume(
        make_dataframe(spark, "fire_calls", [{"call_date": "12/27/2023"}] * 40)
    )
    assert [row.forecast for row in forecast_df.collect()] == pytest.approx([40] * 52)


def test_forecast_ignores_outlier_dates(spark, small):
    calls_df = read_table(spark, small, "fire_calls")
    outliers = [
        {"call_date": day}
        for day in ["01/05/2015", "01/01/0001", *["01/01/1900", "01/01/1970"] * 100]
    ]
    with_outliers_df = calls_df.union(make_dataframe(spark, "fire_calls", outliers))
    assert_rows(
        call_models.forecast_weekly_volume(with_outliers_df),
        collect_tuples(call_models.forecast_weekly_volume(calls_df)),
    )


def test_regressor_fits_high_cardinality_categorical_feature(spark):
    variables = [
        ("level", "Feature", "Categorical"),
        ("own", "Feature", "Categorical"),
        ("y", "Target", "Integer"),
    ]
    columns = ("var_position", "var_name", "var_role", "var_type")
    levels = np.random.default_rng(0).integers(300, size=5000).tolist()
    records = [
        {"record_id": i, "cells": [f"L{n}", f"own {i}", str(n * n % 97)]}
        for i, n in enumerate(levels)
    ]
    tables = {
        "dataset_catalog": [{"task": "Regression"}],
        "dataset_variables": [
            dict(zip(columns, (pos, *variable)))
            for pos, variable in enumerate(variables, 1)
        ],
        "dataset_records": records,
    }
    dfs = (
        make_dataframe(spark, name, [{**row, "dataset_id": 1} for row in rows])
        for name, rows in tables.items()
    )
    catalog = Catalog(*dfs)
    actual, predicted = np.array(
        collect_tuples(dataset_models.regress(catalog).select("actual", "predicted"))
    ).T
    assert (
        len(actual) == 1000
        and np.sqrt(np.mean((actual - predicted) ** 2)) < 0.2 * actual.std()
    )


def test_forecast_horizon_does_not_leak_into_training(spark, small):
    calls_df = read_table(spark, small, "fire_calls")
    history_df = calls_df.where(~F.col("call_date").endswith("2024"))
    history_forecast_df, full_forecast_df = (
        call_models.forecast_weekly_volume(df).drop("actual")
        for df in (history_df, calls_df)
    )
    assert_rows(history_forecast_df, collect_tuples(full_forecast_df))


def test_group_imputation(spark, data_dir, large):
    rows = collect_tuples(call_reports.call_type_group_imputation(spark, data_dir))
    expected_sql = """
        SELECT row_id, call_number, call_type_group FROM fire_calls WHERE call_type_group IS NULL OR call_number % 5 = 0
    """
    assert_rows(
        [row[:3] for row in rows], collect_tuples(run_sql(data_dir, expected_sql))
    )
    assert all(row[3] is not None for row in rows)
    if data_dir == large:
        assert (
            np.mean(
                [
                    actual == predicted
                    for *_, actual, predicted in rows
                    if actual is not None
                ]
            )
            >= 0.93
        )


def test_imputation_falls_back_to_fewer_features_without_label_leakage(spark):
    train_rows = [
        (1, "Fire", 3, "Urgent"),
        (2, "Fire", 2, "Calm"),
        (3, "Fire", 2, "Calm"),
        (None, "Cat", 2, "Pets"),
    ]
    test_rows = [
        (5, " FIRE", 3, "Leak"),
        (10, "Fire", None, "Leak"),
        (15, "New", 3, "Leak"),
        (16, None, None, None),
    ]
    columns = ("call_number", "call_type", "final_priority", "call_type_group")

    def predict_groups(rows):
        calls_df = make_dataframe(
            spark, "fire_calls", [dict(zip(columns, row)) for row in rows]
        )
        return call_models.impute_type_groups(calls_df).select(
            "call_number", "predicted_group"
        )

    assert_rows(
        predict_groups(train_rows + test_rows),
        [(5, "Urgent"), (10, "Calm"), (15, "Urgent"), (16, "Calm")],
    )
    assert_rows(predict_groups(test_rows), [(row[0], None) for row in test_rows])


def test_recommendations(spark, data_dir, large):
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    for line in read_rows(data_dir, "retail_lines"):
        if (
            None not in (line["customer_id"], line["stock_code"], line["invoice_date"])
            and (line["quantity"] or 0) > 0
        ):
            purchases = (
                train_purchases
                if line["invoice_date"] < datetime(2023, 10, 1)
                else test_purchases
            )
            purchases[line["customer_id"]].add(line["stock_code"])
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recs_by_customer = defaultdict(dict)
    for customer, rank, product in collect_tuples(
        retail_reports.retail_product_recommendations(spark, data_dir)
    ):
        recs_by_customer[customer][rank] = product

    hits = baseline_hits = 0
    assert recs_by_customer.keys() <= train_purchases.keys()
    for customer, products in train_purchases.items():
        candidates = [
            product for product in popularity_ranking if product not in products
        ]
        recommended = set(recs_by_customer[customer].values())
        assert sorted(recs_by_customer[customer]) == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len(recommended) == len(
            recs_by_customer[customer]
        ) and recommended <= set(candidates)
        hits += len(recommended & test_purchases[customer])
        baseline_hits += len(set(candidates[:10]) & test_purchases[customer])
    assert data_dir != large or hits >= 1.2 * baseline_hits


def test_recommendations_are_independent_of_post_cutoff_lines_and_block_size(
    spark, awkward_tables, monkeypatch
):
    lines_df = read_table(spark, awkward_tables, "retail_lines")
    expected = collect_tuples(recommend(lines_df))
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_BLOCK", 7)
    assert_rows(
        recommend(lines_df.where("invoice_date < TIMESTAMP_NTZ '2023-10-01 00:00:00'")),
        expected,
    )
