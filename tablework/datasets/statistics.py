"""Descriptive statistics for all datasets. Each function scans the records once and aggregates before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.datasets.catalog import Catalog, cell, is_numeric
from tablework.functions.numbers import parse_number
from tablework.operators.columns import with_computed_columns
from tablework.operators.joins import lookup_join
from tablework.session import checkpoint, repartition_if_small


def summarize_datasets(catalog: Catalog) -> DataFrame:
    """Count each catalogued dataset's records, variables by role, and records with missing values."""
    layouts = catalog.variables.groupBy("dataset_id").agg(
        F.count("*").alias("n_variables"),
        F.count_if(F.col("var_role") == "Feature").alias("n_features"),
        F.count_if(F.col("var_role") == "Target").alias("n_targets"),
        F.collect_list("var_position").alias("positions"),
    )
    record_counts = (
        catalog.attach(catalog.records, layouts, "left")
        .groupBy("dataset_id")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(
                F.exists("positions", lambda position: F.isnull(cell(position)))
            ).alias("n_incomplete"),
        )
    )
    count_cols = ["n_records", "n_variables", "n_features", "n_targets", "n_incomplete"]
    summary = (
        catalog.entries.join(layouts, "dataset_id", "left")
        .join(record_counts, "dataset_id", "left")
        .fillna(0, count_cols)
    )
    return summary.select(
        "dataset_id",
        "dataset_name",
        "subject_area",
        "task",
        "year_created",
        *count_cols,
    )


def profile_variables(catalog: Catalog) -> DataFrame:
    """Profile every variable and validate its declared ``missing_values`` flag against the data."""
    variable_keys = ["dataset_id", "var_position"]
    value_counts = (
        catalog.attach(catalog.records, catalog.variables)
        .groupBy(*variable_keys, cell().alias("text"))
        .count()
    )
    profiles = (
        value_counts.withColumn("number", parse_number(F.col("text")))
        .groupBy(*variable_keys)
        .agg(
            F.expr("sum(IF(text IS NULL, 0, count)) AS n_present"),
            F.expr("sum(IF(text IS NULL, count, 0)) AS n_missing"),
            F.count("text").alias("n_distinct"),
            F.expr(
                "sum(IF(text IS NOT NULL AND number IS NULL, count, 0)) AS n_not_number"
            ),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.expr(
                "sum(number * count) / sum(IF(number IS NULL, NULL, count)) AS mean_value"
            ),
        )
    )
    count_cols = ["n_present", "n_missing", "n_distinct"]
    numeric_stat_cols = ["n_not_number", "min_value", "max_value", "mean_value"]
    return (
        catalog.variables.join(profiles, variable_keys, "left")
        .fillna(0, [*count_cols, "n_not_number"])
        .select(
            *variable_keys,
            "var_name",
            *count_cols,
            (F.col("missing_values") == (F.col("n_missing") > 0)).alias("claim_holds"),
            *(
                F.when(is_numeric(), F.col(name)).alias(name)
                for name in numeric_stat_cols
            ),
        )
    )


def summarize_classes(catalog: Catalog) -> DataFrame:
    """Compute each numeric feature's per-class mean and sample standard deviation in every classification dataset."""
    records = catalog.with_target(catalog.for_task(catalog.records, "Classification"))
    return (
        catalog.attach(
            records.filter(F.isnotnull("target")),
            catalog.features().filter(is_numeric()),
        )
        .withColumn("number", parse_number(cell()))
        .groupBy(
            "dataset_id",
            F.col("target").alias("class_label"),
            "var_position",
            "var_name",
        )
        .agg(
            F.count("number").alias("n_values"),
            F.avg("number").alias("mean_value"),
            F.stddev_samp("number").alias("stddev_value"),
        )
        .filter(F.col("n_values") > 0)
    )


def feature_correlations(catalog: Catalog) -> DataFrame:
    """Compute pairwise Pearson correlations of each dataset's numeric features, over records where both are valid.

    The number of feature pairs depends only on the schema. Each record is parsed once and aggregated directly into
    the running moments of its dataset's pairs. The correlation is null if either feature is constant.
    """
    numeric_features = (
        catalog.features().filter(is_numeric()).select("dataset_id", "var_position")
    )
    pair_keys = ["dataset_id", "position_a", "position_b"]
    pairs = checkpoint(
        numeric_features.toDF("dataset_id", "position_a")
        .join(numeric_features.toDF("dataset_id", "position_b"), "dataset_id")
        .filter(F.col("position_a") < F.col("position_b"))
    )
    records = with_computed_columns(
        repartition_if_small(catalog.records, "record_id"),
        numbers=F.transform("cells", parse_number),
    )
    moments = (
        lookup_join(records, pairs, ["dataset_id"], measure=True)
        .selectExpr(
            *pair_keys,
            "get(numbers, position_a - 1) AS a",
            "get(numbers, position_b - 1) AS b",
        )
        .dropna(subset=["a", "b"])
        .groupBy(*pair_keys)
        .agg(
            F.count("*").alias("n_pairs"),
            F.expr("min(a) < max(a) AND min(b) < max(b) AS both_vary"),
            F.expr(
                "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) AS ratio"
            ),
        )
    )
    correlation = F.expr(
        "IF(both_vary AND NOT isnan(ratio), least(1D, greatest(-1D, ratio)), NULL)"
    )
    return pairs.join(moments, pair_keys, "left").select(
        *pair_keys,
        F.zeroifnull("n_pairs").alias("n_pairs"),
        F.when(F.isnotnull("ratio"), correlation).alias("correlation"),
    )
