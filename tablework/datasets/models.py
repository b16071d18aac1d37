"""Classification, regression and clustering models for catalogued datasets, selected by each dataset's task.

Records whose id is divisible by ``HELD_OUT_EVERY`` form the holdout set: they are scored but excluded from training.
Missing or malformed cells are ignored and never cause a record to be dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.datasets.catalog import Catalog, cell, is_numeric
from tablework.functions.numbers import finite_or_null, parse_number
from tablework.operators.clustering import cluster_groups
from tablework.operators.columns import with_computed_columns
from tablework.operators.joins import lookup_join
from tablework.operators.regression import fit_ridge, predict_linear
from tablework.session import checkpoint, materialize, repartition_if_small

HELD_OUT_EVERY = 5

# Target encoding pseudocount: smooth each level as if it had this many extra records at the mean target.
_LEVEL_SMOOTHING = 2
# Cap the distance from a class mean at five standard deviations, so a single outlier cannot dominate the score.
_MAX_SQUARED_DEVIATION = 25

_TERM_KEYS = ["dataset_id", "var_position", "level"]


def _is_held_out() -> Column:
    return F.col("record_id") % HELD_OUT_EVERY == 0


def _get_task_records(catalog: Catalog, task: str) -> DataFrame:
    """Return a task's records with their target. Small inputs are repartitioned, as compute far outweighs read cost."""
    return catalog.with_target(
        catalog.for_task(repartition_if_small(catalog.records, "record_id"), task)
    )


def _explode_features(
    catalog: Catalog, records: DataFrame, features: DataFrame
) -> DataFrame:
    """Return one row per valid cell: numeric values in ``number`` with an empty ``level``, categories in ``level``."""
    cells = with_computed_columns(
        catalog.attach(
            records,
            features.select(
                "dataset_id", "var_position", is_numeric().alias("is_numeric")
            ),
        ),
        number=F.when(F.col("is_numeric"), parse_number(cell())),
        level=F.when(F.col("is_numeric"), "").otherwise(cell()),
    )
    return cells.filter(
        F.isnotnull(finite_or_null(F.col("number"))) | (F.col("level") != "")
    ).drop("cells", "is_numeric")


def classify(catalog: Catalog) -> DataFrame:
    """Return the ``predicted`` and ``actual`` class of each held-out record in every classification dataset.

    Uses naive Bayes with Gaussian likelihoods for numeric features and smoothed counts for categorical ones. Training
    is a grouped aggregation, so one pass fits all datasets. Unlike MLlib's implementation, it can skip missing cells.
    """
    records = _get_task_records(catalog, "Classification")
    features = catalog.features()
    training = records.filter(
        ~_is_held_out() & F.isnotnull("target")
    ).withColumnRenamed("target", "label")
    held_out = records.filter(_is_held_out()).withColumnRenamed("target", "actual")
    class_counts = checkpoint(
        training.groupBy("dataset_id", "label").agg(F.count("*").alias("n_class"))
    )
    likelihoods = checkpoint(
        _estimate_likelihoods(
            _explode_features(catalog, training, features), class_counts
        )
    )

    record_keys = ["record_id", "dataset_id", "actual"]
    log_likelihood = F.expr(
        f"base - IF(number IS NULL, 0, least(pow(number - mean, 2) / variance, {_MAX_SQUARED_DEVIATION}) / 2)"
    )
    by_cell = lookup_join(
        _explode_features(catalog, held_out, features),
        likelihoods,
        _TERM_KEYS,
        measure=True,
    )
    by_class = lookup_join(held_out, class_counts, ["dataset_id"], measure=True)
    # Round the scores so that floating-point summation order does not affect tie-breaking.
    return (
        by_cell.select(*record_keys, "label", log_likelihood.alias("score"))
        .unionByName(
            by_class.select(*record_keys, "label", F.log("n_class").alias("score"))
        )
        .groupBy(*record_keys, "label")
        .agg(F.round(F.sum("score"), 9).alias("score"))
        .groupBy(*record_keys)
        .agg(F.max_by("label", F.struct("score", "label")).alias("predicted"))
    )


def _estimate_likelihoods(
    training_cells: DataFrame, class_counts: DataFrame
) -> DataFrame:
    """Estimate likelihood parameters per term and class, smoothed with one pseudo-record of dataset-wide averages."""
    class_stats = checkpoint(
        training_cells.groupBy(*_TERM_KEYS, "label").agg(
            F.count("*").alias("n"),
            F.avg("number").alias("mean"),
            F.var_pop("number").alias("variance"),
        )
    )
    pooled_stats = class_stats.groupBy(*_TERM_KEYS).agg(
        F.expr("sum(n) AS n_all"),
        F.expr("sum(n * mean) / sum(n) AS mean_all"),
        F.expr("sum(n * variance) / sum(n) AS variance_all"),
    )
    record_counts = class_counts.groupBy("dataset_id").agg(
        F.sum("n_class").alias("n_records")
    )
    return (
        lookup_join(
            pooled_stats, class_counts.join(record_counts, "dataset_id"), ["dataset_id"]
        )
        .join(class_stats, [*_TERM_KEYS, "label"], "left")
        .fillna(0, ["n", "mean", "variance"])
        .selectExpr(
            *_TERM_KEYS,
            "label",
            "(n + n_all / n_records) / (n_class + 1) AS share",
            "(n * mean + mean_all) / (n + 1) AS mean",
            "greatest((n * variance + variance_all) / (n + 1), 1e-18 * (1 + pow(mean_all, 2))) AS variance",
        )
        .withColumn("base", F.expr("IF(level = '', -ln(variance) / 2, ln(share))"))
    )


def with_scaled_features(
    catalog: Catalog, records: DataFrame, sample: DataFrame
) -> DataFrame:
    """Add ``features``: the numeric features in position order, standardised by the mean and variance of ``sample``.

    Missing or non-numeric cells and constant features become 0. A dataset with no numeric features gets ``[0.0]``.
    """
    variable_keys = ["dataset_id", "var_position"]
    numeric_features = catalog.features().filter(is_numeric())
    moments = (
        _explode_features(catalog, sample, numeric_features)
        .groupBy(*variable_keys)
        .agg(
            F.avg("number").alias("mean"),
            F.when(F.min("number") < F.max("number"), F.stddev_pop("number")).alias(
                "scale"
            ),
        )
    )
    layout = F.sort_array(
        F.collect_list(F.struct("var_position", "mean", "scale"))
    ).alias("layout")
    layouts = checkpoint(
        numeric_features.join(moments, variable_keys, "left")
        .groupBy("dataset_id")
        .agg(layout)
    )

    def scale_feature(stats: Column) -> Column:
        number = parse_number(cell(stats["var_position"]))
        return F.zeroifnull(
            finite_or_null(F.try_divide(number - stats["mean"], stats["scale"]))
        )

    with_layout = lookup_join(records, layouts, ["dataset_id"], "left", measure=True)
    features = F.coalesce(F.transform("layout", scale_feature), F.array(F.lit(0.0)))
    return with_layout.withColumn("features", features).drop("layout")


def _with_target_encoding(
    catalog: Catalog, points: DataFrame, is_training: Column
) -> DataFrame:
    """Append each categorical feature's target encoding to ``features``: its level's offset from the mean target.

    All levels are encoded, regardless of cardinality. Encodings are computed out of fold, so a level that is unique
    to one training record cannot leak that record's target.
    """
    categorical = catalog.features().filter(~is_numeric())
    target_means = (
        points.filter(is_training)
        .groupBy("dataset_id")
        .agg(F.avg("target").alias("usual"))
    )
    masked = points.select(
        "record_id",
        "dataset_id",
        "cells",
        F.when(is_training, F.col("target")).alias("target"),
    )
    cells = _explode_features(catalog, masked, categorical).withColumn(
        "fold", F.pmod("record_id", F.lit(HELD_OUT_EVERY))
    )
    by_fold = cells.groupBy(*_TERM_KEYS, "fold").agg(
        F.expr("count(target) AS n"), F.expr("nvl(sum(target), 0) AS total")
    )
    oof_count, oof_sum = (
        F.sum(name).over(Window.partitionBy(*_TERM_KEYS)) - F.col(name)
        for name in ("n", "total")
    )
    effect = (oof_sum - oof_count * F.col("usual")) / (oof_count + _LEVEL_SMOOTHING)
    effects = checkpoint(
        lookup_join(by_fold, target_means, ["dataset_id"]).select(
            *_TERM_KEYS, "fold", effect.alias("effect")
        )
    )

    by_position = F.map_from_entries(
        F.collect_list(F.struct("var_position", "effect"))
    ).alias("effects")
    by_record = (
        lookup_join(cells, effects, [*_TERM_KEYS, "fold"])
        .groupBy("record_id")
        .agg(by_position)
    )
    positions = categorical.groupBy("dataset_id").agg(
        F.sort_array(F.collect_list("var_position")).alias("positions")
    )
    encoded = catalog.attach(points, positions, "left").join(
        by_record, "record_id", "left"
    )
    encodings = F.transform(
        "positions",
        lambda position: F.zeroifnull(F.try_element_at("effects", position)),
    )
    encoded = encoded.withColumn(
        "features", F.concat("features", F.coalesce(encodings, F.array()))
    )
    return encoded.drop("positions", "effects")


def regress(catalog: Catalog) -> DataFrame:
    """Return the ``predicted`` and ``actual`` target of each held-out record in every regression dataset.

    Fits a lightly regularised ridge regression per dataset on its numeric and target-encoded categorical features.
    One pass fits all datasets at once.
    """
    records = _get_task_records(catalog, "Regression").withColumn(
        "target", finite_or_null(parse_number(F.col("target")))
    )
    is_training = ~_is_held_out() & F.isnotnull("target")
    points = _with_target_encoding(
        catalog,
        with_scaled_features(catalog, records, records.filter(is_training)),
        is_training,
    )
    points = materialize(
        points.select("record_id", "dataset_id", "target", "features"), "points"
    )
    weights = checkpoint(fit_ridge(points.filter(is_training), "dataset_id"))
    return lookup_join(
        points.filter(_is_held_out()), weights, ["dataset_id"], measure=True
    ).select(
        "record_id",
        "dataset_id",
        F.col("target").alias("actual"),
        predict_linear().alias("predicted"),
    )


def cluster(catalog: Catalog, k: int = 4) -> DataFrame:
    """Assign each clustering dataset's records to ``k`` clusters using k-means on the scaled numeric features."""
    records = _get_task_records(catalog, "Clustering").drop("target")
    points = materialize(
        with_scaled_features(catalog, records, records).drop("cells"), "points"
    )
    clustered = cluster_groups(points, "dataset_id", k, tolerance=2e-2)
    return clustered.selectExpr("record_id", "dataset_id", "cluster + 1 AS cluster_no")
