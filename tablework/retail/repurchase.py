"""Predict repurchase probability with a model trained on customer snapshots at earlier cutoffs."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.retail.customers import filter_purchases
from tablework.session import checkpoint, materialize

# All features derive from these columns: days since the last and first purchase, and counts of purchase days.
_HISTORY_COLUMNS = ("recency", "tenure", "n_days", "n_in_horizon", "n_in_four_horizons")

# Weight of the prior, in pseudo-observations labeled from each customer's historical purchase rate.
# Without training data, the prior alone determines the predictions.
_PRIOR_CUSTOMERS = 20


def predict_repurchase(
    lines: DataFrame, cutoff: date, horizon_days: int = 90, n_training_periods: int = 4
) -> DataFrame:
    """Predict the probability that each existing customer purchases again within ``horizon_days`` of ``cutoff``.

    Only customers with a purchase before the cutoff are scored. A logistic regression is trained on the preceding
    ``n_training_periods`` horizons, using purchase history at the start of each as features and whether the customer
    purchased during it as the label. The returned ``bought_again`` is the actual outcome and is never used in training.
    Returns and guest purchases are ignored. Prices and products are not used, so they may be missing.
    """
    if horizon_days < 1:
        raise ValueError("horizon_days must be 1 or more")
    snapshots = materialize(
        _build_customer_snapshots(lines, cutoff, horizon_days, n_training_periods),
        "histories",
    )
    current = snapshots.filter("lesson = 0")
    features = _feature_columns(horizon_days)
    logit = F.lit(0.0)
    if n_customers := current.count():
        observed = snapshots.filter("lesson > 0").select(
            *_HISTORY_COLUMNS, F.col("bought_again").cast("double"), F.lit(1.0)
        )
        prior = current.select(
            *_HISTORY_COLUMNS,
            _baseline_probability(horizon_days),
            F.lit(_PRIOR_CUSTOMERS / n_customers),
        )
        examples = observed.union(prior).toDF(*_HISTORY_COLUMNS, "outcome", "weight")
        training_data = examples.groupBy(*_HISTORY_COLUMNS).agg(
            F.expr("sum(weight * outcome) / sum(weight) AS label"),
            F.expr("sum(weight) AS weight"),
        )
        estimator = GeneralizedLinearRegression(
            family="binomial", weightCol="weight", regParam=1e-3
        )
        model = estimator.fit(
            checkpoint(
                training_data.withColumn(
                    "features", array_to_vector(F.array(*features))
                )
            )
        )
        logit = sum(
            (
                float(coef) * feature
                for coef, feature in zip(model.coefficients, features)
            ),
            F.lit(model.intercept),
        )
    return current.select(
        "customer_id",
        "bought_again",
        (1 / (1 + F.exp(-logit))).alias("repurchase_probability"),
    )


def _build_customer_snapshots(
    lines: DataFrame, cutoff: date, horizon_days: int, n_training_periods: int
) -> DataFrame:
    """Build customer snapshots at the cutoff (``lesson`` 0) and at the start of each training period before it.

    Purchases are first deduplicated by customer and day, so even the largest customer has at most one row per day.
    """
    day_offset = F.datediff(F.col("invoice_date").cast("date"), F.lit(cutoff)).alias(
        "day"
    )
    purchase_days = (
        filter_purchases(lines)
        .select("customer_id", day_offset)
        .filter(F.col("day") < horizon_days)
        .distinct()
    )
    days_ago = -F.col("day") - F.col("lesson") * horizon_days
    return (
        purchase_days.withColumn(
            "lesson", F.explode(F.sequence(F.lit(0), F.lit(n_training_periods)))
        )
        .groupBy("customer_id", "lesson")
        .agg(
            F.min(F.when(days_ago > 0, days_ago)).alias("recency"),
            F.max(days_ago).alias("tenure"),
            F.count_if(days_ago > 0).alias("n_days"),
            F.count_if(days_ago.between(1, horizon_days)).alias("n_in_horizon"),
            F.count_if(days_ago.between(1, 4 * horizon_days)).alias(
                "n_in_four_horizons"
            ),
            F.bool_or(days_ago.between(1 - horizon_days, 0)).alias("bought_again"),
        )
        .filter("n_days > 0")
    )


def _feature_columns(horizon_days: int) -> list[Column]:
    """Return the log-transformed features. The last estimates overdue purchases at the customer's historical rate."""
    recency, tenure, n_days, *recent_counts = map(F.col, _HISTORY_COLUMNS)
    overdue = recency * n_days / (tenure + horizon_days)
    return [
        F.log1p(feature)
        for feature in (
            recency / horizon_days,
            tenure / horizon_days,
            n_days - 1,
            *recent_counts,
            overdue,
        )
    ]


def _baseline_probability(horizon_days: int) -> Column:
    """Return the repurchase probability assuming a constant rate, with a prior of 0.5 purchases per horizon."""
    exposure_days = F.col("tenure") + horizon_days
    return 1 - F.pow(
        exposure_days / (exposure_days + horizon_days), F.col("n_days") - 0.5
    )
