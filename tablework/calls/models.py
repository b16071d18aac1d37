"""Models of the call log. Each is trained on counts aggregated in a single pass over the log, not on raw rows."""

from __future__ import annotations

import logging
import math
from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.calls.places import location_counts
from tablework.calls.timing import (
    SLOW_SECS,
    filter_valid_dates,
    filter_valid_received_times,
    rows_per_day,
)
from tablework.functions import clock
from tablework.functions.text import match_key
from tablework.operators.clustering import fit_kmeans
from tablework.operators.joins import lookup_join
from tablework.operators.ranking import most_frequent
from tablework.session import checkpoint

_WEEKS_PER_YEAR = 365.2425 / 7

# Relative standard deviation of weekly volume around the fitted curve, in excess of Poisson noise, and the standard
# deviations of the zero-mean coefficient priors: the intercept, the annual trend and two pairs of Fourier terms.
_WEEKLY_STDDEV = 0.05
_PRIOR_STDDEVS = (math.inf, 0.05, 0.05, 0.05, 0.025, 0.025)

# Isolated weeks keep a tiny nonzero weight, so they determine the intercept when there is no other data.
_MIN_SUPPORT = 1e-5

# k-means converges when no centre moves by more than this many degrees, about two metres.
_CENTRE_TOLERANCE = 2e-5

# Features of the slow-response model. The dispatch wait is bucketed so that identical rows can be aggregated; a
# missing wait is imputed with a typical value.
_DISPATCH_FEATURES = ("wait", "day_part", "urgency", "vehicle", "area")
_WAIT_STEP_SECS = 10
_TYPICAL_WAIT_SECS = 90
_DAY_PART_SECS = 3 * 3600

# Predictor sets for imputing the call type group, most informative first.
_GROUP_PREDICTORS = (
    ("type", "final_priority"),
    ("type", "priority"),
    ("type",),
    ("final_priority",),
    (),
)

_log = logging.getLogger(__name__)


def find_demand_centres(calls: DataFrame, k: int = 12) -> DataFrame:
    """Cluster demand into ``k`` centres, numbered from west to east, and count the responses nearest to each.

    Each distinct location is one point weighted by its response count, so even the busiest address is a single row. If
    there are at most ``k`` locations, each is its own centre.
    """
    by_location = location_counts(calls).groupBy("longitude", "latitude")
    locations = checkpoint(by_location.agg(F.sum("n_responses").alias("n_responses")))
    centres = (
        _count_nearest(locations, _fit_centres(locations, k))
        if locations.count() > k
        else locations
    )
    ordered = F.sort_array(
        F.collect_list(F.struct("longitude", "latitude", "n_responses"))
    )
    return (
        centres.agg(ordered.alias("all"))
        .select(F.posexplode("all"))
        .selectExpr("pos + 1 AS cluster_no", "col.*")
    )


def _fit_centres(locations: DataFrame, k: int) -> list[list[float]]:
    if k == 1:
        means = (
            f"sum({axis} * n_responses) / sum(n_responses)"
            for axis in ("longitude", "latitude")
        )
        return [list(locations.selectExpr(*means).first())]
    points = locations.withColumn(
        "features", array_to_vector(F.array("longitude", "latitude"))
    )
    model = fit_kmeans(points, k, _CENTRE_TOLERANCE, weight="n_responses")
    return sorted(centre.tolist() for centre in model.clusterCenters())


def _count_nearest(locations: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Sum response counts by nearest centre. Ties go to the centre that sorts first."""
    candidates = ", ".join(
        f"struct(hypot(longitude - {x}D, latitude - {y}D) AS distance, {x}D AS x, {y}D AS y)"
        for x, y in centres
    )
    nearest = locations.selectExpr(
        f"array_min(array({candidates})) AS centre", "n_responses"
    )
    by_centre = nearest.groupBy(
        F.col("centre.x").alias("longitude"), F.col("centre.y").alias("latitude")
    )
    return by_centre.agg(F.sum("n_responses").alias("n_responses"))


def _build_dispatch_features(calls: DataFrame, slow_secs: int) -> DataFrame:
    """Build the features known at dispatch time and the ``is_slow`` label for each response."""
    wait_secs = F.coalesce(
        clock.clock_seconds("dispatch_dttm") - F.col("received"),
        F.lit(_TYPICAL_WAIT_SECS),
    )
    clamped_wait = F.least(F.greatest(wait_secs, F.lit(0)), F.lit(slow_secs))
    second_of_day = F.pmod("received", F.lit(clock.SECONDS_PER_DAY))
    arrivals = filter_valid_received_times(calls).filter(F.col("delay") > 0)
    return arrivals.select(
        "row_id",
        (F.col("delay") > slow_secs).alias("is_slow"),
        F.floor(clamped_wait / _WAIT_STEP_SECS).cast("double").alias("wait"),
        F.floor(second_of_day / _DAY_PART_SECS).cast("string").alias("day_part"),
        F.col("final_priority").cast("string").alias("urgency"),
        F.col("unit_type").alias("vehicle"),
        F.col("neighborhood").alias("area"),
    )


def predict_slow_response_risk(
    calls: DataFrame, first_year: int = 2024, slow_secs: int = SLOW_SECS
) -> DataFrame:
    """Predict the probability that each response from ``first_year`` onward is slow, alongside the actual outcome.

    A logistic regression is trained on dispatch-time features from earlier years. Feature hashing handles missing and
    unseen values.
    """
    is_test = F.col("call_year") >= first_year
    train, test = (
        _build_dispatch_features(filter_valid_dates(calls).filter(period), slow_secs)
        for period in (~is_test, is_test)
    )
    train_counts = checkpoint(
        train.groupBy(
            *_DISPATCH_FEATURES, F.col("is_slow").cast("double").alias("label")
        ).count()
    )
    n_rows = train_counts.agg(F.sum("count")).first()[0]
    if not n_rows:
        return test.select("row_id", "is_slow", F.lit(0.5).alias("slow_probability"))

    hasher = FeatureHasher(
        inputCols=list(_DISPATCH_FEATURES), outputCol="features", numFeatures=1 << 12
    )
    estimator = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=10 / n_rows,
        maxIter=100,
        tol=1e-4,
    )
    model = estimator.fit(hasher.transform(train_counts))
    if model.summary.totalIterations >= estimator.getMaxIter():
        _log.warning(
            "The model of slow responses had not converged after %s iterations",
            estimator.getMaxIter(),
        )
    scored = model.transform(hasher.transform(test))
    return scored.select(
        "row_id", "is_slow", vector_to_array("probability")[1].alias("slow_probability")
    )


def forecast_weekly_volume(
    calls: DataFrame, first_week: date = date(2024, 1, 1), weeks: int = 52
) -> DataFrame:
    """Forecast weekly row counts from ``first_week`` onward, alongside the actual counts.

    A trend and two annual harmonics are fitted to the log-transformed volumes of all earlier weeks, which makes trend
    and seasonality multiplicative and limits the influence of spikes. Priors shrink both towards zero unless the data
    supports them, so the same model works with a few weeks or many years of history.
    """
    daily_counts = rows_per_day(calls).withColumn(
        "week", F.floor(F.datediff("call_day", F.lit(first_week)) / 7)
    )
    # One row per week. Years have four digits, which bounds the size of the broadcast and the window below.
    volumes = checkpoint(
        daily_counts.filter(F.col("week") < weeks)
        .groupBy("week")
        .agg(F.sum("n_rows").alias("actual"))
    )
    years = F.col("week") / _WEEKS_PER_YEAR
    terms = [
        F.lit(1.0),
        years,
        *(
            trig(years * (2 * math.pi * cycles))
            for cycles in (1, 2)
            for trig in (F.sin, F.cos)
        ),
    ]
    coefs = _fit_weekly_model(
        _with_reliability_weights(volumes.filter(F.col("week") < 0)), terms
    )
    future = (
        calls.sparkSession.range(0, weeks, numPartitions=1)
        .toDF("week")
        .join(F.broadcast(volumes), "week", "left")
    )
    return future.select(
        F.date_add(F.lit(first_week), (F.col("week") * 7).cast("int")).alias(
            "week_start"
        ),
        F.zeroifnull("actual").alias("actual"),
        F.greatest(
            F.expm1(sum(coef * term for coef, term in zip(coefs, terms))), F.lit(0.0)
        ).alias("forecast"),
    )


def _with_reliability_weights(volumes: DataFrame) -> DataFrame:
    """Weight each week by how complete its data appears to be, with no time decay.

    The weight drops steeply when the week, or the previous week, has less than half the typical volume. This
    downweights erroneous and default dates, outages, and the log's first week, which is usually incomplete.
    """
    prev_volume = F.sum("actual").over(Window.orderBy("week").rangeBetween(-1, -1))
    with_support = volumes.withColumn(
        "support", F.least("actual", F.zeroifnull(prev_volume))
    )
    median = F.coalesce(
        with_support.agg(F.percentile("actual", 0.5, F.col("support"))).scalar(),
        F.lit(1.0),
    )
    return with_support.withColumn(
        "trust", F.least(2 * F.col("support") / median + _MIN_SUPPORT, F.lit(1.0)) ** 4
    )


def _fit_weekly_model(history: DataFrame, terms: list[Column]) -> list[float]:
    """Build the weighted normal equations in one aggregation and solve them with ridge penalties from the priors."""
    weight = F.col("trust")
    sums = [
        F.array(
            *(F.sum(weight * term * other) for other in [*terms, F.log1p("actual")])
        )
        for term in terms
    ]
    poisson_variance, *equations = history.agg(
        F.sum(weight) / F.sum(weight * F.col("actual")), *sums
    ).first()
    if poisson_variance is None:
        return [0.0] * len(terms)
    penalties = np.diag(
        (poisson_variance + _WEEKLY_STDDEV**2) / np.square(_PRIOR_STDDEVS)
    )
    return np.linalg.solve(
        np.array(equations)[:, :-1] + penalties, np.array(equations)[:, -1]
    ).tolist()


def impute_type_groups(calls: DataFrame, held_out_every: int = 5) -> DataFrame:
    """Predict the call type group for rows where it is missing, and for a holdout set used for evaluation.

    Calls whose number is divisible by ``held_out_every`` are held out. The prediction is the most frequent group among
    training rows that match on the most informative predictors, falling back to coarser predictor sets if none match.
    """
    is_held_out = F.coalesce(F.col("call_number") % held_out_every == 0, F.lit(False))
    examples = calls.withColumns(
        {
            "context": F.struct("call_type", "final_priority", "priority"),
            "taught": F.when(~is_held_out, F.col("call_type_group")),
        }
    )
    predictor_keys = F.array(
        *(
            _predictor_key(level, columns)
            for level, columns in enumerate(_GROUP_PREDICTORS)
        )
    )
    label_counts = checkpoint(
        examples.groupBy("context", "taught")
        .count()
        .select("*", "context.*", match_key("context.call_type").alias("type"))
        .select("context", "taught", "count", F.explode(predictor_keys).alias("clue"))
        .dropna(subset=["clue"])
    )
    rules = (
        label_counts.groupBy("clue", "taught")
        .agg(F.sum("count").alias("count"))
        .groupBy("clue")
        .agg(most_frequent("taught", "count").alias("guess"))
        .dropna()
    )
    best_prediction = F.min_by("guess", "clue.level").alias("predicted_group")
    predictions = checkpoint(
        lookup_join(label_counts, rules, ["clue"])
        .groupBy("context")
        .agg(best_prediction)
    )
    to_predict = examples.filter(F.isnull("taught")).select(
        "row_id", "call_number", "call_type_group", "context"
    )
    return lookup_join(to_predict, predictions, ["context"], "left", measure=True).drop(
        "context"
    )


def _predictor_key(level: int, columns: tuple[str, ...]) -> Column:
    """Build a join key from the fallback level and predictor values, or null if any predictor is null."""
    values = f"CAST(array({', '.join(f'string({name})' for name in columns)}) AS ARRAY<STRING>)"
    all_non_null = " AND ".join(f"{name} IS NOT NULL" for name in columns) or "true"
    return F.expr(
        f"IF({all_non_null}, struct({level} AS level, {values} AS values), NULL)"
    )
