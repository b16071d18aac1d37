"""Call demand by week, year and neighborhood. Window functions run over aggregated counts, never over raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablework.calls.timing import (
    call_day,
    date_column_name,
    mean_positive_delay,
    filter_valid_received_times,
    rows_per_day,
)
from tablework.operators.columns import with_computed_columns
from tablework.session import checkpoint

_HOURS_PER_WEEK = 168
# The epoch falls on a Thursday, three days into the week.
_FIRST_HOUR_OF_WEEK = 72


def weekly_counts(calls: DataFrame) -> DataFrame:
    """Count rows per Monday-to-Sunday week, omitting empty weeks."""
    daily_counts = rows_per_day(calls).dropna()
    week_start = F.date_sub("call_day", F.weekday("call_day"))
    return daily_counts.groupBy(week_start.alias("week_start")).agg(
        F.sum("n_rows").alias("n_calls")
    )


def iso_week_counts(calls: DataFrame) -> DataFrame:
    """Count rows per ISO week and rank the weeks within each ISO year; ties share a rank."""
    weeks = weekly_counts(calls).select(
        F.expr("extract(YEAROFWEEK FROM week_start)").alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"),
        "week_start",
        "n_calls",
    )
    return weeks.withColumn(
        "rank_in_year",
        F.rank().over(Window.partitionBy("iso_year").orderBy(F.desc("n_calls"))),
    )


def weekday_hour_profile(calls: DataFrame) -> DataFrame:
    """Return response count, distinct calls and mean delay for all 168 hours of the week, including empty hours."""
    hour_of_week = F.pmod(
        F.floor(F.col("received") / 3600) + _FIRST_HOUR_OF_WEEK, F.lit(_HOURS_PER_WEEK)
    )
    hourly_stats = (
        filter_valid_received_times(calls)
        .groupBy(hour_of_week.alias("id"))
        .agg(
            F.count("*").alias("n_responses"),
            F.count_distinct("call_number").alias("n_calls"),
            mean_positive_delay(),
        )
    )
    all_hours = calls.sparkSession.range(0, _HOURS_PER_WEEK, numPartitions=1)
    # Safe to broadcast: both sides have at most one row per hour of the week.
    return all_hours.join(F.broadcast(hourly_stats), "id", "left").selectExpr(
        "CAST(id DIV 24 + 1 AS INT) AS weekday",
        "CAST(id % 24 AS INT) AS hour_of_day",
        "coalesce(n_responses, 0) AS n_responses",
        "coalesce(n_calls, 0) AS n_calls",
        "avg_delay_secs",
    )


def yearly_type_change(calls: DataFrame) -> DataFrame:
    """Return the count, share and year-over-year growth ratio per call type and calendar year."""
    counts = (
        rows_per_day(calls, "call_type")
        .dropna()
        .groupBy("call_type", F.year("call_day").alias("call_year"))
        .agg(F.sum("n_rows").alias("n_calls"))
    )
    prev_year_window = (
        Window.partitionBy("call_type").orderBy("call_year").rangeBetween(-1, -1)
    )
    return counts.withColumns(
        {
            "share_of_year": F.col("n_calls")
            / F.sum("n_calls").over(Window.partitionBy("call_year")),
            "prev_n_calls": F.zeroifnull(F.sum("n_calls").over(prev_year_window)),
        }
    ).withColumn("growth_ratio", F.try_divide("n_calls", "prev_n_calls"))


def flag_daily_spikes(
    calls: DataFrame, trailing_days: int = 28, factor: float = 2
) -> DataFrame:
    """Flag days whose distinct call count exceeds ``factor`` times the trailing mean of the preceding days.

    Days without calls count as zero. The mean is null until ``trailing_days`` days of history are available.
    """
    date_column = date_column_name(calls)
    valid_calls = calls.filter(F.isnotnull("call_number"))
    counts = valid_calls.groupBy(date_column).agg(
        F.count_distinct("call_number").alias("n_calls")
    )
    daily_counts = checkpoint(
        with_computed_columns(counts, call_day=call_day(counts))
        .drop(date_column)
        .dropna()
    )
    # Explode each daily count to its own day and to every day whose trailing window includes it.
    totals = (
        daily_counts.withColumn(
            "lag", F.explode(F.sequence(F.lit(0), F.lit(trailing_days)))
        )
        .groupBy(F.date_add("call_day", "lag").alias("call_day"))
        .agg(
            F.sum(F.when(F.col("lag") == 0, F.col("n_calls"))).alias("n_calls"),
            F.sum(F.when(F.col("lag") > 0, F.col("n_calls")).otherwise(0)).alias(
                "before"
            ),
        )
        .dropna()
    )
    has_history = (
        F.datediff("call_day", daily_counts.agg(F.min("call_day")).scalar())
        >= trailing_days
    )
    return totals.select(
        "call_day",
        "n_calls",
        F.when(has_history, F.col("before") / trailing_days).alias("trailing_mean"),
        (
            has_history & (F.col("n_calls") * trailing_days > F.col("before") * factor)
        ).alias("is_spike"),
    )


def top_types_by_neighborhood(calls: DataFrame, k: int = 3) -> DataFrame:
    """Rank the top ``k`` call types in each neighborhood, with their share of its rows with a non-null call type."""
    counts = (
        calls.select("neighborhood", "call_type")
        .dropna()
        .groupBy("neighborhood", "call_type")
        .count()
    )
    neighborhood_window = Window.partitionBy("neighborhood")
    return counts.select(
        "neighborhood",
        F.row_number()
        .over(neighborhood_window.orderBy(F.desc("count"), "call_type"))
        .alias("type_rank"),
        "call_type",
        F.col("count").alias("n_calls"),
        (F.col("count") / F.sum("count").over(neighborhood_window)).alias("share"),
    ).filter(F.col("type_rank") <= k)
