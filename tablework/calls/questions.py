"""Standard call log queries. Counts refer to rows rather than distinct calls, and string comparisons are exact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablework.calls.timing import (
    DELAY,
    SLOW_SECS,
    filter_arrivals,
    call_day,
    delay,
    filter_by_year,
    rows_per_day,
)
from tablework.operators.columns import with_computed_columns
from tablework.operators.ranking import top_k, value_counts

MEDICAL = "Medical Incident"
DOWNTOWN_ZIPS = (94102, 94103)


def row_count(calls: DataFrame) -> DataFrame:
    """Count the rows."""
    return calls.agg(F.count("*").alias("n_rows"))


def exclude_call_type(calls: DataFrame, call_type: str = MEDICAL) -> DataFrame:
    """Filter out rows whose call type is null or equal to ``call_type``."""
    return calls.filter(F.col("call_type") != call_type)


def call_types(calls: DataFrame) -> DataFrame:
    """Return the distinct non-null call types."""
    return calls.select("call_type").dropna().distinct()


def call_type_count(calls: DataFrame) -> DataFrame:
    """Return the exact number of distinct call types."""
    return calls.agg(F.count_distinct("call_type").alias("n_call_types"))


def slow_delays(calls: DataFrame, slow_secs: int = SLOW_SECS) -> DataFrame:
    """Return all delays greater than ``slow_secs``."""
    return filter_arrivals(calls, slow_secs).select(F.col("delay").alias(DELAY))


def top_call_types(calls: DataFrame, k: int = 10) -> DataFrame:
    """Rank the ``k`` most frequent call types, breaking ties by name in ascending order."""
    return top_k(value_counts(calls, "call_type", "n_calls"), "n_calls", "call_type", k)


def zip_neighborhoods(
    calls: DataFrame, zipcodes: Sequence[int] = DOWNTOWN_ZIPS
) -> DataFrame:
    """Return the distinct neighborhoods in each of the given zip codes, including null neighborhoods."""
    return (
        calls.filter(F.col("zipcode").isin(*zipcodes))
        .select("neighborhood", "zipcode")
        .distinct()
    )


def response_summary(calls: DataFrame) -> DataFrame:
    """Compute the total alarms and the mean, minimum and maximum delay over responses with a positive delay."""
    return filter_arrivals(calls).agg(
        F.sum("num_alarms").alias("sum_num_alarms"),
        F.avg("delay").alias(f"avg_{DELAY}"),
        F.min("delay").alias(f"min_{DELAY}"),
        F.max("delay").alias(f"max_{DELAY}"),
    )


def rows_per_year(calls: DataFrame) -> DataFrame:
    """Count rows per calendar year. Rows with a missing or invalid date are grouped under null."""
    return (
        rows_per_day(calls)
        .groupBy(F.year("call_day").alias("call_year"))
        .agg(F.sum("n_rows").alias("n_calls"))
    )


def call_years(calls: DataFrame) -> DataFrame:
    """Return the distinct years in descending order, followed by null if any date is missing or invalid."""
    return rows_per_year(calls).select("call_year").orderBy(F.desc("call_year"))


def rows_per_week(
    calls: DataFrame, year: int = 2023, *, iso_year: bool = False
) -> DataFrame:
    """Count rows per ISO week number for the given year.

    By default ``year`` is a calendar year, so its first and last days can share a week number. With ``iso_year`` it
    is the ISO week-based year, so each week number maps to exactly one full week.
    """
    year_expr = (
        F.expr("extract(YEAROFWEEK FROM call_day)") if iso_year else F.year("call_day")
    )
    daily_counts = rows_per_day(calls).filter(year_expr == year)
    return daily_counts.groupBy(F.weekofyear("call_day").alias("call_week")).agg(
        F.sum("n_rows").alias("n_calls")
    )


def busiest_weeks(
    calls: DataFrame, year: int = 2023, *, iso_year: bool = False
) -> DataFrame:
    """Return the weekly counts from :func:`rows_per_week`, busiest week first."""
    return rows_per_week(calls, year, iso_year=iso_year).orderBy(
        F.desc("n_calls"), "call_week"
    )


def neighborhood_delay_sample(
    calls: DataFrame, year: int = 2023, n: int = 20
) -> DataFrame:
    """Return a deterministic sample of a year's responses: the ``n`` with the lowest row IDs."""
    responses = filter_by_year(calls, year).select(
        "row_id", "neighborhood", delay(calls).alias(DELAY)
    )
    return (
        responses.orderBy(F.asc_nulls_last("row_id"), "neighborhood", DELAY)
        .limit(n)
        .drop("row_id")
    )


def worst_neighborhoods(calls: DataFrame, year: int = 2018, k: int = 20) -> DataFrame:
    """Rank the ``k`` neighborhoods with the highest mean delay in a year, using only positive delays."""
    responses = filter_arrivals(
        filter_by_year(calls, year).filter(F.isnotnull("neighborhood"))
    )
    mean_delays = responses.groupBy("neighborhood").agg(
        F.avg("delay").alias("avg_delay_secs")
    )
    return top_k(mean_delays, "avg_delay_secs", "neighborhood", k)


def build_report(
    calls: DataFrame, week_year: int = 2023, neighborhood_year: int = 2018
) -> DataFrame:
    """Combine the standard queries into one report with ``question``, ``label`` and ``answer`` columns.

    A single scan pre-aggregates the log into a few thousand groups, from which all metrics are computed.
    """
    parsed_calls = with_computed_columns(calls, day=call_day(calls), delay=delay(calls))
    downtown_zip = F.when(F.col("zipcode").isin(*DOWNTOWN_ZIPS), F.col("zipcode"))
    partial_aggs = parsed_calls.groupBy(
        "call_type",
        F.year("day").alias("year"),
        F.when(F.year("day") == week_year, F.weekofyear("day")).alias("week"),
        downtown_zip.alias("zipcode"),
        F.when(
            F.isnotnull(downtown_zip) | (F.year("day") == neighborhood_year),
            F.col("neighborhood"),
        ).alias("neighborhood"),
    ).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("delay") > SLOW_SECS).alias("n_slow"),
        F.count_if(F.col("delay") > 0).alias("n_arrived"),
        F.expr("sum(IF(delay > 0, num_alarms, NULL)) AS alarms"),
        *(
            F.expr(f"{agg_name}(IF(delay > 0, delay, NULL)) AS {agg_name}_delay")
            for agg_name in ("sum", "min", "max")
        ),
    )
    # Add placeholder groups so the global and per-zip-code metrics are reported even when no rows match.
    placeholders = calls.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit([*DOWNTOWN_ZIPS])).alias("zipcode")
    )
    partial_aggs = partial_aggs.unionByName(
        placeholders, allowMissingColumns=True
    ).fillna(0, ["n", "n_slow"])

    # Each metric is a tuple of (question name, label expression to group by, aggregate expression).
    mean_delay_sql = "sum(sum_delay) / nullif(sum(n_arrived), 0)"
    metrics = [
        ("rows", "'all'", "sum(n)"),
        ("call_types", "'all'", "size(collect_set(call_type))"),
        ("non_medical", "'all'", f"sum(IF(call_type != '{MEDICAL}', n, 0))"),
        ("slow", "'all'", "sum(n_slow)"),
        ("top_type", "call_type", "sum(n)"),
        ("year", "year", "sum(n)"),
        ("week", "week", "sum(n)"),
        ("zip", "zipcode", "size(collect_set(neighborhood))"),
        ("response", "'alarms'", "sum(alarms)"),
        ("response", "'avg'", mean_delay_sql),
        ("response", "'min'", "min(min_delay)"),
        ("response", "'max'", "max(max_delay)"),
        (
            "worst",
            f"IF(year = {int(neighborhood_year)} AND n_arrived > 0, neighborhood, NULL)",
            mean_delay_sql,
        ),
    ]
    labels = F.array(*(F.expr(f"string({label_sql})") for _, label_sql, _ in metrics))
    answer_expr = F.get(
        F.array(*(F.expr(f"double({agg_sql})") for *_, agg_sql in metrics)), "number"
    )
    ranked_answers = (
        partial_aggs.select("*", F.posexplode(labels).alias("number", "label"))
        .filter(F.isnotnull("label"))
        .groupBy("number", "label")
        .agg(answer_expr.alias("answer"))
        .withColumn("question", F.get(F.lit([name for name, *_ in metrics]), "number"))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("number").orderBy(F.desc("answer"), "label")
            ),
        )
    )
    within_rank_limit = F.expr(
        "CASE question WHEN 'top_type' THEN rank <= 10 WHEN 'worst' THEN rank <= 20 ELSE true END"
    )
    return ranked_answers.filter(within_rank_limit).select(
        "question", "label", "answer"
    )
