"""Customer spend and retention metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablework.operators.quantiles import with_quantile_bucket
from tablework.retail.sales import line_amount, month_start
from tablework.session import checkpoint


def filter_purchases(lines: DataFrame) -> DataFrame:
    """Return invoice lines with a non-null customer ID, a non-null invoice date and a positive quantity."""
    return lines.filter(
        F.isnotnull("customer_id")
        & F.isnotnull("invoice_date")
        & (F.col("quantity") > 0)
    )


def customer_summary(lines: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency and spend (RFM) as of the latest invoice date in ``lines``."""
    customer_metrics = checkpoint(
        filter_purchases(lines)
        .groupBy("customer_id")
        .agg(
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
            F.count_distinct("invoice_no").alias("n_invoices"),
            F.round(F.zeroifnull(F.sum(line_amount())), 2).alias("spend"),
        )
    )
    as_of_date = lines.agg(F.max("invoice_date").cast("date")).scalar()
    return with_quantile_bucket(customer_metrics, "spend", 5, "spend_quintile").select(
        "customer_id",
        "first_purchase",
        "last_purchase",
        "n_invoices",
        F.datediff(as_of_date, F.col("last_purchase").cast("date")).alias(
            "recency_days"
        ),
        "spend",
        "spend_quintile",
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention rates for customer cohorts defined by first purchase month.

    Purchases are first deduplicated by customer and month, so each window partition has at most one row per month.
    """
    customer_months = (
        filter_purchases(lines)
        .select("customer_id", month_start().alias("month"))
        .distinct()
    )
    months_since = F.expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    active_counts = (
        customer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("n_active"))
    )
    # Every customer is active in their cohort's first month, so the maximum active count is the cohort size.
    cohort_counts = active_counts.withColumn(
        "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_month"))
    )
    return cohort_counts.withColumn(
        "retention", F.col("n_active") / F.col("cohort_size")
    )
