"""Reporting and analytics jobs over the stored invoice lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tablework.operators.columns import cast_columns_to_string
from tablework.retail import customers, recommendations, repurchase, sales
from tablework.sources.tables import read_table


def _read_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_lines")


def stringify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all columns to string for downstream consumers that only accept strings."""
    return cast_columns_to_string(_read_retail_lines(spark, data_dir))


def retail_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, invoice counts and customer counts by month and country."""
    return sales.monthly_sales(_read_retail_lines(spark, data_dir))


def retail_top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank each year's best-selling products, net of returns."""
    return sales.top_products(_read_retail_lines(spark, data_dir), k)


def retail_return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's latest purchase of that product."""
    return sales.match_returns(_read_retail_lines(spark, data_dir))


def retail_product_pairs(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find product pairs that are bought together and compute their lift."""
    return sales.product_pairs(_read_retail_lines(spark, data_dir), min_baskets)


def retail_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) metrics for each customer."""
    return customers.customer_summary(_read_retail_lines(spark, data_dir))


def retail_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention rates for customer cohorts defined by first purchase month."""
    return customers.cohort_retention(_read_retail_lines(spark, data_dir))


def retail_product_recommendations(
    spark: SparkSession, data_dir: str, before: str = "2023-10-01", k: int = 10
) -> DataFrame:
    """Recommend products that each customer has not yet purchased."""
    return recommendations.recommend(
        _read_retail_lines(spark, data_dir), date.fromisoformat(before), k
    )


def retail_repurchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2023-10-01",
    horizon_days: int = 90,
) -> DataFrame:
    """Predict whether each customer will repurchase within ``horizon_days`` after ``cutoff``, to assess churn risk."""
    return repurchase.predict_repurchase(
        _read_retail_lines(spark, data_dir), date.fromisoformat(cutoff), horizon_days
    )
