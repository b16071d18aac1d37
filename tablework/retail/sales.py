"""Sales totals, best sellers and returns. Sales lines are not deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import finite_or_null
from tablework.operators.cooccurrence import find_frequent_pairs
from tablework.operators.joins import asof_join
from tablework.operators.ranking import most_frequent, top_k_per_group


def line_amount() -> Column:
    """Return quantity times unit price, unrounded, or null if either is null or the price is not finite."""
    return F.col("quantity") * finite_or_null(F.col("unit_price"))


def sales_and_refund_totals(amount: Column) -> list[Column]:
    """Sum sales and refunds separately so that they do not cancel out."""
    return [
        F.sum(F.when(amount > 0, amount).otherwise(0.0)).alias("positive_amount"),
        F.sum(F.when(amount < 0, amount).otherwise(0.0)).alias("negative_amount"),
    ]


def month_start() -> Column:
    """Return the first day of the invoice month."""
    return F.trunc(F.col("invoice_date").cast("date"), "month")


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Count lines, invoices and customers and sum amounts by month and country. Null keys form their own groups."""
    return lines.groupBy(month_start().alias("month_start"), "country").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("invoice_no").alias("n_invoices"),
        F.count_distinct("customer_id").alias("n_customers"),
        *sales_and_refund_totals(line_amount()),
    )


def top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """Rank the top ``k`` products per year by amount net of returns, each with its most frequent description."""
    sales = lines.withColumns(
        {
            "amount": line_amount(),
            "sales_year": F.year(F.col("invoice_date").cast("date")),
        }
    )
    product_totals = (
        sales.filter(
            F.isnotnull("amount")
            & F.isnotnull("stock_code")
            & F.isnotnull("invoice_date")
        )
        .groupBy("sales_year", "stock_code", "description")
        .agg(
            F.count("*").alias("n"),
            F.sum("quantity").alias("quantity"),
            F.sum("amount").alias("amount"),
        )
        .groupBy("sales_year", "stock_code")
        .agg(
            most_frequent("description", "n").alias("description"),
            F.sum("quantity").alias("net_quantity"),
            F.round(F.sum("amount"), 2).alias("net_amount"),
        )
    )
    ranked = top_k_per_group(
        product_totals,
        ["sales_year"],
        [F.desc("net_amount"), "stock_code"],
        k,
        "product_rank",
    )
    return ranked.select(
        "sales_year",
        "product_rank",
        "stock_code",
        "description",
        "net_quantity",
        "net_amount",
    )


def match_returns(lines: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of that product at or before the return time, if any."""
    lines = lines.select(
        "invoice_no", "stock_code", "customer_id", "quantity", "invoice_date"
    )
    returns = lines.filter(F.col("quantity") < 0)
    sales = lines.filter(F.col("quantity") > 0).drop("quantity")
    matched = asof_join(
        returns, sales, ["customer_id", "stock_code"], "invoice_date", name="sale"
    )
    return matched.select(
        *returns.columns,
        F.col("sale.invoice_no").alias("sale_invoice_no"),
        F.col("sale.invoice_date").alias("sale_date"),
        F.datediff(
            F.col("invoice_date").cast("date"), F.col("sale.invoice_date").cast("date")
        ).alias("days_to_return"),
    )


def product_pairs(lines: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs bought together on at least ``min_baskets`` invoices. A ``lift`` of 1 means independence."""
    pairs = find_frequent_pairs(
        lines.filter(F.col("quantity") > 0), "invoice_no", "stock_code", min_baskets
    )
    return pairs.selectExpr(
        "item_a AS stock_code_a",
        "item_b AS stock_code_b",
        "n_together",
        "n_a",
        "n_b",
        "double(n_together) * n_groups / (double(n_a) * n_b) AS lift",
    )
