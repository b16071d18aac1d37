"""Ingest sales lines from zipped workbooks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.operators.joins import lookup_join
from tablework.operators.ranking import most_frequent, latest_per_key
from tablework.retail.sales import line_amount, sales_and_refund_totals
from tablework.session import cached, checkpoint
from tablework.sources.workbooks import (
    download_outcomes,
    failed_downloads,
    read_sheets,
    sheet_rows,
)
from tablework.storage import folds
from tablework.storage.store import Store

# Maps each sales column to its workbook header and data type.
SHEET_COLUMNS = {
    "invoice_no": ("InvoiceNo", "string"),
    "stock_code": ("StockCode", "string"),
    "description": ("Description", "string"),
    "quantity": ("Quantity", "bigint"),
    "invoice_date": ("InvoiceDate", "timestamp"),
    "unit_price": ("UnitPrice", "double"),
    "customer_id": ("CustomerID", "bigint"),
    "country": ("Country", "string"),
}

# A 'bigint' cannot hold fractional quantities, so jobs that sum amounts read the column as 'double' to include them.
MONEY_COLUMNS = {**SHEET_COLUMNS, "quantity": ("Quantity", "double")}


def to_sales_lines(
    sheets: DataFrame, passthrough_cols: Sequence[str] = ("archive_id",)
) -> DataFrame:
    """Flatten decoded sheets into sales lines and add ``sales_amount``. No lines are filtered out."""
    return sheet_rows(sheets, passthrough_cols).withColumn(
        "sales_amount", line_amount()
    )


def build_product_list(lines: DataFrame) -> DataFrame:
    """Return the most frequent ``description`` and the description and line counts for each ``stock_code``.

    Ties resolve to the description that sorts first.
    """
    description_counts = (
        lines.filter(F.isnotnull("stock_code"))
        .groupBy("stock_code", "description")
        .count()
    )
    return description_counts.groupBy("stock_code").agg(
        most_frequent("description", "count").alias("description"),
        F.count("description").alias("n_descriptions"),
        F.sum("count").alias("n_lines"),
    )


def load_sales(downloads: DataFrame, store: Store) -> DataFrame:
    """Overwrite the ``sales`` and ``failed_downloads`` tables, and return the lines of all successful downloads."""
    sheets = read_sheets(downloads, SHEET_COLUMNS, ["archive_id", "url"])
    with cached(sheets), store.transaction() as txn:
        sales = txn.replace("sales", to_sales_lines(sheets))
        txn.replace("failed_downloads", failed_downloads(sheets))
    return sales


def refresh_sales(downloads: DataFrame, store: Store) -> None:
    """Incrementally update the ``sales`` table to hold the lines of each URL's latest successful download.

    The ``downloads`` table records the outcome of every processed download, including failures. Only downloads missing
    from it are decoded, and both tables are updated atomically. Only new lines are written; they replace earlier lines
    for the same URL at read time (merge-on-read).
    """
    if "downloads" in store:
        new_ids = checkpoint(
            downloads.select("archive_id").join(
                store.read("downloads"), "archive_id", "anti"
            )
        )
        min_new_id = new_ids.agg(F.min("archive_id")).first()[0]
        if min_new_id is None:
            return
        # The lower bound is pushed down to the file scan, which skips most previously loaded bodies.
        downloads = lookup_join(
            downloads.filter(F.col("archive_id") >= min_new_id),
            new_ids,
            ["archive_id"],
            "semi",
            measure=True,
        )
    sheets = read_sheets(downloads, MONEY_COLUMNS, ["archive_id", "url", "fetched_at"])
    with cached(sheets), store.transaction() as txn:
        new_outcomes = txn.append("downloads", download_outcomes(sheets))
        latest_downloads = checkpoint(
            _latest_successful_downloads(txn.read("downloads")).join(
                new_outcomes, "archive_id", "semi"
            )
        )
        lines = to_sales_lines(sheets, ["archive_id", "url"])
        lines = lookup_join(
            lines,
            latest_downloads.select("archive_id"),
            ["archive_id"],
            "semi",
            measure=True,
        )
        # Add a tombstone row per URL so that a download with no lines still replaces the earlier lines.
        with_tombstones = lines.unionByName(
            latest_downloads.select("url"), allowMissingColumns=True
        )
        txn.append(
            "sales",
            with_tombstones,
            folds.replace_by_key(["url"], shown="archive_id IS NOT NULL"),
        )


def _latest_successful_downloads(outcomes: DataFrame) -> DataFrame:
    successful = outcomes.filter(F.col("outcome") == "ok").select(
        "url", "archive_id", "fetched_at"
    )
    return latest_per_key(successful, ["url"], ["fetched_at", "archive_id"])


def describe_sales(store: Store) -> DataFrame:
    """Summarize the output of :func:`refresh_sales`: each URL's current download, line count and amount totals."""
    amount_aggs = sales_and_refund_totals(F.col("sales_amount"))
    totals = (
        store.read("sales")
        .groupBy("url")
        .agg(F.count("*").alias("n_lines"), *amount_aggs)
    )
    return (
        _latest_successful_downloads(store.read("downloads"))
        .select("url", "archive_id")
        .join(totals, "url", "left")
        .fillna(0)
    )
