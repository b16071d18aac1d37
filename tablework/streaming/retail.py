"""Streaming ingestion of downloaded sales workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablework.operators.joins import lookup_join
from tablework.retail.deliveries import MONEY_COLUMNS, to_sales_lines
from tablework.retail.sales import sales_and_refund_totals
from tablework.session import cached, checkpoint
from tablework.sources.downloads import HTTP_OK
from tablework.sources.workbooks import download_outcomes, failed_downloads, read_sheets
from tablework.storage import folds
from tablework.storage.store import Store, Transaction
from tablework.streaming.sink import build_transactional_writer

_DELIVERY_KEYS = ["url", "sha256"]
_COLUMNS = {
    name: MONEY_COLUMNS[name] for name in ("invoice_date", "quantity", "unit_price")
}


def build_daily_sales_writer(downloads_df: DataFrame, store: Store) -> DataStreamWriter:
    """Aggregate new deliveries into ``daily_sales`` and record failures in ``failed_downloads``.

    Deliveries are deduplicated by URL and content hash. The ``deliveries`` table tracks those already processed and is
    committed atomically with the totals, so each is counted once. Duplicates in later batches are dropped before parsing.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int, txn: Transaction) -> None:
        hashed_df = batch_df.withColumn("sha256", F.sha2("body", 256))
        if "deliveries" in store:
            duplicates_df = hashed_df.filter(F.col("http_status") == HTTP_OK).join(
                store.read("deliveries"), _DELIVERY_KEYS, "semi"
            )
            hashed_df = lookup_join(
                hashed_df,
                checkpoint(duplicates_df.select("archive_id")),
                ["archive_id"],
                "anti",
                measure=True,
            )
        with cached(
            read_sheets(hashed_df, _COLUMNS, ["archive_id", *_DELIVERY_KEYS])
        ) as sheets_df:
            txn.append("failed_downloads", failed_downloads(sheets_df))
            successful_df = download_outcomes(sheets_df).filter(
                F.col("outcome") == "ok"
            )
            new_deliveries_df = successful_df.groupBy(*_DELIVERY_KEYS).agg(
                F.min("archive_id").alias("archive_id")
            )
            new_archive_ids_df = txn.append("deliveries", new_deliveries_df).select(
                "archive_id"
            )
            lines_df = lookup_join(
                to_sales_lines(sheets_df), new_archive_ids_df, ["archive_id"], "semi"
            )
            totals_df = (
                lines_df.filter(F.isnotnull("invoice_date"))
                .groupBy(F.col("invoice_date").cast("date").alias("sales_day"))
                .agg(
                    F.count("*").alias("n_lines"),
                    *sales_and_refund_totals(F.col("sales_amount")),
                )
            )
            txn.append("daily_sales", totals_df, folds.sum_by_key(["sales_day"]))

    return build_transactional_writer(downloads_df, store, write_batch)


def daily_sales(store: Store) -> DataFrame:
    """Read the daily sales totals."""
    return store.read("daily_sales")
