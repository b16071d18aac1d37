"""Jobs that load ZIP archives from the download log into tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablework.retail import deliveries
from tablework.sources import (
    archives,
    download_log,
    sheet_types,
    workbooks,
    zip_members,
)
from tablework.sources.downloads import INLINE_BYTES
from tablework.sources.tables import read_table
from tablework.storage.store import Store


def _read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_archives")


def url_fetch(
    spark: SparkSession, data_dir: str, strict: bool = False, target: str | None = None
) -> DataFrame:
    """Log download attempts, storing each distinct response body once, and write one result per URL to ``downloads``.

    Use ``download_log.with_bodies`` to add the response bodies to that table. Reruns log only new attempts.
    """
    store = Store(spark, target)
    download_log.record_downloads(_read_downloads(spark, data_dir), store)
    deduplicated = download_log.deduplicate_downloads(
        store.read("attempts"), strict=strict
    )
    return store.replace("downloads", deduplicated).drop("sha256")


def zip_explode(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    inline_bytes: int = INLINE_BYTES,
) -> DataFrame:
    """Extract all archive members into the ``files`` table as binary chunks and return file sizes and checksums.

    Archives larger than ``inline_bytes`` are extracted by multiple tasks.
    """
    chunks = zip_members.unpack_downloads(
        _read_downloads(spark, data_dir), inline_bytes
    )
    return archives.summarize_unpacked_files(
        Store(spark, target).replace("files", chunks)
    )


def archive_pick_member(
    spark: SparkSession, data_dir: str, suffix: str = ".xlsx", strict: bool = False
) -> DataFrame:
    """Select the workbook to read from each download, or report why none was selected."""
    selected_members = archives.pick_member(
        _read_downloads(spark, data_dir), suffix, strict=strict
    )
    return selected_members.select("archive_id", "outcome", "n_candidates", "member")


def xlsx_scan(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] | None = None,
    join_strings: bool = False,
) -> DataFrame:
    """Parse each workbook's first sheet into typed cells, optionally selecting ``columns`` by header name."""
    return workbooks.scan_cells(
        _read_downloads(spark, data_dir), columns, join_strings=join_strings
    )


def workbook_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product in the workbooks with its most frequent description, for refreshing a product list.

    Only two columns are parsed, and no task holds a workbook's shared strings table in memory.
    """
    columns = {
        name: deliveries.SHEET_COLUMNS[name] for name in ("stock_code", "description")
    }
    sheets = workbooks.read_sheets(
        _read_downloads(spark, data_dir), columns, join_strings=True
    )
    return deliveries.build_product_list(workbooks.sheet_rows(sheets, []))


def zipped_xlsx_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load all workbooks into the ``rows`` table, inferring column names from headers and types from cell values."""
    store = Store(spark, target)
    sheet_types.load_without_schema(_read_downloads(spark, data_dir), store)
    return store.read("rows")


def infer_column_types(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load workbooks as in ``zipped_xlsx_load`` and return each column's inferred type with supporting statistics."""
    store = Store(spark, target)
    sheet_types.load_without_schema(
        _read_downloads(spark, data_dir), store, types=sheet_types.infer_types
    )
    return store.read("types")


def retail_sales_amount(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write invoice lines and amounts from valid downloads to ``sales`` and record failures in ``failed_downloads``."""
    return deliveries.load_sales(_read_downloads(spark, data_dir), Store(spark, target))


def retail_archive_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the ``sales`` table from each URL's latest valid download and return a summary per URL."""
    store = Store(spark, target)
    deliveries.refresh_sales(_read_downloads(spark, data_dir), store)
    return deliveries.describe_sales(store)
