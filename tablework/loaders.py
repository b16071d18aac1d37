"""High-level loaders that read URLs into DataFrames. Downloading and parsing run on the executors.

Loads are all-or-nothing: any failed download raises :class:`LoadError`. To keep the successful downloads and report
the failures, use the lower-level functions in :mod:`tablework.sources`.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablework.functions.text import has_suffix
from tablework.session import materialize, create_scratch_folder
from tablework.sources import (
    json_pages,
    paged,
    remote_files,
    sheet_types,
    transfers,
    workbooks,
    zip_members,
)
from tablework.sources.csv_files import read_csv
from tablework.sources.downloads import Client, LoadError, fetch_urls
from tablework.storage.files import make_folder
from tablework.storage.store import Store

# A single URL, a sequence of URLs, or a DataFrame with a ``url`` column.
Urls = str | Sequence[str] | DataFrame

_MAX_REPORTED_FAILURES = 5


def download_file(
    spark: SparkSession,
    url: str,
    target: str,
    client: Client = Client(),
    part_bytes: int = transfers.PART_BYTES,
    n_parts: int | None = None,
) -> DataFrame:
    """Download a large file to ``target`` with parallel range requests and return a DataFrame of its parts.

    Retrying after a failure fetches only the missing parts, unless the source has changed. Parts are staged next to
    the target, in a folder that Spark's readers ignore.
    """
    folder, name = posixpath.split(target)
    folder = make_folder(spark, folder or ".")
    file_df = spark.range(1).select(
        F.lit(url).alias("url"), F.lit(f"{folder}/{name}").alias("path")
    )
    transfer = transfers.transfer_files(
        file_df, f"{folder}/_{name}-parts", client, part_bytes, n_parts
    )
    _raise_on_failures(
        transfer.files.filter(F.isnotnull("error")).select("url", "error")
    )
    return transfer.parts.drop("path")


def load_csv(
    spark: SparkSession,
    urls: Urls,
    schema: StructType,
    folder: str | None = None,
    client: Client = Client(),
    part_bytes: int = transfers.PART_BYTES,
    **options: str,
) -> DataFrame:
    """Download CSV files of any size to shared storage and read them with ``schema`` and Spark's CSV ``options``.

    If ``folder`` is given, downloads are kept there and an interrupted load resumes from the completed parts. Every
    file in the folder is read, so use a separate folder for each table.
    """
    folder = folder or f"{create_scratch_folder(spark, 'csv')}/files"
    downloads = transfers.copy_urls(
        _build_url_table(spark, urls), folder, client, part_bytes
    )
    _raise_on_failures(downloads.filter(F.isnotnull("error")).select("url", "error"))
    return read_csv(spark, folder, schema, **options)


def load_zipped_csv(
    spark: SparkSession,
    urls: Urls,
    schema: StructType,
    folder: str | None = None,
    client: Client = Client(),
    suffix: str = ".csv",
    members: Column | str = "true",
    in_place: bool = False,
    **options: str,
) -> DataFrame:
    """Like :func:`load_csv`, but read members ending in ``suffix`` (case-insensitive) from ZIP archives of any size.

    ``members`` is an additional filter on the file name column, ``member``. Archives are kept in ``folder``. Each is
    downloaded and extracted in parallel, and unselected members are not read.

    With ``in_place``, unselected members are not downloaded either, provided the server supports range requests. Such
    archives are not persisted, so a rerun starts over, and the Spark job fails if one changes or becomes unavailable
    during the read.
    """
    scratch_dir = create_scratch_folder(spark, "csv")
    urls_df = _build_url_table(spark, urls)
    range_client = client if in_place else None
    pinned = (
        remote_files.pin_urls(urls_df, client)
        if in_place
        else urls_df.selectExpr("url", "string(NULL) path")
    )
    downloads = transfers.copy_urls(
        pinned.filter(F.isnull("path")).drop("path"),
        folder or f"{scratch_dir}/archives",
        client,
    )
    _raise_on_failures(downloads.filter(F.isnotnull("error")).select("url", "error"))
    archives = (
        pinned.dropna()
        .union(downloads.select("url", "path"))
        .withColumn("archive_id", F.xxhash64("url"))
    )
    is_selected = has_suffix(F.col("member"), suffix) & (
        F.expr(members) if isinstance(members, str) else members
    )
    selected_members = zip_members.plan_members(archives, range_client).filter(
        F.isnull("member") | is_selected
    )
    extracted = zip_members.extract_members(
        selected_members, f"{scratch_dir}/files", client=range_client
    )
    files = archives.drop("path").join(extracted, "archive_id", "left")
    reason = F.concat_ws(
        " ", F.coalesce("outcome", F.lit(f"no {suffix} file")), "member"
    )
    _raise_on_failures(
        files.filter(~F.col("outcome").eqNullSafe("ok")).select("url", reason)
    )
    return read_csv(spark, f"{scratch_dir}/files", schema, **options)


def load_records(
    spark: SparkSession,
    url_template: str,
    limit: int | None = 2000,
    page_size: int = 1000,
    client: Client = Client(),
    store: Store | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Load the first ``limit`` records (all if None) of a paginated JSON resource, with one string column per key.

    ``url_template`` must contain ``{offset}`` and ``{limit}`` and request a stable sort order. The first columns are
    the record offset, ``record_no``, and the given ``keys``. With a ``store``, offsets that remain unreadable are
    saved to ``missing_positions`` instead of raising, and later calls fetch only those offsets and new records.
    """
    resource = paged.PagedResource(url_template, page_size, client=client)
    if store:
        paged.mirror_resource(resource, store, limit)
        records = store.read("records").filter(
            F.lit(True) if limit is None else F.col("record_no") < limit
        )
    else:
        pages = paged.scan_pages(
            spark, resource, end=resource.find_end(limit), stop_at_error=True
        )
        pages = materialize(pages, "pages")
        _raise_on_failures(
            paged.missing_positions(pages).select(
                F.format_string("Position %s", "record_no"), "error"
            )
        )
        records = paged.explode_numbered_records(pages)
    return json_pages.flatten_records(
        records, json_pages.infer_record_columns(records, keys)
    )


def load_workbooks(
    spark: SparkSession,
    urls: Urls,
    columns: workbooks.Columns | None = None,
    client: Client = Client(),
    download_first: bool = False,
) -> DataFrame:
    """Union the first sheet of each zipped workbook into one DataFrame, with ``url`` and ``sheet_row`` columns.

    The schema is inferred from the headers and cells, unless ``columns`` maps each name to a header and a type. In
    that case each workbook is parsed by the task that downloads it, and only the result is persisted. For a few very
    large workbooks, ``download_first`` is faster because it lets each be split across tasks.
    """
    metadata_cols = ["url", "sheet_row"]
    urls_df = _build_url_table(spark, urls)

    def materialize_and_validate(parsed_df: DataFrame) -> DataFrame:
        parsed_df = materialize(parsed_df, "sheets")
        _raise_on_failures(
            workbooks.failed_downloads(parsed_df).select(
                "url", F.coalesce("error", "reason")
            )
        )
        return parsed_df

    if columns and not download_first:
        return workbooks.sheet_rows(
            materialize_and_validate(workbooks.fetch_sheets(urls_df, columns, client)),
            metadata_cols,
        )

    urls_with_ids = urls_df.withColumn("archive_id", F.xxhash64("url"))
    downloads = fetch_urls(
        urls_with_ids, client, create_scratch_folder(spark, "bodies")
    )
    n_downloads, n_large = downloads.agg(F.count("*"), F.count("body_path")).first()
    # Empty partitions would overstate the parallelism and prevent large sheets from being split across idle cores.
    downloads = downloads.coalesce(max(n_downloads, 1))
    join_strings = n_large > 0
    if columns:
        sheets = workbooks.read_sheets(
            downloads, columns, ["url", "error"], join_strings=join_strings
        )
        return workbooks.sheet_rows(materialize_and_validate(sheets), metadata_cols)
    summaries = materialize_and_validate(
        sheet_types.summarize_sheets(downloads, ["url", "error"])
    )
    return sheet_types.typed_table(downloads, summaries, metadata_cols, join_strings)


def _build_url_table(spark: SparkSession, urls: Urls) -> DataFrame:
    """Return a DataFrame of distinct URLs."""
    if not isinstance(urls, DataFrame):
        urls = spark.createDataFrame(
            [(url,) for url in ([urls] if isinstance(urls, str) else urls)],
            "url STRING",
        )
    return urls.select("url").distinct()


def _raise_on_failures(failures: DataFrame) -> None:
    """Raise :class:`LoadError` if ``failures`` contains any (source, reason) rows."""
    if examples := failures.take(_MAX_REPORTED_FAILURES):
        raise LoadError("; ".join(f"{source}: {reason}" for source, reason in examples))
