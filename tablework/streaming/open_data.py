"""Streams that incrementally ingest records appended to a paginated API."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablework.calls.open_data import parse_numbered_responses
from tablework.sources import paged
from tablework.storage import folds
from tablework.storage.store import Store, Transaction
from tablework.streaming.sink import build_transactional_writer


def build_resource_mirror_writer(
    resource: paged.PagedResource,
    store: Store,
    on_new_records: Callable[[DataFrame, Transaction], None] | None = None,
) -> DataStreamWriter:
    """Keep the :func:`paged.mirror_resource` tables in sync, resuming from their current offset.

    Each batch also retries missing offsets. ``on_new_records`` receives each newly ingested record exactly once, in
    the transaction that stores it, although backfilled records arrive out of order. A stream stopped mid-batch replays
    that batch first; with a self-terminating trigger, newer records are then deferred to the next run.
    """

    def write_batch(pages_df: DataFrame, _batch_id: int, txn: Transaction) -> None:
        records_df = paged.ingest_pages(resource, pages_df, txn, retried=F.lit(True))
        if on_new_records:
            on_new_records(records_df, txn)

    return build_transactional_writer(
        paged.stream_pages(
            store.spark, resource, start=paged.get_mirror_end_offset(store)
        ),
        store,
        write_batch,
    )


def build_reported_responses_writer(
    resource: paged.PagedResource, store: Store
) -> DataStreamWriter:
    """Upsert one typed row per response from the call log API into the ``responses`` table.

    The API corrects a response by republishing it, so the highest offset wins regardless of ingestion order.
    """
    if "records" in store and "responses" not in store:
        raise ValueError(
            f"{store.root} already holds records that were not entered as responses"
        )

    def upsert_responses(records_df: DataFrame, txn: Transaction) -> None:
        txn.append(
            "responses",
            parse_numbered_responses(records_df),
            folds.keep_latest_by_key(["row_id"], ["record_no"]),
        )

    return build_resource_mirror_writer(resource, store, upsert_responses)


def read_reported_responses(store: Store) -> DataFrame:
    """Read the latest version of each response."""
    return store.read("responses").drop("record_no")
