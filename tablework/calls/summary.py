"""Response metrics per year and neighborhood, maintained incrementally as exports upsert responses.

The store holds the response fields that the metrics need and a delay histogram for each group. An update retracts
the response's old values from the histogram and adds the new ones, so even the maximum delay can be retracted
without rescanning the call log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.calls import exports, timing
from tablework.operators.joins import lookup_join
from tablework.storage import folds
from tablework.storage.store import Store, Transaction

_GROUP_KEYS = ["call_year", "neighborhood"]


def refresh_summary(
    calls: DataFrame, export_lines: DataFrame, store: Store
) -> DataFrame:
    """Initialize the ``figures`` table from ``calls`` if needed, apply new exports and return the updated table."""
    if "figures" not in store:
        with store.transaction() as txn:
            responses = txn.append(
                "responses",
                exports.with_merge_metadata(_select_response_facts(calls)),
                exports.UPSERT_BY_ROW_ID,
            )
            _apply_histogram_deltas(txn, responses.withColumn("n", F.lit(1)))
    with store.transaction() as txn:
        if (
            valid_rows := exports.ingest_new_exports(export_lines, store, txn)
        ) is not None:
            existing = store.read("responses")
            pending = exports.get_pending_changes(
                existing, _select_response_facts(valid_rows, *exports.VERSION_COLUMNS)
            )
            upserted = txn.append("responses", pending, exports.UPSERT_BY_ROW_ID)
            retracted = lookup_join(
                existing, upserted.select("row_id"), ["row_id"], "semi", measure=True
            )
            _apply_histogram_deltas(
                txn,
                upserted.withColumn("n", F.lit(1)).unionByName(
                    retracted.withColumn("n", F.lit(-1))
                ),
            )
    return store.read("figures")


def _select_response_facts(calls: DataFrame, *extra_cols: str) -> DataFrame:
    year = F.year(timing.call_day(calls))
    delay = timing.delay(calls)
    return calls.select(
        "row_id",
        year.alias("call_year"),
        "neighborhood",
        delay.alias("delay"),
        *extra_cols,
    )


def _apply_histogram_deltas(txn: Transaction, responses: DataFrame) -> None:
    """Add each response's ``n`` (1 or -1) to the delay histogram, then recompute the metrics from the histogram."""
    deltas = responses.groupBy(*_GROUP_KEYS, "delay").agg(F.sum("n").alias("n"))
    txn.append(
        "delays", deltas, folds.sum_by_key([*_GROUP_KEYS, "delay"], shown="n != 0")
    )
    metrics = (
        txn.read("delays")
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.expr("sum(n) AS n_responses"),
            F.expr(f"sum(IF(delay > {timing.SLOW_SECS}, n, 0)) AS n_slow"),
            F.expr(
                "sum(IF(delay > 0, double(delay) * n, NULL)) / sum(IF(delay > 0, n, NULL)) AS avg_delay_secs"
            ),
            F.expr("max(IF(delay > 0, delay, NULL)) AS max_delay_secs"),
        )
    )
    txn.replace("figures", metrics)
