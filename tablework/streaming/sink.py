"""Commit each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tablework.session import overridden
from tablework.storage.store import Store, Transaction

BatchWriter = Callable[[DataFrame, int, Transaction], None]

# Keep streaming state in RocksDB instead of on the executor heap. Use when state grows with the input.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_transactional_writer(
    stream_df: DataFrame, store: Store, write_batch: BatchWriter, mode: str = "append"
) -> DataStreamWriter:
    """Build a stream writer that calls ``write_batch`` with each micro-batch, its id and a transaction.

    The batch id is committed atomically with the tables, which makes writes idempotent: if Spark replays an interrupted
    batch that was already committed, it is not applied again. The checkpoint is stored alongside the tables.
    """

    def commit_once(batch_df: DataFrame, batch_id: int) -> None:
        if store.batch_id is None or batch_id > store.batch_id:
            with store.transaction(batch_id) as txn:
                write_batch(batch_df, batch_id, txn)
        elif batch_id == store.batch_id:
            # The replayed batch must still run, or Spark would not commit its state store updates.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"The checkpoint in {store.root} is older than its tables (batch {store.batch_id})"
            )

    return (
        build_checkpointed_writer(stream_df, store)
        .outputMode(mode)
        .foreachBatch(commit_once)
    )


def build_checkpointed_writer(stream_df: DataFrame, store: Store) -> DataStreamWriter:
    """Build a stream writer whose checkpoint location is inside ``store``."""
    return stream_df.writeStream.option("checkpointLocation", store.path("checkpoint"))


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, conf: dict[str, str] | None = None
) -> None:
    """Process all available input, then stop. Call ``writer.start()`` instead to keep running."""
    # Cap listing parallelism, or Spark would launch one task per file in a batch just to look up its size.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with overridden(spark, {**listing_conf, **(conf or {})}):
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
