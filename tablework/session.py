"""Spark session helpers and storage for intermediate results that survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tablework.storage.files import make_session_folder

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Timestamp parsing is twice as fast in UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, so very wide projections run faster when split into small ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing each column's call site takes several JVM calls, which adds up for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ROWS_PER_TASK = 250_000

# Target input size per task for sorts and value counts.
TASK_BYTES = 64 << 20


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with skew join optimization enabled. Results do not depend on its time zone or ANSI mode."""
    builder = SparkSession.builder.appName("tablework").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory removed when Python exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="tablework-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory on shared storage that lasts until the application ends."""
    return make_session_folder(
        spark, f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, label: str = "rows", n_rows: int | None = None
) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet for compression, column pruning and size statistics for the planner.

    ``n_rows`` is an approximate upper bound on the row count of a narrow table, used to avoid writing many small files.
    """
    folder = create_scratch_folder(rows.sparkSession, label)
    (rows if n_rows is None else coalesce_by_row_count(rows, n_rows)).write.parquet(
        folder, mode="append"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def coalesce_by_row_count(rows: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce about ``n_rows`` narrow rows to reduce task overhead, targeting at least one partition per core."""
    return rows.coalesce(
        max(rows.sparkSession.sparkContext.defaultParallelism, n_rows // _ROWS_PER_TASK)
    )


def estimate_partition_count(spark: SparkSession, n_bytes: int) -> int:
    """Return a partition count for ``n_bytes``: at most about :data:`TASK_BYTES` each, and at least one per core.

    Spark relies on compressed sizes and a fixed number of shuffle partitions, so its tasks grow with the input.
    """
    return max(spark.sparkContext.defaultParallelism, n_bytes // TASK_BYTES + 1)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across several outputs, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_underpartitioned(rows: DataFrame) -> bool:
    """Return whether ``rows`` has too few partitions and input files to use every core."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = rows.rdd.getNumPartitions()
    # Spark splits even a small file into one partition per core, although a single row group may hold all its rows.
    return (
        n_partitions < 2 * n_cores
        and (len(rows.inputFiles()) or n_partitions) < n_cores
    )


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores to parallelize expensive decoding.

    ``keys`` should uniquely identify the rows. Large inputs are not shuffled.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_cores, *keys) if is_underpartitioned(rows) else rows


def run_in_parallel(
    spark: SparkSession, action: Callable, items: Iterable, threads: int = 4
) -> list:
    """Run ``action`` on each item in a thread pool so that the short stages of its Spark jobs overlap."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
