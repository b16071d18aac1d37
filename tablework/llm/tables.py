"""Read corpus tables and draw bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, such as ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bounded_sample(df: DataFrame, size: int, key: str) -> DataFrame:
    """Return the ``size`` rows with the smallest ``key`` hashes, or all rows if fewer exist. ``key`` must be unique."""
    key_hash = F.pmod(F.xxhash64(key), F.lit(1 << 40))
    # Prefilter by hash so the final sort handles about 2 * size rows regardless of input size.
    candidates = df.filter(key_hash < (1 << 40) * (2 * size + 100) / max(df.count(), 1))
    return candidates.orderBy(key_hash, key).limit(size)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_examples`` documents labelled 0 or 1 in ``labels``.

    Rows with a null ``label`` or ``doc_id`` are ignored, and conflicting labels for a document resolve to 1.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    sampled = bounded_sample(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")),
        max_examples,
        "doc_id",
    )
    return documents.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
