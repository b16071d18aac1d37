"""Prepare training tokens from raw documents: drop toxic, duplicate and contaminated texts, mask secrets and tokenize.

Each stage takes a Spark session, the previous stage's output and the directory of input tables. All but the last
return the columns of ``documents`` and drop any others. Null and empty texts pass through every stage, long texts are
never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm import (
    decontamination,
    jobs,
    near_duplicates,
    pieces,
    secrets,
    toxicity,
)
from tablework.llm.tables import read_corpus_table
from tablework.operators.joins import lookup_join
from tablework.session import materialize, repartition_if_small

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text has a toxic passage and scores at least 0.5. Handles null and duplicate ids."""
    scored = toxicity.score_toxicity(
        _keyed_texts(docs), jobs.toxicity_model(spark, sf_dir), key="row_key"
    )
    return _drop_rejected(docs, scored.filter("score >= 0.5 AND size(passages) > 0"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, breaking ties by the text that sorts first.

    Rows with a null id or no words are not grouped and are always kept.
    """
    docs = _select_document_columns(docs)
    groups = near_duplicates.near_duplicates(
        repartition_if_small(docs, "doc_id")
    ).filter("doc_id IS NOT NULL")
    id_stats = groups.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    duplicate_ids = materialize(
        id_stats.filter("NOT kept OR n_rows > 1").drop("n_rows"), "duplicates"
    )
    unique_docs = lookup_join(
        docs, duplicate_ids.select("doc_id"), ["doc_id"], "anti", measure=True
    )
    tied_ids = duplicate_ids.filter("kept").select("doc_id")
    if tied_ids.isEmpty():
        return unique_docs
    min_row = F.min(
        F.struct(*(name for name in docs.columns if name != "doc_id"))
    ).alias("least")
    deduplicated = (
        lookup_join(docs, tied_ids, ["doc_id"], "semi", measure=True)
        .groupBy("doc_id")
        .agg(min_row)
    )
    return unique_docs.unionByName(deduplicated.select("doc_id", "least.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a passage from a benchmark item. Handles null and duplicate ids."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _drop_rejected(
        docs,
        decontamination.find_overlaps(_keyed_texts(docs), benchmark, key="row_key"),
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Rows without secrets pass through unchanged.

    Secrets that overlap or start at the same offset share one placeholder. No rows are dropped, and duplicate rows
    are masked identically.
    """
    docs = _select_document_columns(docs)
    masked = secrets.scan_secrets(docs).withColumn(
        "text", secrets.redact(F.col("text"), F.col("findings"))
    )
    if "n_chars" in docs.columns:
        masked = masked.withColumn(
            "n_chars", F.expr("IF(size(findings) > 0, length(text), n_chars)")
        )
    return masked.select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's n-best subword segmentations and whether the best one decodes to the original text.

    Rows are encoded independently, so duplicates are preserved. Tied segmentations are ordered deterministically.
    """
    return pieces.encode_pieces(
        repartition_if_small(_select_document_columns(docs), "doc_id"),
        jobs.piece_vocabulary(),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*(name for name in DOCUMENT_COLUMNS if name in docs.columns))


def _row_key() -> Column:
    """Build a composite key of id and text hash, so rejecting a row does not drop other texts with the same id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return repartition_if_small(_select_document_columns(docs), "doc_id").select(
        _row_key().alias("row_key"), "text"
    )


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected = materialize(rejected.select("row_key").distinct(), "rejected")
    keyed = _select_document_columns(docs).withColumn("row_key", _row_key())
    return lookup_join(keyed, rejected, ["row_key"], "anti", measure=True).drop(
        "row_key"
    )
