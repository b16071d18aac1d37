"""A persistent download log with content-addressed response bodies, keyed by SHA-256.

The ``attempts`` table has one narrow row per request, so queries on the log do not read any bodies. The ``bodies``
table stores successful responses, deduplicated across requests and URLs. Small bodies are stored inline. Large bodies
are stored in files named by digest and referenced by ``body_path``, so they can exceed Spark's value size limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.operators.joins import lookup_join
from tablework.session import checkpoint
from tablework.sources.downloads import INLINE_BYTES, HTTP_OK, Client, fetch_urls
from tablework.sources.staging import write_files
from tablework.sources.tables import BIGINT, BYTES, INT, TEXT, TIMESTAMP, build_schema
from tablework.storage.files import make_folder
from tablework.storage.store import Store, Transaction

_ATTEMPT_SCHEMA = build_schema(
    archive_id=BIGINT,
    url=TEXT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    error=TEXT,
    sha256=TEXT,
    n_bytes=BIGINT,
)
_BODY_SCHEMA = build_schema(sha256=TEXT, body=BYTES, body_path=TEXT)


def fetch_into_log(
    urls: DataFrame,
    store: Store,
    client: Client = Client(),
    inline_bytes: int = INLINE_BYTES,
) -> DataFrame:
    """Download each distinct ``url`` into the log and return the new attempts. Large bodies are not held in memory."""
    downloads = fetch_urls(
        urls.select("url").distinct(), client, store.path("bodies"), inline_bytes
    )
    downloads = downloads.withColumn("archive_id", F.xxhash64("url", "fetched_at"))
    with store.transaction() as txn:
        attempts, new_body_refs = _add_attempts(downloads, txn)
        bodies = downloads.select("archive_id", "body", "body_path")
        txn.append(
            "bodies",
            lookup_join(bodies, new_body_refs, ["archive_id"], measure=True).to(
                _BODY_SCHEMA
            ),
        )
    return attempts


def record_downloads(
    downloads: DataFrame, store: Store, inline_bytes: int = INLINE_BYTES
) -> DataFrame:
    """Log downloads with an inline ``body``, skipping any ``archive_id`` already logged, and return the new attempts.

    A null body on a successful download is stored as empty bytes. Bodies of failed downloads are discarded.
    """
    if "attempts" in store:
        new_ids = checkpoint(
            downloads.select("archive_id").join(
                store.read("attempts"), "archive_id", "anti"
            )
        )
        downloads = lookup_join(
            downloads, new_ids, ["archive_id"], "semi", measure=True
        )
    downloads = downloads.withColumn(
        "body", F.when(F.col("http_status") == HTTP_OK, F.coalesce("body", F.lit(b"")))
    )
    hashed_downloads = downloads.withColumns(
        {"sha256": F.sha2("body", 256), "n_bytes": F.octet_length("body")}
    )

    def join_bodies(body_refs: DataFrame) -> DataFrame:
        return lookup_join(
            downloads.select("archive_id", "body"),
            body_refs,
            ["archive_id"],
            measure=True,
        )

    with store.transaction() as txn:
        attempts, new_body_refs = _add_attempts(hashed_downloads, txn)
        is_large = F.col("n_bytes") > inline_bytes
        path = F.concat(
            F.lit(make_folder(store.spark, store.path("bodies")) + "/"), "sha256"
        )
        if not new_body_refs.filter(is_large).isEmpty():
            write_files(
                join_bodies(new_body_refs.filter(is_large)).select(
                    path.alias("path"), F.col("body").alias("content")
                )
            )
        external_bodies = new_body_refs.filter(is_large).withColumn("body_path", path)
        txn.append(
            "bodies",
            join_bodies(new_body_refs.filter(~is_large))
            .to(_BODY_SCHEMA)
            .union(external_bodies.to(_BODY_SCHEMA)),
        )
    return attempts


def _add_attempts(
    downloads: DataFrame, txn: Transaction
) -> tuple[DataFrame, DataFrame]:
    """Append the attempts and return them, along with one source ``archive_id`` for each body not yet stored."""
    attempts = txn.append("attempts", downloads.to(_ATTEMPT_SCHEMA))
    by_digest = attempts.filter(F.isnotnull("sha256")).groupBy("sha256", "n_bytes")
    new_body_refs = by_digest.agg(F.min("archive_id").alias("archive_id"))
    if "bodies" in txn.tables:
        new_body_refs = new_body_refs.join(txn.read("bodies"), "sha256", "anti")
    return attempts, checkpoint(new_body_refs)


def deduplicate_downloads(attempts: DataFrame, *, strict: bool = False) -> DataFrame:
    """Deduplicate attempts by URL, keeping the latest success, or the latest attempt if none succeeded.

    ``n_bytes`` and ``sha256`` are null for failures. If ``strict``, a URL that never succeeded fails the job instead.
    """
    is_success = F.col("http_status").eqNullSafe(HTTP_OK)
    best_attempt = F.max(
        F.struct(
            is_success.alias("ok"),
            "fetched_at",
            "archive_id",
            "http_status",
            "n_bytes",
            "sha256",
        )
    )
    count_aggs = [
        F.count("*").alias("n_attempts"),
        F.count_if(~is_success).alias("n_failed"),
    ]
    attempt_cols = [
        best_attempt[name].alias(name)
        for name in ("archive_id", "http_status", "ok", "n_bytes", "sha256")
    ]
    deduplicated = attempts.groupBy("url").agg(*count_aggs, *attempt_cols)
    if not strict:
        return deduplicated
    error_message = F.format_string(
        "Download of %s failed with status %s", "url", "http_status"
    )
    return deduplicated.filter(F.isnull(F.assert_true(F.col("ok"), error_message)))


def with_bodies(attempts: DataFrame, store: Store) -> DataFrame:
    """Add ``body`` and ``body_path`` to raw or deduplicated attempts, for use by the archive and workbook readers.

    The bodies are not shuffled unless ``attempts`` is too large to broadcast.
    """
    matched = lookup_join(store.read("bodies"), attempts, ["sha256"], measure=True)
    return attempts.filter(F.isnull("sha256")).unionByName(
        matched, allowMissingColumns=True
    )
