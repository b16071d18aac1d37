"""Validate CSV exports of the call log and merge their corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.operators.joins import lookup_join
from tablework.operators.ordered import OrderedRows
from tablework.operators.ranking import latest_per_key
from tablework.session import checkpoint, materialize
from tablework.sources.csv_files import parse_lines
from tablework.sources.tables import BIGINT, CALL_SCHEMA, TIMESTAMP
from tablework.storage import folds
from tablework.storage.store import Store, Transaction

# Sort key for the versions of a response: the line that sorts last is the latest.
VERSION_COLUMNS = ("exported_at", "export_id", "line_no")

# The columns that corrections usually change.
OUTCOME_COLUMNS = ("call_final_disposition", "on_scene_dttm", "available_dttm")

# An upserted row replaces all earlier rows with the same row_id.
UPSERT_BY_ROW_ID = folds.replace_by_key(["row_id"])


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line and set ``reason`` to its first validation failure, or null if the line is valid."""
    expected_fields = len(CALL_SCHEMA)
    reason = (
        F.when(F.col("n_fields") < expected_fields, "too_few_fields")
        .when(F.col("n_fields") > expected_fields, "too_many_fields")
        .when(F.isnotnull("bad_column"), "bad_value")
        .when(F.isnull("row_id"), "no_row_id")
    )
    return parse_lines(lines, CALL_SCHEMA).withColumn("reason", reason)


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the 35 data columns of each valid line, followed by its version columns."""
    return validated.filter(F.isnull("reason")).select(
        *CALL_SCHEMA.names, *VERSION_COLUMNS
    )


def get_quarantined_lines(validated: DataFrame) -> DataFrame:
    """Return the raw text and failure details of each invalid line."""
    bad_column = F.when(F.col("reason") == "bad_value", F.col("bad_column")).alias(
        "bad_column"
    )
    invalid_lines = validated.filter(F.isnotnull("reason"))
    return invalid_lines.select(
        "export_id", "line_no", "reason", "n_fields", bad_column, "line_text"
    )


def ingest_new_exports(
    lines: DataFrame, store: Store, transaction: Transaction
) -> DataFrame | None:
    """Parse the exports not yet ingested into ``store`` once and return their valid rows (:func:`get_valid_rows`).

    Exports are recorded in the ``exports`` table and invalid lines in ``quarantine``, both within ``transaction``.
    An export that has grown since ingestion counts as new. If a later run finds nothing new, it writes nothing and
    returns None.
    """
    new_exports = lines.groupBy("export_id").agg(F.count("*").alias("n_lines"))
    if "exports" in store:
        new_exports = checkpoint(
            new_exports.join(store.read("exports"), new_exports.columns, "anti")
        )
        if (min_export_id := new_exports.agg(F.min("export_id")).first()[0]) is None:
            return None
        # Predicate pushdown lets the file scan skip most previously ingested lines.
        recent_lines = lines.filter(F.col("export_id") >= min_export_id)
        lines = lookup_join(
            recent_lines,
            new_exports.select("export_id"),
            ["export_id"],
            "semi",
            measure=True,
        )
    validated = validate_lines(lines).withColumn(
        "line_text", F.when(F.isnotnull("reason"), F.col("line_text"))
    )
    validated = materialize(validated, "lines")
    invalid_lines = get_quarantined_lines(validated)
    if "quarantine" in store:
        invalid_lines = invalid_lines.join(
            store.read("quarantine"), ["export_id", "line_no"], "anti"
        )
    transaction.append("quarantine", invalid_lines)
    transaction.append("exports", new_exports, folds.replace_by_key(["export_id"]))
    return get_valid_rows(validated)


def with_merge_metadata(calls: DataFrame) -> DataFrame:
    """Add the metadata columns that track each row's merge action and source line."""
    null_versions = {
        name: F.lit(None).cast(TIMESTAMP if name == "exported_at" else BIGINT)
        for name in VERSION_COLUMNS
    }
    return calls.withColumns({**null_versions, "merge_action": F.lit("kept")})


def get_pending_changes(target: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Return the latest valid row per ``row_id``, if it is missing from ``target`` or newer than the version there.

    ``target`` must have merge metadata. Tracking versions makes merges idempotent and order-independent. A response
    inserted by one export stays 'inserted' when a later export corrects it.
    """
    latest = latest_per_key(valid_rows, ["row_id"], VERSION_COLUMNS)
    stored = (
        lookup_join(target, latest.select("row_id"), ["row_id"], "semi", measure=True)
        .groupBy("row_id")
        .agg(
            F.max(F.struct(*VERSION_COLUMNS)).alias("held"),
            F.bool_and(F.col("merge_action") == "inserted").alias("was_new"),
        )
    )
    action = F.when(F.coalesce("was_new", F.lit(True)), "inserted").otherwise("updated")
    newer = latest.join(stored, "row_id", "left").filter(
        F.isnull("held") | (F.struct(*VERSION_COLUMNS) > F.col("held"))
    )
    return newer.withColumn("merge_action", action).select(*target.columns)


def merge_exports(calls: DataFrame, lines: DataFrame, store: Store) -> None:
    """Upsert new exports into the stored ``calls`` table, initializing it from the ``calls`` argument on the first run.

    The first run writes the full merged table. Later runs write only changed responses, which replace all earlier rows
    with the same ``row_id`` (merge-on-read). All other rows are preserved, including duplicates and null ids.
    """
    with store.transaction() as transaction:
        if (valid_rows := ingest_new_exports(lines, store, transaction)) is None:
            return
        if "calls" in store:
            merged = get_pending_changes(store.read("calls"), valid_rows)
        else:
            target = with_merge_metadata(calls)
            unchanged = lookup_join(
                target,
                valid_rows.select("row_id").distinct(),
                ["row_id"],
                "anti",
                measure=True,
            )
            merged = unchanged.unionByName(get_pending_changes(target, valid_rows))
        transaction.append("calls", merged, UPSERT_BY_ROW_ID)


def build_revision_history(valid_rows: DataFrame) -> DataFrame:
    """Build each response's SCD Type 2 history, starting a new version when any value differs from the previous line.

    Lines are compared by the SHA-256 of their 35 values, so only the digest and the reported columns are shuffled.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*CALL_SCHEMA.names)), 256))
    # Range partitioning reads its input twice, once for sampling. Rereading a checkpoint is far cheaper than reparsing.
    lines = checkpoint(
        valid_rows.select(
            "row_id", *VERSION_COLUMNS, *OUTCOME_COLUMNS, digest.alias("digest")
        )
    )
    numbered = (
        OrderedRows.of(lines, ["row_id"], VERSION_COLUMNS)
        .with_columns(line=F.struct(*VERSION_COLUMNS, "digest"))
        .with_preceding(maxima={"previous": "line"})
        .with_columns(
            opens=(~F.col("digest").eqNullSafe(F.col("previous.digest"))).cast("int")
        )
        .with_preceding(totals={"n_opened": "opens"})
        .rows
    )
    version_no = (F.col("n_opened") + F.col("opens")).cast("int")
    # Each line counts towards its own version. A line that starts a version also sets the previous version's valid_to.
    is_own_version = F.col("back") == 0
    return (
        numbered.withColumn(
            "back",
            F.explode(F.sequence(F.lit(0), F.least("opens", "n_opened").cast("int"))),
        )
        .groupBy("row_id", (version_no - F.col("back")).alias("version_no"))
        .agg(
            F.min(F.when(is_own_version, F.col("exported_at"))).alias("valid_from"),
            F.min(F.when(~is_own_version, F.col("exported_at"))).alias("valid_to"),
            F.count_if(is_own_version).alias("n_lines"),
            *(
                F.max(F.when(is_own_version, F.col(name))).alias(name)
                for name in OUTCOME_COLUMNS
            ),
        )
    )
