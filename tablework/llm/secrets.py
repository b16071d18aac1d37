"""Incrementally scan every version of every file for secrets, using a ledger to avoid rescanning the same content.

Each text is identified by its SHA-256 and each rule by a digest of its definition. The ledger records the rule versions
applied to each blob and their findings, so later scans only process new blobs and new or changed rules. Everything runs
as Spark SQL expressions.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.functions.arrays import let
from tablework.operators.joins import can_broadcast, lookup_join
from tablework.session import materialize
from tablework.storage.store import Store


@dataclass(frozen=True)
class Rule:
    """A Java regex that must not match the empty string. Capture ``group`` holds the secret and must end the match.

    Matches are found left to right without overlap. Those with a secret shorter than ``min_length`` are then dropped.
    A finding spans only the secret or, with ``whole_match``, also its matched prefix, such as the variable name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A digest that changes whenever the rule definition changes."""
        # Include whole_match only when set, so ledgers written without that option stay valid.
        definition = astuple(self) if self.whole_match else astuple(self)[:-1]
        return hashlib.sha256(json.dumps(definition).encode()).hexdigest()[:16]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus PEM private keys, GitHub tokens, JSON web tokens and passwords in URLs, with no maximum length.
# No pattern can restart inside a run of characters it has already scanned, which keeps the scan linear.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]*+-----)?",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]*+:([^\s/@]{3,}+)(?=@)", 1),
)


def scan_secrets(
    versions: DataFrame,
    ledger: Store | None = None,
    rules: Sequence[Rule] = RULES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``blob_id`` and ``findings`` to rows that have a ``text`` column and are identified by ``keys``.

    Each finding has ``start`` and ``end`` (0-based code point offsets, end exclusive) and ``kind``. Findings are sorted
    by start, then by rule order. Secret values are never stored. If ``ledger`` is omitted, a new one is created.

    Texts are never truncated, and null text is treated as the empty blob. All rows are preserved, including duplicates
    and rows with null keys. Other columns are kept, but existing ``blob_id`` and ``findings`` columns are overwritten.
    Empty input produces empty output.
    """
    ledger = ledger or Store(versions.sparkSession)
    update_ledger(versions, ledger, rules, keys)
    rank = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )
    current_findings = (
        ledger.read("findings").withColumn("rank", rank).filter("rank > 0")
    )
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "rank", "end", "kind"))
    )
    findings_col = F.transform(
        sorted_findings, lambda finding: finding.dropFields("rank")
    )
    findings_by_blob = current_findings.groupBy("blob_id").agg(
        findings_col.alias("findings")
    )
    hashed = versions.drop("findings").withColumn("blob_id", _blob_id())
    joined = lookup_join(hashed, findings_by_blob, ["blob_id"], "left", measure=True)
    return joined.withColumn("findings", F.coalesce("findings", F.array()))


def update_ledger(
    versions: DataFrame,
    ledger: Store,
    rules: Sequence[Rule] = RULES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan the (blob, rule version) pairs missing from the ledger and return them as ``blob_id``, ``rule_versions``.

    The pairs and their findings are committed atomically, so an interrupted scan is safe to rerun.
    """
    # Scan one representative row per blob. Joining on its key hash too avoids skew from heavily duplicated blobs.
    hashed = versions.select(
        _blob_id().alias("blob_id"), F.xxhash64(*keys).alias("holder"), "text"
    )
    blobs = hashed.groupBy("blob_id").agg(
        F.min("holder").alias("holder"), F.count("*").alias("n_rows")
    )
    unseen = all_versions = F.lit([rule.version for rule in rules]).cast(
        "array<string>"
    )
    if "scanned" in ledger:
        seen = (
            ledger.read("scanned")
            .groupBy("blob_id")
            .agg(F.flatten(F.collect_list("rule_versions")).alias("seen"))
        )
        blobs = blobs.join(seen, "blob_id", "left")
        unseen = F.array_except(unseen, F.coalesce("seen", F.array()))
    blobs = materialize(
        blobs.select("blob_id", "holder", "n_rows", unseen.alias("rule_versions")),
        "blobs",
    )

    # To avoid shuffling the texts, broadcast the smaller of two sets if it fits: the pending blobs, or the exceptions
    # to a plain scan with every rule (duplicated or previously scanned blobs).
    is_pending = F.size("rule_versions") > 0
    is_exception = F.expr(f"n_rows > 1 OR size(rule_versions) < {len(rules)}")
    n_pending, n_exceptions = blobs.agg(
        F.count_if(is_pending), F.count_if(is_exception)
    ).first()
    blob_filter, how = (
        (is_pending, "inner") if n_pending <= n_exceptions else (is_exception, "left")
    )
    if can_broadcast(blobs.filter(blob_filter)):
        joined = hashed.withColumnRenamed("holder", "row").join(
            F.broadcast(blobs.filter(blob_filter)), "blob_id", how
        )
        to_scan = joined.filter("holder IS NULL OR holder = row")
        to_scan = to_scan.withColumn(
            "rule_versions", F.coalesce("rule_versions", all_versions)
        )
    else:
        to_scan = hashed.join(blobs.filter(is_pending), ["blob_id", "holder"])

    with ledger.transaction() as txn:
        txn.append("findings", _locate_findings(to_scan, rules))
        return txn.append(
            "scanned", blobs.filter(is_pending).select("blob_id", "rule_versions")
        )


def redact(text: Column, findings: Column, placeholder: str = "[REDACTED]") -> Column:
    """Replace findings with ``placeholder``, merging any that overlap. Text without findings is unchanged."""
    # With starts and ends sorted independently, each end and the next start bound a gap, or are inverted at an overlap.
    gap_starts = F.array_prepend(F.sort_array(findings["end"]), 0)
    gap_ends = F.array_append(F.sort_array(findings["start"]), F.length(text))

    def extract_gaps(utf32_bytes: Column) -> Column:
        """Slice fixed-width UTF-32 bytes, since each substring of the original text would scan from its start."""

        def extract_gap(start: Column, end: Column) -> Column:
            with_bom = F.concat(
                F.lit(codecs.BOM_UTF32_BE),
                F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
            )
            return F.when(start <= end, F.decode(with_bom, "UTF-32"))

        return F.zip_with(gap_starts, gap_ends, extract_gap)

    redacted = F.array_join(let(F.encode(text, "UTF-32"), extract_gaps), placeholder)
    return F.when(F.size(findings) > 0, redacted).otherwise(text)


def _blob_id() -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256))


def _locate_findings(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute match offsets in linear time from a running sum of match and gap lengths."""
    matches = blobs.select(
        "blob_id", F.inline(F.concat(*map(_matches_with_offsets, rules)))
    ).distinct()
    end = (
        F.sum("advance")
        .over(Window.partitionBy("blob_id", "rule_version").orderBy("number"))
        .cast("int")
    )
    findings = matches.withColumn("end", end).filter("is_long_enough")
    return findings.select(
        "blob_id",
        "rule_version",
        "kind",
        (F.col("end") - F.col("length")).alias("start"),
        "end",
    )


def _matches_with_offsets(rule: Rule) -> Column:
    """Return a blob's matches for a pending rule, each with its end offset relative to the previous match's end."""
    text = F.col("text").cast("string")
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def to_match_struct(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            F.lit(rule.kind).alias("kind"),
            index.alias("number"),
            (F.length(part["gap"]) + F.length(part["whole"])).alias("advance"),
            F.length(part["whole" if rule.whole_match else "secret"]).alias("length"),
            (F.length(part["secret"]) >= rule.min_length).alias("is_long_enough"),
        )

    should_extract = F.array_contains("rule_versions", rule.version) & F.regexp_like(
        text, pattern
    )
    return F.when(should_extract, F.transform(parts, to_match_struct)).otherwise(
        F.array()
    )
