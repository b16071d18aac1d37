"""Group calls that belong to the same event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.operators.components import connected_components
from tablework.operators.joins import lookup_join
from tablework.session import checkpoint


def group_linked_calls(calls: DataFrame) -> DataFrame:
    """Group calls into connected components by shared incident numbers. The group id is the smallest call number.

    Each call is linked only to the smallest call number in each of its incidents, which yields the same components as
    linking all pairs. Each incident is counted once for its group, through that call.
    """
    pairs = checkpoint(
        calls.filter(F.isnotnull("call_number"))
        .select("call_number", "incident_number")
        .distinct()
    )
    incidents = checkpoint(
        pairs.dropna()
        .groupBy("incident_number")
        .agg(F.min("call_number").alias("first"), F.count("*").alias("n"))
    )
    edges = lookup_join(pairs, incidents.filter(F.col("n") > 1), ["incident_number"])
    labels = connected_components(
        edges.selectExpr("call_number AS a", "first AS b")
    ).toDF("call_number", "group_id")

    counts = pairs.selectExpr("call_number", "0L AS n_first").union(
        incidents.selectExpr("first", "1L")
    )
    members = (
        counts.groupBy("call_number")
        .agg(F.sum("n_first").alias("n_first"))
        .join(labels, "call_number", "left")
    )
    group_stats = (
        members.filter(F.isnotnull("group_id"))
        .groupBy("group_id")
        .agg(F.count("*").alias("n_calls"), F.sum("n_first").alias("n_incidents"))
    )
    # Unlinked calls form singleton groups, which are not included in group_stats.
    assignments = members.withColumn("group_id", F.coalesce("group_id", "call_number"))
    return lookup_join(assignments, group_stats, ["group_id"], "left").select(
        "call_number",
        "group_id",
        F.coalesce("n_calls", F.lit(1)).alias("n_calls"),
        F.coalesce("n_incidents", "n_first").alias("n_incidents"),
    )
