"""Spatial analysis of calls: repeat addresses, a demand grid and hotspot detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tablework.calls.timing import delay, mean_positive_delay
from tablework.functions import clock, geo
from tablework.functions.text import match_key
from tablework.operators.columns import with_computed_columns
from tablework.operators.components import connected_components
from tablework.operators.joins import lookup_join
from tablework.operators.ordered import OrderedRows
from tablework.session import checkpoint

# A cell is 0.002 degrees wide, about 200 metres.
CELLS_PER_DEGREE = 500

# A cell's id is cell_x * _COLUMN_STEP + cell_y, so ids sort by (x, y) and adjacent cells differ by 1 or _COLUMN_STEP.
_COLUMN_STEP = 2**32


def count_repeat_calls(calls: DataFrame, days: int = 30) -> DataFrame:
    """For each call, count prior calls from its address within ``days`` and compute the time since the previous one.

    Address matching ignores case and spacing. Each call emits a +1 delta when received and a -1 delta ``days`` later,
    so the count is a running total and the cost per call stays constant even for heavily skewed addresses.
    """
    keyed = with_computed_columns(
        calls.filter(F.isnotnull("call_number")),
        address_key=match_key("address"),
        second=clock.clock_seconds("received_dttm"),
    )
    events = checkpoint(
        keyed.filter((F.col("address_key") != "") & F.isnotnull("second"))
        .groupBy("call_number", "address_key")
        .agg(F.min("second").alias("second"))
    )
    deltas = (
        events.selectExpr(
            "address_key",
            f"stack(2, second, 1, second + {days * clock.SECONDS_PER_DAY}, -1) AS (second, step)",
        )
        .groupBy("address_key", "second")
        .agg(
            F.sum("step").alias("step"),
            F.max(F.when(F.col("step") > 0, F.col("second"))).alias("visit"),
        )
    )
    running_totals = OrderedRows.of(deltas, ["address_key"], ["second"]).with_preceding(
        totals={"n_prior_calls": "step"}, maxima={"previous": "visit"}
    )
    return lookup_join(
        events,
        running_totals.rows.filter(F.isnotnull("visit")),
        ["address_key", "second"],
    ).select(
        "call_number",
        "address_key",
        clock.to_timestamp("second").alias("received_at"),
        "n_prior_calls",
        (F.col("second") - F.col("previous")).alias("secs_since_previous"),
    )


def filter_valid_locations(df: DataFrame) -> DataFrame:
    """Keep rows whose ``case_location`` is a valid point. Adds ``longitude``, ``latitude`` and raw ``coordinates``."""
    parsed = with_computed_columns(
        df, coordinates=geo.point_coordinates(F.col("case_location"))
    )
    longitude, latitude = (
        F.get("coordinates", axis).try_cast("double") for axis in (0, 1)
    )
    points = with_computed_columns(parsed, longitude=longitude, latitude=latitude)
    return points.filter(geo.is_valid_location(F.col("longitude"), F.col("latitude")))


def location_counts(calls: DataFrame) -> DataFrame:
    """Count rows per valid location. Aggregates first, so each distinct location string is parsed only once."""
    return filter_valid_locations(
        calls.groupBy("case_location").agg(F.count("*").alias("n_responses"))
    )


def _group_by_cell(points: DataFrame, cells_per_degree: int) -> GroupedData:
    x, y = (
        geo.grid_index(F.get("coordinates", axis), cells_per_degree) for axis in (0, 1)
    )
    return points.groupBy(x.alias("cell_x"), y.alias("cell_y"))


def location_grid(
    calls: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return the response count, distinct calls and mean delay for each non-empty grid cell."""
    return _group_by_cell(
        filter_valid_locations(calls).withColumn("delay", delay(calls)),
        cells_per_degree,
    ).agg(
        F.count("*").alias("n_responses"),
        F.count_distinct("call_number").alias("n_calls"),
        mean_positive_delay(),
    )


def find_hotspot_regions(
    calls: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Group edge-adjacent cells with at least the mean response count into connected regions.

    Returns one row per hotspot cell. A region is identified by its cell with the smallest x, then the smallest y.
    """
    locations = location_counts(calls)
    cells = checkpoint(
        _group_by_cell(locations, cells_per_degree).agg(
            F.sum("n_responses").alias("n_responses")
        )
    )
    threshold = cells.agg(
        F.expr("(sum(n_responses) + count(*) - 1) DIV count(*)")
    ).scalar()
    node_id = F.col("cell_x").cast("bigint") * _COLUMN_STEP + F.col("cell_y")
    hotspots = checkpoint(
        cells.filter(F.col("n_responses") >= threshold).withColumn("node", node_id)
    )

    neighbours = F.explode(F.array(F.col("node") + 1, F.col("node") + _COLUMN_STEP))
    edges = hotspots.select(F.col("node").alias("a"), neighbours.alias("b")).join(
        hotspots.selectExpr("node AS b"), "b", "semi"
    )
    labelled = hotspots.join(connected_components(edges), "node", "left")
    members = labelled.withColumn("region", F.coalesce("component", "node"))
    regions = members.groupBy("region").agg(
        F.min("cell_x").alias("region_x"),
        F.min_by("cell_y", "node").alias("region_y"),
        F.count("*").alias("region_cells"),
        F.sum("n_responses").alias("region_responses"),
    )
    return lookup_join(
        members.select("cell_x", "cell_y", "n_responses", "region"), regions, ["region"]
    ).drop("region")
