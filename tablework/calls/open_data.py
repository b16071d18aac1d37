"""Parse and reconcile call log records from the open-data API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.calls.timing import DELAY
from tablework.functions import clock
from tablework.functions.numbers import finite_or_null, parse_integer
from tablework.operators.joins import lookup_join
from tablework.operators.ranking import latest_per_key
from tablework.session import checkpoint
from tablework.sources.json_pages import (
    POSITION_COLUMNS,
    explode_page_records,
    flatten_records,
    deduplicate_pages,
)

RESPONSE_KEYS = (
    "row_id",
    "call_number",
    "call_type",
    "zipcode",
    "received_dttm",
    "on_scene_dttm",
    "case_location",
)


def _get_latest_records(pages: DataFrame) -> DataFrame:
    """Return the latest record per ``row_id``. Pages overlap when the resource changes during pagination."""
    records = (
        explode_page_records(pages)
        .select(*POSITION_COLUMNS, "record.*")
        .filter(F.isnotnull("row_id"))
    )
    return latest_per_key(records, ["row_id"], POSITION_COLUMNS)


def parse_responses(pages: DataFrame) -> DataFrame:
    """Parse deduplicated pages with :data:`RESPONSE_KEYS` into one typed row per response. Invalid values are null."""
    return _get_latest_records(pages).select(*_typed_columns())


def parse_numbered_responses(records: DataFrame) -> DataFrame:
    """Like :func:`parse_responses`, but for numbered records from the live API. Preserves ``record_no``."""
    flattened = flatten_records(records, {key: key for key in RESPONSE_KEYS}).filter(
        F.isnotnull("row_id")
    )
    return latest_per_key(flattened, ["row_id"], ["record_no"]).select(
        *_typed_columns(), "record_no"
    )


def _typed_columns() -> tuple[Column | str, ...]:
    received, on_scene = (
        clock.clock_seconds(name, clock.ISO_FORMAT)
        for name in ("received_dttm", "on_scene_dttm")
    )
    coordinates = F.from_json("case_location", "coordinates ARRAY<STRING>")[
        "coordinates"
    ]
    longitude, latitude = (
        finite_or_null(F.get(coordinates, axis).try_cast("double")) for axis in (0, 1)
    )
    return (
        "row_id",
        parse_integer(F.col("call_number")).alias("call_number"),
        "call_type",
        parse_integer(F.col("zipcode"), "int").alias("zipcode"),
        clock.parse_timestamp("received_dttm", clock.ISO_FORMAT).alias("received_at"),
        clock.parse_timestamp("on_scene_dttm", clock.ISO_FORMAT).alias("on_scene_at"),
        (on_scene - received).alias(DELAY),
        longitude.alias("longitude"),
        latitude.alias("latitude"),
    )


def reconcile(fetches: DataFrame, calls: DataFrame) -> DataFrame:
    """Compare each API record with the ``calls`` table and label it 'missing', 'same' or 'differs'.

    A record is 'same' if any row with its ``row_id`` matches on call type, disposition and arrival time. The
    comparison is null-safe.
    """
    columns = ("call_type", "call_final_disposition", "on_scene_dttm")

    def build_comparison_struct(time_format: tuple[str, int]) -> Column:
        return F.struct(
            *columns[:2],
            clock.parse_timestamp("on_scene_dttm", time_format).alias("on_scene"),
        )

    records = _get_latest_records(deduplicate_pages(fetches, ["row_id", *columns]))
    reported = checkpoint(
        records.select(
            "row_id", build_comparison_struct(clock.ISO_FORMAT).alias("reported")
        )
    )
    joined = lookup_join(
        calls.select("row_id", *columns).dropna(subset=["row_id"]),
        reported,
        ["row_id"],
        measure=True,
    )
    status = F.expr(
        "CASE bool_or(agrees) WHEN true THEN 'same' WHEN false THEN 'differs' ELSE 'missing' END"
    )
    return (
        joined.select(
            "row_id",
            (build_comparison_struct(clock.TIME_FORMAT) == F.col("reported")).alias(
                "agrees"
            ),
        )
        .unionByName(reported.select("row_id"), allowMissingColumns=True)
        .groupBy("row_id")
        .agg(F.count("agrees").alias("n_table_rows"), status.alias("verdict"))
    )
