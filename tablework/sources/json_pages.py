"""Extract records from the fetch log of a paginated JSON API.

A fetch is *valid* if its status is 200 and its body is a complete JSON array of objects. Only the latest valid fetch of
each page is used. Values remain strings, with nested values as JSON, to avoid type conflicts between pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from tablework.functions.text import make_column_names
from tablework.operators.columns import collect_column_metadata, with_computed_columns
from tablework.session import checkpoint, repartition_if_small
from tablework.sources.downloads import HTTP_OK
from tablework.sources.tables import BOOLEAN, TEXT, build_schema

POSITION_COLUMNS = ("page_offset", "place")

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "damage",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_fetches(fetches: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Parse each fetch's body into a ``records`` column, which is null for invalid fetches.

    Each record is a map of all its keys or, if ``keys`` is given, a struct of those keys, which is cheaper.
    """
    record_type = (
        MapType(TEXT, TEXT)
        if keys is None
        else build_schema(**dict.fromkeys(keys, TEXT))
    )
    # Spark's parser accepts a single object and trailing garbage. Wrapping the body in an envelope makes both errors.
    body = F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    wrapped_body = F.concat(F.lit('{"records":'), body, F.lit(',"closed":true}'))
    envelope_schema = build_schema(
        records=ArrayType(record_type), closed=BOOLEAN, damage=TEXT
    )
    # A body could still inject extra keys into the envelope, but it would then not parse as a single array element.
    is_single_value = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    page = F.from_json(
        F.when(is_single_value, wrapped_body), envelope_schema, _STRICT_JSON_OPTIONS
    )
    is_valid = F.expr(
        "page.closed AND page.damage IS NULL AND forall(page.records, record -> record IS NOT NULL)"
    )
    return (
        with_computed_columns(fetches, page=page)
        .withColumn("records", F.when(is_valid, F.col("page.records")))
        .drop("page")
    )


def deduplicate_pages(
    fetches: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per requested page, with ``n_fetches``, ``last_status`` and ``records``.

    The records come from the latest valid fetch (see :func:`parse_fetches`), and are null if there is none.
    """
    recency = F.struct("fetched_at", "fetch_id")
    by_page = parse_fetches(repartition_if_small(fetches, "fetch_id"), keys).groupBy(
        "page_offset"
    )
    return by_page.agg(
        F.count("*").alias("n_fetches"),
        F.max_by("http_status", recency).alias("last_status"),
        F.max_by("records", F.when(F.isnotnull("records"), recency)).alias("records"),
    )


def missing_pages(pages: DataFrame) -> DataFrame:
    """Return the deduplicated pages that have no valid fetch and must be refetched."""
    return pages.filter(F.isnull("records")).drop("records")


def explode_page_records(pages: DataFrame) -> DataFrame:
    """Explode deduplicated pages into one row per ``record``, with ``page_offset`` and zero-based index ``place``."""
    return pages.select("page_offset", F.posexplode("records").alias("place", "record"))


def take_first_records(
    fetches: DataFrame, limit: int = 2000, pages_first_tried: int = 64
) -> DataFrame:
    """Return the first ``limit`` records of the resource.

    Only the pages with the lowest offsets are parsed. The page count grows eightfold until there are enough records or
    no more pages.
    """
    offsets = fetches.select("page_offset").distinct()
    n_pages = pages_first_tried
    while True:
        n_found, max_offset = (
            offsets.orderBy("page_offset")
            .limit(n_pages)
            .agg(F.count("*"), F.max("page_offset"))
            .first()
        )
        records = explode_page_records(
            deduplicate_pages(fetches.filter(F.col("page_offset") <= max_offset))
        )
        sample = checkpoint(records.orderBy(*POSITION_COLUMNS).limit(limit))
        if n_found < n_pages or sample.count() == limit:
            return sample
        n_pages *= 8


def infer_record_columns(
    records: DataFrame, required: Sequence[str] = ()
) -> dict[str, str]:
    """Map a column name to each distinct record key. The ``required`` keys always come first."""
    key_rows = collect_column_metadata(
        records.select(F.explode(F.map_keys("record")).alias("key")).distinct()
    )
    keys = list(dict.fromkeys([*required, *sorted(row.key for row in key_rows)]))
    return dict(
        zip(make_column_names(keys, taken=records.drop("record").columns), keys)
    )


def flatten_records(records: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Flatten ``record`` into string columns, using the mapping from :func:`infer_record_columns`."""
    value_columns = (F.col("record")[key].alias(name) for name, key in columns.items())
    return records.select(*records.drop("record").columns, *value_columns)
