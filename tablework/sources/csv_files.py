"""Read CSV with an explicit schema, from files or from a table of raw lines.

Fields are matched by position and are not trimmed. They may be double-quoted, with ``\\"`` as an escaped quote. Empty,
missing or unparseable fields become null and extra fields are ignored, so no rows are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, StructField, StructType

from tablework.functions.numbers import parse_boolean, parse_integer
from tablework.functions.text import quoted
from tablework.operators.columns import with_computed_columns
from tablework.operators.ranking import top_k_per_group
from tablework.session import repartition_if_small
from tablework.sources.tables import TEXT, file_stream_options

_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"\\]++|\\.)*+"'

# Spark's CSV parser fails the job if a line has more fields than this.
_MAX_FIELDS = 20_480


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    """Read CSV files with a header row, ignoring its names. There is no schema inference, so files are scanned once."""
    return spark.read.options(**options).csv(paths, schema=schema, header=True)


def stream_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream CSV files with a header row as they arrive in ``folder``."""
    reader = spark.readStream.options(**file_stream_options(files_per_batch), **options)
    return reader.csv(folder, schema=schema, header=True)


def read_head(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` lines of a text file, unparsed, in ``line_text``. The rest of the file is not read."""
    return spark.read.text(path).limit(n).toDF("line_text")


def preview_export_lines(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` lines of every export in a table of raw lines, unparsed."""
    return top_k_per_group(lines, ["export_id"], ["line_no"], n).select(
        "export_id", "line_no", "line_text"
    )


def is_data_line() -> Column:
    """Return a predicate that excludes the header and lines that are empty or contain only spaces."""
    return (F.col("line_no") != 1) & (F.ltrim("line_text") != "")


def sanitize_line_text(n_columns: int) -> Column:
    """Return ``line_text``, modified only as needed for Spark's CSV parser to read the first ``n_columns`` fields.

    Lines that could exceed the field limit have their extra fields removed. Lines that could be treated as blank, such
    as a single tab, have an empty field appended.
    """
    text = F.col("line_text")
    prefix_pattern = (
        rf"(?s)\A((?:(?:{_QUOTED_FIELD_PATTERN})?+[^,]*+,){{{n_columns}}}).*"
    )
    truncated = F.when(F.octet_length(text) < _MAX_FIELDS, text).otherwise(
        F.regexp_replace(text, prefix_pattern, "$1")
    )
    return F.when(F.ascii(text) > ord(" "), truncated).otherwise(
        F.concat(truncated, F.lit(","))
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse the data lines in a table of raw lines, adding the columns of ``schema`` and per-line diagnostics.

    ``n_fields`` is the line's field count and ``bad_column`` names the first column that failed to cast. The schema
    may contain string, integer and boolean columns.
    """
    tokenized = with_computed_columns(
        repartition_if_small(lines, "export_id", "line_no").filter(is_data_line()),
        _fields=_parse_fields(len(schema)),
    )
    raw_values = {
        name: F.expr(f"get(_fields, {index})")
        for index, name in enumerate(schema.names)
    }
    typed_values = {
        field.name: _cast_field(raw_values[field.name], field)
        for field in schema
        if field.dataType != TEXT
    }
    cast_failures = [
        F.when(F.isnotnull(raw_values[name]) & F.isnull(quoted(name)), name)
        for name in typed_values
    ]
    unquoted_fields = F.split(
        F.regexp_replace("line_text", _QUOTED_FIELD_PATTERN, ""), ","
    )
    n_fields = F.when(_has_quotes(), F.size(unquoted_fields)).otherwise(
        F.size("_fields")
    )
    return with_computed_columns(tokenized, n_fields=n_fields, **typed_values).select(
        *map(quoted, lines.columns),
        "n_fields",
        *(
            quoted(name) if name in typed_values else raw_values[name].alias(name)
            for name in schema.names
        ),
        F.coalesce(*cast_failures, F.lit(None).cast(TEXT)).alias("bad_column"),
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of strings, with no limit on the field count. Empty fields are empty strings."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"(?s)({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('\\"'), F.lit('"')
        )
        return F.when(
            field.rlike(rf"(?s)\A{_QUOTED_FIELD_PATTERN}\z"), unescaped
        ).otherwise(field)

    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def _has_quotes() -> Column:
    return F.col("line_text").contains('"')


def _parse_fields(n_columns: int) -> Column:
    """Parse at least the first ``n_columns`` fields as strings. Only lines with quotes need the much slower CSV parser."""
    names = [f"_{index}" for index in range(n_columns)]
    record = F.from_csv(
        sanitize_line_text(n_columns), ", ".join(f"{name} STRING" for name in names)
    )
    # Binding the record to a lambda variable prevents Spark from reparsing the line for each field.
    csv_fields = F.transform(
        F.array(record), lambda fields: F.array(*(fields[name] for name in names))
    )[0]
    plain_fields = F.transform(
        F.split("line_text", ","), lambda field: F.when(field != "", field)
    )
    return F.when(_has_quotes(), csv_fields).otherwise(plain_fields)


def _cast_field(text: Column, field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        return parse_integer(text, field.dataType.simpleString())
    if isinstance(field.dataType, BooleanType):
        return parse_boolean(text)
    raise TypeError(
        f"Cannot check column {field.name} of type {field.dataType.simpleString()}"
    )
