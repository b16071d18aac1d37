"""Column-level DataFrame operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tablework.functions.text import quoted

# Session config that caps the number of columns inferred from data. The default is four times a worksheet's column
# limit. Far beyond that, the names are really data values, and query planning would exhaust driver memory.
MAX_COLUMNS_SETTING = "spark.tablework.maxColumns"
MAX_COLUMNS = 65_536


def with_computed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row, even when used in a filter.

    Predicate pushdown inlines a derived column's expression into every filter that references it, which repeats the
    parsing. Spark does not inline through a generator, so the columns are emitted by a single-row generator.
    """
    aliased_cols = [expr.alias(name) for name, expr in columns.items()]
    return (
        rows.select("*", F.inline(F.array(F.struct(*aliased_cols))))
        if aliased_cols
        else rows
    )


def cast_columns_to_string(rows: DataFrame) -> DataFrame:
    """Cast every column to a nullable string, preserving names and order. NaN becomes null."""

    def build_cast_expr(field) -> str:
        name = quoted(field.name)
        value = (
            f"nanvl({name}, NULL)"
            if isinstance(field.dataType, (DoubleType, FloatType))
            else name
        )
        return f"try_cast({value} AS STRING) AS {name}"

    return rows.selectExpr(*map(build_cast_expr, rows.schema))


def collect_column_metadata(metadata_df: DataFrame) -> list:
    """Collect one metadata row per output column, raising ``ValueError`` if the column limit is exceeded."""
    max_columns = int(
        metadata_df.sparkSession.conf.get(MAX_COLUMNS_SETTING, str(MAX_COLUMNS))
    )
    columns = metadata_df.limit(max_columns + 1).collect()
    if len(columns) > max_columns:
        raise ValueError(
            f"The data names more than {max_columns} columns; use the long form or raise {MAX_COLUMNS_SETTING}"
        )
    return columns
