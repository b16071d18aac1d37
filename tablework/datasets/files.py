"""External typed files referenced by a dataset's catalog entry."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from tablework.sources.tables import INT, TEXT, build_schema

FILES_SCHEMA = build_schema(
    format=TEXT,
    location=TEXT,
    options=MapType(TEXT, TEXT),
    schema=TEXT,
    id_place=INT,
    positions=ArrayType(INT),
)


@dataclass(frozen=True)
class DatasetFiles:
    """Location and read options for a dataset's files. ``schema`` is stored as JSON to avoid schema inference.

    ``positions`` maps each file column to its variable position. ``id_place`` is the 0-based index of the record ID
    column, which is optional for Parquet files.
    """

    format: str
    location: str
    options: dict[str, str]
    schema: str
    id_place: int | None
    positions: list[int | None]

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read ``record_id`` and each variable as ``_<position>``. Spark prunes unused columns.

        Without an ID column, the record ID is a hash of the file path plus the row index. The probability of an ID
        collision between two files is roughly their combined row count divided by 2^62.
        """
        schema = StructType.fromJson(json.loads(self.schema))
        df = spark.read.load(self.location, self.format, schema, **self.options)
        # Select columns by index, because Spark treats some names as equal even when their lowercase forms differ.
        generated_id = F.shiftrightunsigned(
            F.xxhash64("_metadata.file_path"), 2
        ) + F.col("_metadata.row_index")
        df = df.select("*", generated_id) if self.id_place is None else df
        df = df.toDF(*(f"place_{index}" for index in range(len(df.columns))))
        record_id = F.col(
            f"place_{len(schema) if self.id_place is None else self.id_place}"
        ).cast("bigint")
        column_mapping = [
            (index, position)
            for index, position in enumerate(self.positions)
            if position is not None
        ]
        return df.select(
            record_id.alias("record_id"),
            *(F.col(f"place_{i}").alias(f"_{pos}") for i, pos in column_mapping),
        )

    def as_column(self) -> Column:
        """Return a struct expression for the ``files`` column of a catalog entry."""
        return F.from_json(F.lit(json.dumps(asdict(self))), FILES_SCHEMA)
