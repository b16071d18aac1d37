"""Ingest dataset files into a stored catalog for use with :meth:`Catalog.stored`. No declared schema is required.

*Importing* copies the data: variable names come from the CSV header or Parquet schema, and types are inferred from
all values. *Linking* leaves typed files in place and records only how to read them. Both atomically replace any
existing dataset with the same ID, without rewriting other datasets.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StructType,
)

from tablework.datasets.catalog import cell
from tablework.datasets.files import FILES_SCHEMA, DatasetFiles
from tablework.functions.numbers import DECIMAL_PATTERN
from tablework.functions.text import quoted
from tablework.operators.columns import cast_columns_to_string
from tablework.operators.joins import lookup_join
from tablework.session import checkpoint, materialize, estimate_partition_count
from tablework.sources.csv_files import split_fields
from tablework.sources.tables import BIGINT, SCHEMAS, build_schema
from tablework.storage import folds
from tablework.storage.store import Store, Transaction

_VARIABLE_FIELDS = SCHEMAS["dataset_variables"].fields[:5]
_COUNTS_SCHEMA = build_schema(n_records=BIGINT, n_missing=BIGINT, n_distinct=BIGINT)
_STORED_SCHEMAS = {
    **SCHEMAS,
    "dataset_catalog": StructType(
        [*SCHEMAS["dataset_catalog"], *build_schema(files=FILES_SCHEMA)]
    ),
    "dataset_profiles": StructType([*_VARIABLE_FIELDS, *_COUNTS_SCHEMA]),
}

# Per-value overhead in a counts table (excluding the string itself), and the maximum records per pre-aggregation block.
_COUNT_OVERHEAD_BYTES = 64
_RECORDS_PER_BLOCK = 4096


def import_dataset(
    store: Store,
    dataset_id: int,
    name: str,
    location: str,
    file_format: str = "csv",
    target_position: int | None = None,
    task: str | None = None,
) -> None:
    """Import the 'csv' or 'parquet' files at ``location`` as one dataset.

    The variable at the 1-based ``target_position`` is the target and all others are features. Setting ``task``,
    for example to 'Regression', makes the dataset available to the models in :mod:`tablework.datasets.models`.
    """
    id_expr = F.lit(dataset_id).cast("bigint")
    if file_format == "csv":
        import_csv_files(store, location, id_expr, F.lit(name), target_position, task)
    elif file_format == "parquet":
        df = cast_columns_to_string(store.spark.read.parquet(location))
        records = df.select(
            id_expr.alias("dataset_id"),
            F.array(*map(quoted, df.columns)).alias("cells"),
        )
        header = store.spark.range(1).select(
            id_expr.alias("dataset_id"), F.lit(df.columns).alias("cells")
        )
        _register_datasets(store, header, records, F.lit(name), target_position, task)
    else:
        raise ValueError(
            f"A dataset's format is 'csv' or 'parquet', not {file_format!r}"
        )


def link_dataset(
    store: Store,
    dataset_id: int,
    name: str,
    location: str,
    file_format: str = "parquet",
    targets: Collection[str] = (),
    task: str | None = None,
    id_column: str | None = None,
    schema: StructType | None = None,
    **options: str,
) -> None:
    """Register the files at ``location`` as an external dataset, in any format Spark can read with ``options``.

    Each column becomes a variable, typed by ``schema`` or, by default, by Spark's inferred schema. All are features
    except ``targets`` and ``id_column``. The ID column must hold unique integers and is optional only for Parquet.
    """
    if id_column is None and file_format != "parquet":
        raise ValueError(
            f"{file_format} files need an id_column, since their rows have no numbers to align tables by"
        )
    schema = store.spark.read.load(location, file_format, schema, **options).schema
    roles = {
        **dict.fromkeys(targets, "Target"),
        **({} if id_column is None else {id_column: "ID"}),
    }
    if unknown := sorted(roles.keys() - schema.names):
        raise LookupError(f"The files have no such column: {', '.join(unknown)}")
    variable_rows = [
        (
            dataset_id,
            position,
            field.name,
            roles.get(field.name, "Feature"),
            _infer_variable_type(field.dataType),
        )
        for position, field in enumerate(schema, 1)
    ]
    id_index = None if id_column is None else schema.names.index(id_column)
    files = DatasetFiles(
        file_format,
        location,
        options,
        schema.json(),
        id_index,
        list(range(1, len(schema) + 1)),
    )
    entry = store.spark.createDataFrame(
        [(dataset_id, name, task)], "dataset_id LONG, dataset_name STRING, task STRING"
    )
    variables = store.spark.createDataFrame(variable_rows, StructType(_VARIABLE_FIELDS))
    register_files(store, entry.withColumn("files", files.as_column()), variables)


def register_files(store: Store, entries: DataFrame, variables: DataFrame) -> None:
    """Register datasets whose ``entries`` reference external ``files``, replacing all their existing rows in the store."""
    with store.transaction() as txn:
        entries = _replace_dataset_rows(txn, "dataset_catalog", entries, entries)
        _replace_dataset_rows(txn, "dataset_variables", variables, entries)
        for table in ("dataset_records", "dataset_profiles"):
            _replace_dataset_rows(
                txn, table, entries.select("dataset_id").limit(0), entries
            )


def _infer_variable_type(data_type: DataType) -> str:
    type_names = {
        IntegralType: "Integer",
        FractionalType: "Continuous",
        BooleanType: "Binary",
    }
    return next(
        (
            name
            for spark_type, name in type_names.items()
            if isinstance(data_type, spark_type)
        ),
        "Categorical",
    )


def _replace_dataset_rows(
    txn: Transaction, table: str, df: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Replace a table's rows for the given ``datasets`` with ``df``, and return the new rows as stored."""
    schema = _STORED_SCHEMAS[table]
    # Write a tombstone per dataset so its existing rows are replaced even when it has no new rows.
    visible_filter = (
        f"{next(name for name in schema.names if name != 'dataset_id')} IS NOT NULL"
    )
    with_tombstones = df.to(schema).union(datasets.select("dataset_id").to(schema))
    return txn.append(
        table, with_tombstones, folds.replace_by_key(["dataset_id"], visible_filter)
    ).filter(visible_filter)


def import_csv_files(
    store: Store,
    location: str,
    dataset_id: Column,
    name: Column,
    target_position: int | None = None,
    task: str | None = None,
    line_end: str | None = None,
) -> None:
    """Import CSV datasets in one pass. ``dataset_id`` may reference ``_metadata``, and ``name`` may reference that ID.

    Every file must start with a header, and each dataset uses the header of its first file. Blank lines are skipped.
    """
    # The header is the line with the lowest generated ID in a file's first split.
    is_first_split = F.col("_metadata.file_block_start") == 0
    lines = store.spark.read.text(location, lineSep=line_end).select(
        dataset_id.alias("dataset_id"),
        F.when(is_first_split, F.col("_metadata.file_path")).alias("file"),
        F.monotonically_increasing_id().alias("number"),
        "value",
    )
    lines = materialize(lines, "lines")
    header_ids = lines.filter(F.isnotnull("file")).groupBy("dataset_id", "file")
    # Aggregate only the line IDs. Including the text would force Spark to sort all lines.
    header_ids = checkpoint(
        header_ids.agg(F.min("number").alias("number")).select("number")
    )
    headers = lookup_join(lines, header_ids, ["number"], "semi", measure=True)
    headers = headers.groupBy("dataset_id").agg(
        F.min_by("value", "file").alias("value")
    )
    records = lookup_join(lines, header_ids, ["number"], "anti", measure=True).filter(
        F.ltrim("value") != ""
    )
    projection = ["dataset_id", split_fields(F.col("value")).alias("cells")]
    _register_datasets(
        store,
        headers.select(*projection),
        records.select(*projection),
        name,
        target_position,
        task,
    )


def _register_datasets(
    store: Store,
    headers: DataFrame,
    records: DataFrame,
    name: Column,
    target_position: int | None,
    task: str | None,
) -> None:
    headers = checkpoint(headers)
    id_offset = 0
    if "dataset_records" in store:
        id_offset = (
            store.read("dataset_records")
            .agg(F.coalesce(F.max("record_id") + 1, F.lit(0)))
            .first()[0]
        )
    records_with_ids = records.withColumn(
        "record_id", F.monotonically_increasing_id() + id_offset
    )
    entries = headers.select(
        "dataset_id", name.alias("dataset_name"), F.lit(task).alias("task")
    )

    with store.transaction() as txn:
        stored_records = _replace_dataset_rows(
            txn, "dataset_records", records_with_ids, headers
        )
        profile = _replace_dataset_rows(
            txn,
            "dataset_profiles",
            _profile_variables(headers, stored_records, target_position),
            headers,
        )
        _replace_dataset_rows(
            txn,
            "dataset_variables",
            profile.withColumn("missing_values", F.col("n_missing") > 0),
            headers,
        )
        _replace_dataset_rows(txn, "dataset_catalog", entries, headers)


def _profile_variables(
    headers: DataFrame, records: DataFrame, target_position: int | None
) -> DataFrame:
    """Profile each variable and infer its type. Values are counted first, so type checks run once per distinct value."""
    variable_keys = ["dataset_id", "var_position"]
    value_stats = (
        _value_counts(records)
        .groupBy(*variable_keys)
        .agg(
            F.sum("count").alias("n_present"),
            F.count("*").alias("n_distinct"),
            F.bool_and(F.col("value").rlike(r"\A[+-]?[0-9]+\z")).alias("is_integer"),
            F.bool_and(F.col("value").rlike(rf"\A{DECIMAL_PATTERN}\z")).alias(
                "is_number"
            ),
        )
    )
    exploded_headers = headers.select(
        "dataset_id", F.posexplode("cells").alias("place", "header")
    )
    return (
        exploded_headers.withColumn("var_position", F.col("place") + 1)
        .join(value_stats, variable_keys, "left")
        .join(
            records.groupBy("dataset_id").agg(F.count("*").alias("n_records")),
            "dataset_id",
            "left",
        )
        .fillna(0, ["n_present", "n_distinct", "n_records"])
        .selectExpr(
            *variable_keys,
            "IF(header = '', concat('Unnamed: ', place), header) AS var_name",
            f"IF(var_position = {int(target_position or 0)}, 'Target', 'Feature') AS var_role",
            "CASE WHEN is_integer THEN 'Integer' WHEN is_number THEN 'Continuous' WHEN n_distinct = 2 THEN 'Binary' "
            "ELSE 'Categorical' END AS var_type",
            "n_records",
            "n_records - n_present AS n_missing",
            "n_distinct",
        )
    )


def _value_counts(records: DataFrame) -> DataFrame:
    """Return the ``count`` of each non-missing ``value`` per variable, scaling the partition count with data size.

    Counts are pre-aggregated within blocks of adjacent records, so a frequent value shuffles only one row per block.
    """
    record_bytes = F.size("cells").cast(
        "bigint"
    ) * _COUNT_OVERHEAD_BYTES + F.octet_length(F.concat_ws("", "cells"))
    n_records, n_bytes = records.agg(
        F.count("*"), F.zeroifnull(F.sum(record_bytes))
    ).first()
    n_partitions = estimate_partition_count(records.sparkSession, n_bytes)
    keys = ["dataset_id", "var_position", "value"]
    # Use several blocks per partition to reduce skew from hash partitioning.
    block_id = F.expr(
        f"record_id DIV {min(_RECORDS_PER_BLOCK, n_records // (8 * n_partitions) + 1)}"
    )
    repartitioned = records.withColumn("block", block_id).repartition(
        n_partitions, "block"
    )
    cells = repartitioned.withColumn(
        "var_position", F.explode(F.sequence(F.lit(1), F.size("cells")))
    )
    block_counts = (
        cells.withColumn("value", cell())
        .filter(F.isnotnull("value"))
        .groupBy("block", *keys)
        .count()
    )
    return (
        block_counts.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"))
    )
