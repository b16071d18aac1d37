"""Convert each catalogued dataset into its own typed table.

Every dataset has its own schema and so needs its own Spark job. The shared records are first split by dataset in a
single scan, then the jobs run concurrently in bounded batches.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tablework.datasets.catalog import Catalog, Dataset, Variable
from tablework.datasets.files import FILES_SCHEMA, DatasetFiles
from tablework.datasets.importing import register_files
from tablework.session import run_in_parallel, create_scratch_folder
from tablework.sources.tables import BIGINT, DOUBLE, INT, TEXT, build_schema
from tablework.storage.store import Store

_DATASET_BATCH_SIZE = 32

_TABLE_BY_ROLE = {"Feature": "features", "Target": "targets"}
_VALUE_COLUMN_BY_TYPE = {
    "bigint": "integer_value",
    "double": "double_value",
    "string": "text_value",
}

_CELL_SCHEMA = build_schema(
    dataset_id=BIGINT,
    record_id=BIGINT,
    var_position=INT,
    var_role=TEXT,
    column_name=TEXT,
    integer_value=BIGINT,
    double_value=DOUBLE,
    text_value=TEXT,
)
_COLUMN_STATS_SCHEMA = build_schema(
    dataset_id=BIGINT,
    var_position=INT,
    data_type=TEXT,
    n_records=BIGINT,
    n_values=BIGINT,
)


def store_tables(catalog: Catalog, store: Store) -> DataFrame:
    """Write every dataset's ``features_<id>`` and ``targets_<id>`` in one transaction and return the stored cells.

    Each output row has the variable's position, role and column name, and the value in the column for its type.
    """
    with store.transaction() as txn:

        def store_and_unpivot(dataset: Dataset) -> DataFrame:
            dataset_id = dataset.metadata.dataset_id
            cell_dfs = []
            for role, name in _TABLE_BY_ROLE.items():
                table = txn.replace(f"{name}_{dataset_id}", dataset.table(role))
                cell_dfs.append(_unpivot_cells(table, dataset.columns(role)))
            return reduce(DataFrame.union, cell_dfs)

        return _map_datasets(catalog, store_and_unpivot, _CELL_SCHEMA)


def publish(catalog: Catalog, store: Store) -> None:
    """Write each dataset to its own typed Parquet files and register their location in the store's catalog.

    Subsequent reads need no parsing and benefit from column pruning. Values that do not match their type become null.
    """

    def write_dataset(dataset: Dataset) -> DataFrame:
        table = dataset.table()
        location = store.path(
            f"datasets/{dataset.metadata.dataset_id}/{uuid.uuid4().hex}"
        )
        table.write.parquet(location)
        positions = [None, *(variable.position for variable in dataset.columns())]
        files = DatasetFiles("parquet", location, {}, table.schema.json(), 0, positions)
        return store.spark.range(0, 1, numPartitions=1).select(
            files.as_column().alias("files")
        )

    dataset_files = _map_datasets(
        catalog, write_dataset, build_schema(dataset_id=BIGINT, files=FILES_SCHEMA)
    )
    register_files(
        store,
        catalog.entries.drop("files").join(dataset_files, "dataset_id"),
        catalog.variables,
    )


def count_values(catalog: Catalog, role: str | None = None) -> DataFrame:
    """Return ``data_type``, ``n_records`` and the non-null count ``n_values`` for each variable.

    If ``role`` is given, only variables with that role are read.
    """

    def compute_column_stats(dataset: Dataset) -> DataFrame:
        variables = dataset.columns(role)
        rows_sql = ", ".join(
            f"({v.position}, '{v.data_type}', count(*), count(_{i}))"
            for i, v in enumerate(variables)
        )
        row_type = StructType(_COLUMN_STATS_SCHEMA.fields[1:]).simpleString()
        return _rename_by_position(dataset.table(role)).selectExpr(
            f"inline(CAST(array({rows_sql}) AS array<{row_type}>))"
        )

    return _map_datasets(catalog, compute_column_stats, _COLUMN_STATS_SCHEMA)


def _map_datasets(
    catalog: Catalog, func: Callable[[Dataset], DataFrame], schema: StructType
) -> DataFrame:
    """Apply ``func`` to each dataset and union the results, tagged with ``dataset_id``.

    Results are written in batches, so query plan size does not grow with the catalog.
    """
    spark = catalog.entries.sparkSession
    datasets = catalog.datasets()
    scratch_folder = create_scratch_folder(spark, "datasets")

    def process_dataset(dataset: Dataset) -> DataFrame:
        return (
            func(dataset)
            .withColumn("dataset_id", F.lit(dataset.metadata.dataset_id))
            .to(schema)
        )

    while batch := list(islice(datasets, _DATASET_BATCH_SIZE)):
        reduce(
            DataFrame.union, run_in_parallel(spark, process_dataset, batch, threads=8)
        ).write.parquet(scratch_folder, mode="append")
    return spark.read.schema(schema).parquet(scratch_folder)


def _rename_by_position(table: DataFrame) -> DataFrame:
    return table.toDF("record_id", *(f"_{i}" for i in range(len(table.columns) - 1)))


def _unpivot_cells(table: DataFrame, variables: list[Variable]) -> DataFrame:
    def build_values_sql(data_type: str) -> str:
        values = (
            f"_{i}" if variable.data_type == data_type else "NULL"
            for i, variable in enumerate(variables)
        )
        return f"CAST(array({', '.join(values)}) AS array<{data_type}>)"

    metadata = [
        {"var_position": v.position, "var_role": v.role, "column_name": v.name}
        for v in variables
    ]
    labels = F.from_json(
        F.lit(json.dumps(metadata)), ArrayType(StructType(_CELL_SCHEMA.fields[2:5]))
    ).alias("label")
    cells = F.arrays_zip(
        labels,
        *(
            F.expr(build_values_sql(dtype)).alias(name)
            for dtype, name in _VALUE_COLUMN_BY_TYPE.items()
        ),
    )
    return (
        _rename_by_position(table)
        .select("record_id", F.inline(cells))
        .select("*", "label.*")
        .drop("label")
    )
