"""Look up datasets and expose their records as typed tables.

A dataset's records are stored either as arrays of string cells in a table shared by all datasets, or in external
typed files referenced by its catalog entry. Only the requested columns are read from external files.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tablework.datasets.files import DatasetFiles
from tablework.functions.numbers import (
    finite_or_null,
    parse_integer,
    parse_number,
    format_plain_decimal,
)
from tablework.functions.text import deduplicate_names
from tablework.operators.columns import collect_column_metadata
from tablework.operators.joins import can_broadcast, lookup_join
from tablework.sources.tables import TEXT, read_table
from tablework.storage.store import Store

NUMERIC_TYPES = ("Continuous", "Integer")
MISSING_MARKERS = ("", "?")

_TABLES = ("dataset_catalog", "dataset_variables", "dataset_records")

_log = logging.getLogger(__name__)


def cell(position: Column | str = "var_position") -> Column:
    """Return the cell at a 1-based position, or null if it is absent or a missing-value marker."""
    return _null_if_missing(
        F.get("cells", (F.col(position) if isinstance(position, str) else position) - 1)
    )


def is_numeric() -> Column:
    """Check whether a variable's declared type is numeric."""
    return F.coalesce(F.col("var_type").isin(*NUMERIC_TYPES), F.lit(False))


def _null_if_missing(text: Column) -> Column:
    return F.when(~text.isin(*MISSING_MARKERS), text)


class Variable(NamedTuple):
    """Column metadata for a variable. The lowercased ``name`` is unique within its dataset."""

    position: int
    name: str
    role: str
    data_type: str


@dataclass(frozen=True)
class Catalog:
    """The three catalog tables: dataset entries, variables, and the records of datasets without external files."""

    entries: DataFrame
    variables: DataFrame
    shared_records: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, use_headers: bool = False
    ) -> Catalog:
        """Load the catalog tables from a directory, or from the store it contains.

        With ``use_headers``, variable names come from the directory's ``dataset_headers`` table. Variables loaded from
        a store always keep their stored names.
        """
        if _TABLES[0] in (store := Store(spark, str(data_dir))):
            return cls.stored(store)
        catalog = cls(*(read_table(spark, data_dir, name) for name in _TABLES))
        return (
            catalog.with_headers(read_table(spark, data_dir, "dataset_headers"))
            if use_headers
            else catalog
        )

    @classmethod
    def stored(cls, store: Store) -> Catalog:
        """Load the catalog of datasets that were imported, linked or published into a store."""
        return cls(*map(store.read, _TABLES))

    def with_headers(self, headers: DataFrame) -> Catalog:
        """Rename each variable to its source file ``header``, unless the header is missing or blank."""
        joined = self.variables.join(
            headers.filter(F.trim("header") != ""),
            ["dataset_id", "var_position"],
            "left",
        )
        renamed = joined.withColumn("var_name", F.coalesce("header", "var_name"))
        return replace(self, variables=renamed.select(*self.variables.columns))

    @cached_property
    def records(self) -> DataFrame:
        """All shared and external records as ``record_id``, ``dataset_id`` and string ``cells``."""
        linked = (
            self.entries.filter(F.isnotnull("files")).toLocalIterator()
            if "files" in self.entries.columns
            else ()
        )
        return reduce(
            DataFrame.unionByName,
            (self._open(entry).records for entry in linked),
            self.shared_records,
        )

    def dataset(self, dataset_id: int) -> Dataset:
        """Look up a dataset by ID and log its entry. Raise ``LookupError`` if the ID is unknown."""
        entry = self.entries.filter(F.col("dataset_id") == dataset_id).first()
        if entry is None:
            raise LookupError(f"The catalog has no dataset {dataset_id}")
        _log.info("Dataset %s: %s", dataset_id, entry.asDict())
        return self._open(entry)

    def datasets(self) -> Iterator[Dataset]:
        """Iterate over all datasets, for operations that need each schema. Entries are fetched a partition at a time.

        The shared records are first written partitioned by dataset, so reading every dataset costs one scan in total.
        """
        partitioned = Store(self.entries.sparkSession).replace(
            "records", self.shared_records, partition_by=["dataset_id"]
        )
        dictionaries = self.variables.groupBy("dataset_id").agg(
            F.collect_list(F.struct("*")).alias("dictionary")
        )
        entries = self.entries.select("dataset_id", F.struct("*").alias("entry"))
        for row in entries.join(dictionaries, "dataset_id", "left").toLocalIterator():
            yield replace(
                replace(self, shared_records=partitioned)._open(row.entry),
                dictionary=row.dictionary or [],
            )

    def _open(self, entry: Row) -> Dataset:
        tables = (self.entries, self.variables, self.shared_records)
        dataset_filter = F.col("dataset_id") == entry.dataset_id
        return Dataset(*(table.filter(dataset_filter) for table in tables), entry)

    def attach(
        self, records: DataFrame, metadata: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join records on ``dataset_id`` to ``metadata`` derived from, and no larger than, the entries or variables.

        Records may be skewed toward one dataset, so ``metadata`` is broadcast to avoid a shuffle if the catalog is small.
        """
        if self._is_small:
            return records.join(F.broadcast(metadata), "dataset_id", how)
        return lookup_join(records, metadata, ["dataset_id"], how)

    @cached_property
    def _is_small(self) -> bool:
        return can_broadcast(
            self.variables.unionByName(self.entries, allowMissingColumns=True)
        )

    def for_task(self, records: DataFrame, task: str) -> DataFrame:
        """Filter records to datasets with the given task, such as 'Regression'."""
        return self.attach(
            records,
            self.entries.filter(F.col("task") == task).select("dataset_id"),
            "semi",
        )

    def features(self) -> DataFrame:
        """Return the variables with the 'Feature' role."""
        return self.variables.filter(F.col("var_role") == "Feature")

    def with_target(self, records: DataFrame) -> DataFrame:
        """Add ``target``, the string value of the dataset's first target variable, or null if it has none."""
        targets = self.variables.filter(F.col("var_role") == "Target")
        target_positions = targets.groupBy("dataset_id").agg(
            F.min("var_position").alias("target")
        )
        return self.attach(records, target_positions, "left").withColumn(
            "target", cell("target")
        )


@dataclass(frozen=True)
class Dataset(Catalog):
    """A single dataset. Its tables include ``record_id``, the join key between features and targets."""

    metadata: Row
    # Variable metadata rows, if already collected.
    dictionary: list[Row] | None = None

    @cached_property
    def files(self) -> DatasetFiles | None:
        """The dataset's external files, if any."""
        return (
            DatasetFiles(*file_spec)
            if (file_spec := self.metadata.asDict().get("files"))
            else None
        )

    @cached_property
    def records(self) -> DataFrame:
        """The dataset's records as ``record_id``, ``dataset_id`` and string ``cells``."""
        if not self.files:
            return self.shared_records
        positions = range(1, max(filter(None, self.files.positions), default=0) + 1)
        cells = (
            F.array(*map(self._text, positions)).cast("array<string>").alias("cells")
        )
        return self._rows.select(
            "record_id",
            F.lit(self.metadata.dataset_id).cast("bigint").alias("dataset_id"),
            cells,
        )

    def columns(self, role: str | None = None) -> list[Variable]:
        """List the variables in position order, optionally filtered by role.

        A name that duplicates ``record_id`` or an earlier name of any role gets the first unused suffix ``.1``, ``.2``, ...
        """
        return [variable for variable in self._columns if role in (None, variable.role)]

    def table(
        self, role: str | None = None, names: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the records as a typed table with the :meth:`columns` of a role, optionally limited to ``names``.

        'Integer' variables become bigint, 'Continuous' variables double, and all others string. Missing or invalid
        values become null.
        """
        by_name = {variable.name: variable for variable in self.columns(role)}
        if unknown := [name for name in names or () if name not in by_name]:
            raise LookupError(
                f"Dataset {self.metadata.dataset_id} has no such column: {', '.join(unknown)}"
            )
        typed_cols = (
            self._value(by_name[name]).alias(name)
            for name in (by_name if names is None else names)
        )
        return self._rows.select("record_id", *typed_cols)

    def values(self) -> DataFrame:
        """Unpivot to one row per record and feature or target, with the string value and, if numeric, its parsed value."""
        variables = self.variables.filter(F.col("var_role").isin("Feature", "Target"))
        return self.attach(self.records, variables).select(
            "record_id",
            "var_position",
            "var_name",
            "var_role",
            cell().alias("text_value"),
            F.when(is_numeric(), parse_number(cell())).alias("number_value"),
        )

    @cached_property
    def _columns(self) -> list[Variable]:
        variables = (
            collect_column_metadata(self.variables)
            if self.dictionary is None
            else self.dictionary
        )
        sorted_variables = sorted(variables, key=lambda variable: variable.var_position)
        names = [variable.var_name for variable in sorted_variables]
        types = {"Integer": "bigint", "Continuous": "double"}
        return [
            Variable(
                variable.var_position,
                name,
                variable.var_role,
                types.get(variable.var_type, "string"),
            )
            for variable, name in zip(
                sorted_variables,
                deduplicate_names(names, reserved=names, taken=["record_id"]),
            )
        ]

    @cached_property
    def _rows(self) -> DataFrame:
        return (
            self.files.scan(self.entries.sparkSession)
            if self.files
            else self.shared_records
        )

    def _value(self, variable: Variable) -> Column:
        name = f"_{variable.position}"
        if (
            self.files
            and variable.data_type != "string"
            and isinstance(self._rows.schema[name].dataType, NumericType)
        ):
            number = F.col(name).cast(variable.data_type)
            return finite_or_null(number) if variable.data_type == "double" else number
        text = self._text(variable.position)
        return {
            "bigint": parse_integer,
            "double": parse_number,
            "string": _null_if_missing,
        }[variable.data_type](text)

    def _text(self, position: int) -> Column:
        if not self.files:
            return F.get("cells", position - 1)
        if position not in self.files.positions:
            return F.lit(None).cast(TEXT)
        field = self._rows.schema[f"_{position}"]
        is_floating_point = isinstance(field.dataType, (DoubleType, FloatType))
        return (
            format_plain_decimal(F.col(field.name))
            if is_floating_point
            else F.col(field.name).cast(TEXT)
        )
