"""A job's output folder: named Parquet tables with atomic multi-table commits.

Spark writes every change to a new sub-folder. A small numbered commit file then lists the sub-folders that make up
each table, and readers use the latest commit. A crash at any point therefore leaves either the old or the new snapshot.
Nothing is ever deleted, and a store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablework.session import create_scratch_folder
from tablework.storage.files import max_file_name, publish_text, read_text
from tablework.storage.folds import MergeStrategy

# This many appends of one generation are compacted into one of the next, so a row is rewritten only log(n) times.
APPENDS_PER_COMPACTION = 8


class Store:
    """A transactional table store under ``root``, or under a new scratch folder if no root is given."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else create_scratch_folder(spark, "output")
        self._commit = {"number": 0, "batch_id": None, "tables": {}}
        if latest_commit := max_file_name(spark, f"{self.root}/commits/*.json"):
            self._commit = json.loads(
                read_text(spark, f"{self.root}/commits/{latest_commit}")
            )

    def __contains__(self, name: str) -> bool:
        return name in self._commit["tables"]

    @property
    def batch_id(self) -> int | None:
        """The ID of the last committed streaming micro-batch."""
        return self._commit["batch_id"]

    def path(self, name: str) -> str:
        """Return a path under the store root, for a job's staged files or streaming checkpoint."""
        return f"{self.root}/{name}"

    def folders(self) -> list[str]:
        """List the sub-folders referenced by the current commit. A retention job may remove all other table data."""
        tables = self._commit["tables"].values()
        return [
            f"{self.root}/{part['folder']}"
            for table in tables
            for part in table["parts"]
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table, combining its appends with the recorded merge strategy."""
        if name not in self:
            raise LookupError(f"No table {name!r} has been committed in {self.root}")
        return self._open(self._commit["tables"][name])

    @contextmanager
    def transaction(self, batch_id: int | None = None) -> Iterator[Transaction]:
        """Stage changes and commit them atomically, unless the block raises or changes nothing."""
        txn = Transaction(self, dict(self._commit["tables"]))
        yield txn
        if txn.tables != self._commit["tables"]:
            commit = {
                "number": self._commit["number"] + 1,
                "batch_id": batch_id,
                "tables": txn.tables,
            }
            publish_text(
                self.spark,
                f"{self.root}/commits/{commit['number']:012d}.json",
                json.dumps(commit),
            )
            self._commit = commit

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite one table and return it as read back from storage."""
        with self.transaction() as txn:
            return txn.replace(name, rows, partition_by)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        generation: int = 0,
    ) -> dict:
        folder = f"tables/{name}/{uuid.uuid4().hex}"
        rows.write.parquet(
            f"{self.root}/{folder}", partitionBy=list(partition_by) or None
        )
        return {"folder": folder, "generation": generation}

    def _open(self, table: dict) -> DataFrame:
        if not table.get("fold"):
            return self._scan(table["schema"], table["parts"])
        strategy = MergeStrategy(**table["fold"])
        return self._folded(table["schema"], table["parts"], strategy).filter(
            strategy.shown
        )

    def _folded(
        self, schema: dict, parts: list[dict], fold: MergeStrategy
    ) -> DataFrame:
        appends = [self._scan(schema, [part]) for part in parts]
        return fold.apply(appends) if len(appends) > 1 else appends[0]

    def _scan(self, schema: dict, parts: list[dict]) -> DataFrame:
        folders = [f"{self.root}/{part['folder']}" for part in parts]
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(*folders)


class Transaction:
    """Uncommitted changes that are written to storage but not yet visible to readers of the store."""

    def __init__(self, store: Store, tables: dict):
        self._store = store
        self.tables = tables

    def read(self, name: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted changes."""
        return self._store._open(self.tables[name])

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage."""
        self.tables[name] = {
            "schema": rows.schema.jsonValue(),
            "parts": [self._store._write(name, rows, partition_by)],
        }
        return self.read(name)

    def append(
        self, name: str, rows: DataFrame, fold: MergeStrategy | None = None
    ) -> DataFrame:
        """Append ``rows`` to an unpartitioned table and return them as read back from storage.

        If a merge strategy is passed as ``fold``, the rows must already be merged within the batch, for example
        deduplicated to the latest version of each key. The strategy is recorded in the commit and applied on read and
        during compaction, so the cost of an upsert scales with the batch size rather than the table size.
        """
        store = self._store
        schema = rows.schema.jsonValue()
        new_part = store._write(name, rows)
        parts = [*self.tables.get(name, {}).get("parts", ()), new_part]
        while len(tail := parts[-APPENDS_PER_COMPACTION:]) == APPENDS_PER_COMPACTION:
            generation = tail[0]["generation"]
            if generation != tail[-1]["generation"]:
                break
            compacted = (
                store._folded(schema, tail, fold) if fold else store._scan(schema, tail)
            ).hint("rebalance")
            parts[-APPENDS_PER_COMPACTION:] = [
                store._write(name, compacted, generation=generation + 1)
            ]
        self.tables[name] = {
            "schema": schema,
            "parts": parts,
            "fold": fold and asdict(fold),
        }
        return store._scan(schema, [new_part])
