"""Tests that changes to stored tables are committed atomically."""

from pathlib import Path

import pytest

from tablework.session import create_scratch_folder, get_shared_folder
from tablework.storage import folds
from tablework.storage import store as store_module
from tablework.storage.files import write_chunks_atomically, read_chunks
from tablework.storage.store import APPENDS_PER_COMPACTION, Store
from tests.support.tables import assert_rows


def test_failed_transaction_leaves_tables_unchanged(spark, tmp_path):
    Store(spark, str(tmp_path)).replace("a", spark.range(1))
    with pytest.raises(ZeroDivisionError), Store(
        spark, str(tmp_path)
    ).transaction() as txn:
        txn.replace("a", spark.range(5))
        txn.append("b", spark.range(5))
        raise ZeroDivisionError
    store = Store(spark, str(tmp_path))
    assert store.read("a").count() == 1
    with pytest.raises(LookupError, match="'b'"):
        store.read("b")


def test_snapshot_stays_readable_after_table_is_replaced_from_it(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    snapshot_df = store.replace("a", spark.range(3))
    store.replace("a", snapshot_df.filter("id > 0"))
    assert (snapshot_df.count(), Store(spark, str(tmp_path)).read("a").count()) == (
        3,
        2,
    )


def test_second_concurrent_writer_fails(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.replace("a", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace("a", spark.range(2))


def test_appends_are_aggregated_and_compacted(spark, tmp_path):
    n_appends = APPENDS_PER_COMPACTION + 2
    for _ in range(n_appends):
        with Store(spark, str(tmp_path)).transaction() as txn:
            increments_df = spark.range(0, 2, numPartitions=1).selectExpr(
                "id", "1L AS n"
            )
            txn.append("counts", increments_df, folds.sum_by_key(["id"]))
    store = Store(spark, str(tmp_path))
    assert_rows(store.read("counts"), [(0, n_appends), (1, n_appends)])
    assert len(store.folders()) == 3


def test_upserts_and_deletes_by_key_apply_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "APPENDS_PER_COMPACTION", 3)
    steps = [
        (
            [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "x")],
            [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "x")],
        ),
        (
            [(1, "d"), (2, None), (None, "y")],
            [(1, "d"), (3, "c"), (None, "x"), (None, "y")],
        ),
        (
            [(1, "e"), (1, "f")],
            [(1, "e"), (1, "f"), (3, "c"), (None, "x"), (None, "y")],
        ),
        (
            [(2, "g"), (3, None)],
            [(1, "e"), (1, "f"), (2, "g"), (None, "x"), (None, "y")],
        ),
    ]
    for updates, expected in steps:
        with Store(spark, str(tmp_path)).transaction() as txn:
            updates_df = spark.createDataFrame(updates, "key int, value string")
            txn.append(
                "table",
                updates_df,
                folds.replace_by_key(["key"], shown="value IS NOT NULL"),
            )
        assert_rows(Store(spark, str(tmp_path)).read("table"), expected)


def test_file_write_is_atomic(tmp_path):
    def yield_chunk_then_fail():
        yield b"half"
        raise ConnectionError

    path = f"file:{tmp_path}/a b.csv.gz"
    write_chunks_atomically(path, [b"old", b" text"])
    with pytest.raises(ConnectionError):
        write_chunks_atomically(path, yield_chunk_then_fail())
    assert b"".join(read_chunks(path)) == b"old text"
    assert [file.name for file in tmp_path.iterdir()] == ["a b.csv.gz"]


def test_scratch_folders_are_created_under_shared_folder(spark):
    shared_folder = Path(get_shared_folder(spark).removeprefix("file:"))
    assert (
        Path(create_scratch_folder(spark, "test").removeprefix("file:")).parent
        == shared_folder
    )
