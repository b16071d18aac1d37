"""Tiled pairwise comparison within groups, so no task has to hold a large group in memory or emit all its pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablework.llm.text import find_run_boundaries

GroupFunction = Callable[[pa.Table, np.ndarray], Iterable[Sequence[np.ndarray]]]


def map_groups(
    df: DataFrame, keys: Sequence[str], work: GroupFunction, outputs: str, order_by=()
) -> DataFrame:
    """Apply ``work`` to Arrow tables of complete groups, passing the group boundaries with each table.

    ``work`` yields columns matching the DDL schema ``outputs``. The caller must limit the group size. Groups are
    batched into one call, which reduces overhead when most have only two or three rows.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(outputs))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _iter_complete_groups(batches, keys):
            if results := list(work(table, bounds)):
                yield pa.record_batch(
                    [np.concatenate(column) for column in zip(*results)],
                    schema=arrow_schema,
                )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_batches, outputs)
    )


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    pending_batches = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        bounds = find_run_boundaries(*(table[key].to_numpy() for key in keys))
        if len(bounds) > 2:
            yield table.slice(0, bounds[-2]), bounds[:-1]
        pending_batches = table.slice(bounds[-2]).to_batches()
    if pending_batches:
        table = pa.Table.from_batches(pending_batches)
        yield table, np.array([0, len(table)])


def map_tiles(members: DataFrame, work: GroupFunction, outputs: str) -> DataFrame:
    """Co-locate pairs of blocks (tiles) within each group, and apply ``work`` to them as in :func:`map_groups`.

    Each row of ``members`` has a ``group``, a ``block`` index below that group's ``n_blocks``, and ``n_open``. The
    first ``n_open`` blocks are paired with every block, including themselves. The rest are not paired with each other.
    """
    block, partner = F.col("block"), F.col("partner")
    n_partners = F.when(block < F.col("n_open"), F.col("n_blocks")).otherwise(
        F.col("n_open")
    )
    replicated = members.where("n_open > 0").withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tile_id = F.least(block, partner).cast("bigint") * F.col("n_blocks") + F.greatest(
        block, partner
    )
    replicated = replicated.withColumns(
        {"tile": tile_id, "side": F.signum(block - partner).cast("tinyint")}
    )
    return map_groups(
        replicated.drop("block", "partner", "n_open", "n_blocks"),
        ["group", "tile"],
        work,
        outputs,
        ["side"],
    )


def iter_tile_slices(
    tiles: pa.Table, bounds: np.ndarray
) -> Iterator[tuple[slice, slice]]:
    """Yield the row slices of each tile's two blocks. The slices are equal for a block paired with itself."""
    sides = tiles["side"].to_numpy()
    n_left = np.add.reduceat(sides < 0, bounds[:-1], dtype=np.int64)
    for start, split, end in zip(
        bounds[:-1].tolist(), (bounds[:-1] + n_left).tolist(), bounds[1:].tolist()
    ):
        if sides[start] == 0 and end - start > 1:
            yield slice(start, end), slice(start, end)
        elif start < split < end:
            yield slice(start, split), slice(split, end)


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def spanning_forest_edges(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges between rows ``src`` and ``dst`` to at most one edge per id, preserving connectivity."""
    nodes, row_to_node = np.unique(ids, return_inverse=True)
    roots = nodes[
        local_connected_components(len(nodes), row_to_node[src], row_to_node[dst])
    ]
    return nodes[roots != nodes], roots[roots != nodes]
