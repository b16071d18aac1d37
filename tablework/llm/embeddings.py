"""Near-duplicate vector detection using multiprobe cross-polytope LSH (Andoni et al., NIPS 2015).

Each hash applies a pseudo-random rotation (three rounds of sign flips and fast Hadamard transforms) and returns the
nearest signed axis. Several hashes form a bucket id. In each table, a vector has one home bucket and also probes a few
of the next closest. A single shuffle of vector ids and bucket ids finds the buckets with collisions. Only those buckets
are joined to their vectors, which are compared exactly in tiles, counting links without emitting the pairs. Buckets
that duplicate one from an earlier table are skipped. Counting links among distinct vectors that are all similar takes
quadratic time, distributed across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.llm.text import HASH_BASE, concat_ranges, find_run_boundaries, mix64
from tablework.llm.tiles import map_tiles, local_connected_components, iter_tile_slices
from tablework.operators.components import connected_components
from tablework.operators.joins import lookup_join
from tablework.session import materialize

_ROTATED_CELLS = 1 << 18
_CALIBRATION_PAIRS = 4000

# Vectors are padded to a power of two, at least _LEAST_WIDTH. Those wider than _MOST_HASHED are projected down to it.
_LEAST_WIDTH, _MOST_HASHED = 32, 512

# Sentinel id for a bucket in which a vector has no collisions.
_UNSHARED = 0

_ENTRY_SCHEMA = "vec_id bigint, slot int, group bigint, place int"


@dataclass(frozen=True)
class CrossPolytopeHash:
    """``n_tables`` independent LSH tables over vectors padded or projected to ``width``, a power of two."""

    width: int
    n_hashes: int
    n_probes: int
    n_tables: int = 1

    @classmethod
    def tuned(
        cls, width: int, n_vectors: int, threshold: float, recall: float, n_probes: int
    ) -> CrossPolytopeHash:
        """Choose enough hashes to make random collisions rare, and enough tables to reach the target recall.

        The per-table collision probability is estimated from random pairs with cosine similarity exactly ``threshold``.
        """
        width = min(width, _MOST_HASHED)
        hasher = cls(
            width,
            max(1, math.ceil(math.log(n_vectors * n_probes + 1, 2 * width))),
            n_probes,
        )
        anchors, orthogonal = _l2_normalize(
            np.random.default_rng(1).normal(size=(2, _CALIBRATION_PAIRS, width))
        )
        orthogonal = _l2_normalize(
            orthogonal - anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
        )
        neighbors = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
        a, b = (
            hasher.buckets(vectors, np.zeros(_CALIBRATION_PAIRS, np.int64))[:, 0]
            for vectors in (anchors, neighbors)
        )
        collision_prob = np.clip(
            (_probes_home_bucket(a, b) | _probes_home_bucket(b, a)).mean(), 0.01, 0.9
        )
        return replace(
            hasher,
            n_tables=math.ceil(math.log(1 - recall) / math.log(1 - collision_prob)),
        )

    def buckets(self, vectors: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        """Hash unit vectors to bucket ids by (vector, table, probe), home bucket first. Scopes never share a bucket."""
        signs = np.random.default_rng(0).choice(
            np.float32([-1, 1]), (3, self.width, self.n_tables, self.n_hashes, 1)
        )
        vectors = self._projected(vectors)
        chunk_size = max(1, _ROTATED_CELLS // signs[0].size)
        bucket_ids = []
        for start in range(0, len(vectors), chunk_size):
            rotated = vectors[start : start + chunk_size].T.astype(np.float32)[
                :, None, None, :
            ]
            for flips in signs:
                rotated = hadamard_transform(rotated * flips)
            bucket_ids.append(self._probes(rotated.transpose(2, 3, 1, 0)))
        table_ids = np.arange(self.n_tables, dtype=np.uint64)
        salts = mix64(
            scopes.astype(np.uint64)[:, None] * np.uint64(HASH_BASE) + table_ids
        )
        return mix64(np.concatenate(bucket_ids) + salts[:, :, None]).view(np.int64)

    def _projected(self, vectors: np.ndarray) -> np.ndarray:
        """Project longer vectors to ``width`` by randomly rotating to mix the coordinates evenly, then truncating."""
        if vectors.shape[1] == self.width:
            return vectors
        rotated = vectors.T
        for flips in np.random.default_rng(2).choice([-1.0, 1.0], (2, len(rotated), 1)):
            rotated = hadamard_transform(rotated * flips)
        return rotated[: self.width].T

    def _probes(self, rotations: np.ndarray) -> np.ndarray:
        """Select the lowest-cost probes by beam search over hashes. An axis costs its squared gap to the best one."""
        costs = np.zeros((*rotations.shape[1:3], 1), np.float32)
        codes = np.zeros(costs.shape, np.uint64)
        for rotated in rotations:
            axes = _smallest_indices(-np.abs(rotated), self.n_probes)
            top_coords = np.take_along_axis(rotated, axes, axis=-1)
            axis_costs = (np.abs(top_coords[..., :1]) - np.abs(top_coords)) ** 2
            vertices = 2 * axes + (top_coords < 0)
            costs = (costs[..., None] + axis_costs[..., None, :]).reshape(
                *costs.shape[:2], -1
            )
            codes = codes[..., None] * np.uint64(2 * self.width) + vertices[
                ..., None, :
            ].astype(np.uint64)
            best_idx = _smallest_indices(costs, self.n_probes)
            costs, codes = (
                np.take_along_axis(x.reshape(costs.shape), best_idx, axis=-1)
                for x in (costs, codes)
            )
        return codes


# Maps each padded vector width to its hasher.
HashersByWidth = dict[int, CrossPolytopeHash]


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the fast Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    result = np.divide(values, math.sqrt(len(values)), order="C")
    half = len(values) // 2
    buffer = np.empty_like(result)
    for _ in range(half.bit_length()):
        np.add(result[0::2], result[1::2], out=buffer[:half])
        np.subtract(result[0::2], result[1::2], out=buffer[half:])
        result, buffer = buffer, result
    return result


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    n_probes: int = 4,
    block_size: int = 512,
) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``, ``label``) with the same label and cosine similarity >= ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of direct neighbors), ``component_id`` (smallest
    id in the connected component) and ``kept`` (whether the row has that id). Every link is verified in double
    precision. A pair exactly at the threshold is found with probability about ``recall``; closer pairs are more likely.

    Vectors that are null, empty, all zero or contain null or non-finite values are kept but never linked, as are rows
    with a null label or id. Vectors of different lengths are never linked, and a very long vector adds no cost for the
    others. Rows that share an id are treated as one vector, the one with the smallest digest. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 < threshold < 1 or not 0 < recall < 1 or not 1 <= n_probes <= 32:
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and n_probes from 1 to 32"
        )
    # Upcast floats to doubles only inside the tasks, which halves the shuffle size.
    embedding_type = (
        "array<float>"
        if ("embedding", "array<float>") in embeddings.dtypes
        else "array<double>"
    )
    rows = embeddings.select(
        F.col("vec_id").cast("bigint"), "label", F.col("embedding").cast(embedding_type)
    )
    valid_rows = rows.dropna().filter(_is_valid_vector(F.col("embedding")))
    digest = F.struct(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in range(2))
    )
    valid_rows = valid_rows.withColumn("digest", digest)

    # Collapse exact duplicates into the row with the smallest id, weighted by the number of copies.
    digests = valid_rows.groupBy("vec_id").agg(F.min("digest").alias("digest"))
    canonical = digests.groupBy("digest").agg(
        F.min("vec_id").alias("original"), F.count("*").alias("weight")
    )
    members = materialize(lookup_join(digests, canonical, ["digest"]), "copies")
    join_keys = ["vec_id", "digest"]
    deduped = valid_rows.join(
        members.filter("vec_id = original"), join_keys
    ).dropDuplicates(join_keys)
    scope = F.xxhash64("label", F.size("embedding")).alias("scope")
    deduped = materialize(
        deduped.select("vec_id", "weight", "embedding", scope), "vectors"
    )
    width = F.expr(
        f"shiftleft(1L, length(bin(greatest(size(embedding), {_LEAST_WIDTH}) - 1)))"
    )
    width_counts = deduped.groupBy(width).count().filter("count > 1").collect()
    hashings = {
        width: CrossPolytopeHash.tuned(width, n, threshold, recall, n_probes)
        for width, n in width_counts
    }

    links = materialize(
        _compare_buckets(deduped, hashings, n_probes, threshold, block_size), "links"
    )
    components = connected_components(
        links.selectExpr("vec_id AS a", "root AS b")
    ).toDF("original", "component")
    link_counts = links.groupBy(F.col("vec_id").alias("original")).agg(
        F.sum("n_links").alias("n_others")
    )
    linked = lookup_join(
        members.drop("digest"),
        link_counts.join(components, "original"),
        ["original"],
        "left",
    )
    annotated = lookup_join(rows.select("vec_id"), linked, ["vec_id"], "left")
    component_id = F.coalesce("component", "original", "vec_id")
    return annotated.select(
        "vec_id",
        (F.coalesce("weight", F.lit(1)) - 1 + F.coalesce("n_others", F.lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    """Check that a vector is finite and nonzero. An otherwise valid vector with a null element evaluates to null."""
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return ~F.array_contains(vector, math.nan) & (max_abs > 0) & (max_abs < math.inf)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale by the largest magnitude first to avoid overflow and underflow when squaring.
    vectors = np.divide(
        vectors, np.abs(vectors).max(axis=-1, keepdims=True), dtype=np.float64
    )
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _smallest_indices(values: np.ndarray, n: int) -> np.ndarray:
    """Return indices of the ``n`` smallest values along the last axis, in order. Faster than sorting for small ``n``."""
    remaining = values.copy(order="C").reshape(-1, values.shape[-1])
    rows = np.arange(len(remaining))
    indices = np.empty((len(remaining), n), np.intp)
    for rank in range(n):
        indices[:, rank] = remaining.argmin(axis=1)
        remaining[rows, indices[:, rank]] = np.inf
    return indices.reshape(*values.shape[:-1], n)


def _pad_vectors(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(list_array).to_numpy()
    values = pc.list_flatten(list_array).to_numpy()
    padded = np.zeros((len(lengths), width), values.dtype)
    padded[np.arange(width) < lengths[:, None]] = values
    return padded


def _probes_home_bucket(
    query_probes: np.ndarray, target_probes: np.ndarray
) -> np.ndarray:
    """Return whether each query vector probes its target's home bucket, given their probes for one table."""
    return (query_probes == target_probes[:, :1]).any(axis=1) & (
        target_probes[:, 0] != _UNSHARED
    )


def _split_by_width(
    hashings: HashersByWidth, rows: pa.RecordBatch | pa.Table
) -> Iterator[tuple]:
    """Group rows by padded vector width, yielding each group with its hasher and normalized vectors."""
    lengths = np.maximum(
        pc.list_value_length(rows["embedding"]).to_numpy(), _LEAST_WIDTH
    )
    for width, hasher in hashings.items():
        if (matches_width := (lengths <= width) & (2 * lengths > width)).any():
            subset = rows if matches_width.all() else rows.filter(matches_width)
            yield subset, hasher, _l2_normalize(
                _pad_vectors(subset["embedding"], width)
            )


def _emit_bucket_entries(
    hashings: HashersByWidth, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each vector's bucket entries. ``place`` is the 1-based rank per batch and bucket, or 0 for a singleton."""
    for batch, hasher, vectors in (
        part
        for input_batch in batches
        for part in _split_by_width(hashings, input_batch)
    ):
        bucket_ids = hasher.buckets(vectors, batch["scope"].to_numpy())
        order = np.argsort(bucket_ids, axis=None)
        sorted_buckets, (rows, slots) = bucket_ids.ravel()[order], np.divmod(
            order, bucket_ids[0].size
        )
        bucket_sizes = np.diff(find_run_boundaries(sorted_buckets))
        ranks = concat_ranges(np.minimum(bucket_sizes - 1, 1), bucket_sizes)
        columns = [
            batch["vec_id"].take(rows),
            slots.astype(np.int32),
            sorted_buckets,
            ranks.astype(np.int32),
        ]
        yield pa.record_batch(columns, ["vec_id", "slot", "group", "place"])


def _shared_bucket_entries(vectors: DataFrame, hashings: HashersByWidth) -> DataFrame:
    """Return the entries of buckets with more than one entry, using a single shuffle.

    A singleton in one batch only needs to be grouped with the bucket's first entry from each other batch. As with
    partial aggregation, each window partition then gets at most one entry per batch, however large the bucket is.
    """
    entries = vectors.select("vec_id", "embedding", "scope").mapInArrow(
        partial(_emit_bucket_entries, hashings), _ENTRY_SCHEMA
    )
    n_entries = F.count("*").over(
        Window.partitionBy("group", F.greatest("place", F.lit(1)))
    )
    return (
        entries.withColumn("n_met", n_entries)
        .filter("place > 0 OR n_met > 1")
        .select("vec_id", "slot", "group")
    )


def _compare_buckets(
    vectors: DataFrame,
    hashings: HashersByWidth,
    n_probes: int,
    threshold: float,
    block_size: int,
) -> DataFrame:
    """Compare vectors only in buckets with collisions. Large buckets are split into home blocks and probe blocks."""
    is_home = F.col("slot") % n_probes == 0
    entries = materialize(_shared_bucket_entries(vectors, hashings), "entries")
    is_large = F.col("size") > block_size
    block_counts = _deduplicate_buckets(entries, is_home).select(
        "group",
        F.when(is_large, F.ceil(F.col("n_home") / block_size))
        .otherwise(1)
        .alias("n_open"),
        F.when(is_large, F.ceil((F.col("size") - F.col("n_home")) / block_size))
        .otherwise(0)
        .alias("n_visiting"),
    )
    id_hash = F.xxhash64("vec_id")
    n_home_blocks = F.col("n_open")
    n_probe_blocks = F.col("n_visiting")
    in_home_block = is_home | (n_probe_blocks == 0)
    block = F.when(in_home_block, F.pmod(id_hash, n_home_blocks)).otherwise(
        n_home_blocks + F.pmod(id_hash, n_probe_blocks)
    )
    assignment = F.struct(
        "group",
        "slot",
        block.alias("block"),
        n_home_blocks,
        (n_home_blocks + n_probe_blocks).alias("n_blocks"),
    )
    assignments = (
        lookup_join(entries, block_counts, ["group"])
        .groupBy("vec_id")
        .agg(F.collect_list(assignment).alias("seats"))
    )

    # Deduplicating pairs needs each vector's buckets up to the current table, but not those of later tables.
    slots = F.sequence(F.lit(0), F.array_max("seats.slot") + n_probes)
    buckets = F.transform(
        slots,
        lambda slot: F.coalesce(F.try_element_at("group_at", slot), F.lit(_UNSHARED)),
    )
    bucket_prefix = F.slice(
        "buckets", 1, F.col("slot") - F.col("slot") % n_probes + n_probes
    )
    members = (
        assignments.withColumn(
            "group_at", F.map_from_arrays("seats.slot", "seats.group")
        )
        .withColumn("buckets", buckets)
        .join(vectors, "vec_id")
        .select("vec_id", "weight", "embedding", "buckets", F.inline("seats"))
        .withColumn("buckets", bucket_prefix)
    )
    return map_tiles(
        members,
        partial(_compare_tiles, hashings, threshold),
        "vec_id bigint, n_links bigint, root bigint",
    )


def _deduplicate_buckets(entries: DataFrame, is_home: Column) -> DataFrame:
    """Deduplicate buckets with the same home and probe members. The earliest table's bucket covers all their pairs."""
    stats = entries.groupBy("group").agg(
        F.count_if(is_home).alias("n_home"),
        F.count("*").alias("size"),
        F.min("slot").alias("slot"),
        F.struct(F.min("vec_id"), F.bit_xor(F.xxhash64("vec_id", is_home))).alias(
            "roster"
        ),
    )
    return (
        stats.filter("n_home > 0")
        .groupBy("roster", "n_home", "size")
        .agg(F.min_by("group", "slot").alias("group"))
    )


def _compare_tiles(
    hashings: HashersByWidth, threshold: float, tiles: pa.Table, _bounds: np.ndarray
) -> Iterator[tuple]:
    return (_count_links(*part, threshold) for part in _split_by_width(hashings, tiles))


def _count_links(
    tiles: pa.Table, hasher: CrossPolytopeHash, vectors: np.ndarray, threshold: float
) -> tuple:
    """Return each linked vector's id, weighted link count and smallest connected id within these tiles."""
    bounds = find_run_boundaries(tiles["group"].to_numpy(), tiles["tile"].to_numpy())
    pairs = [np.zeros((2, 0), np.int64)]
    ids, weights, slots = (
        tiles[name].to_numpy() for name in ("vec_id", "weight", "slot")
    )
    buckets = _pad_vectors(tiles["buckets"], hasher.n_tables * hasher.n_probes).reshape(
        len(ids), hasher.n_tables, -1
    )
    for left, right in iter_tile_slices(tiles, bounds):
        matches = np.argwhere(vectors[left] @ vectors[right].T >= threshold).T + [
            [left.start],
            [right.start],
        ]
        if (is_pair := matches[0] < matches[1]).any():
            pairs.append(
                _filter_first_collisions(matches[:, is_pair], ids, slots, buckets)
            )
    a, b = np.concatenate(pairs, axis=1)
    nodes, row_to_node = np.unique(ids, return_inverse=True)
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(
        n_links, row_to_node[np.concatenate([a, b])], weights[np.concatenate([b, a])]
    )
    roots = nodes[
        local_connected_components(len(nodes), row_to_node[a], row_to_node[b])
    ]
    return nodes[n_links > 0], n_links[n_links > 0], roots[n_links > 0]


def _filter_first_collisions(
    pairs: np.ndarray, ids: np.ndarray, slots: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Keep only the pairs assigned to this bucket, so a pair that collides in several buckets is counted once.

    A pair is assigned to the first table in which it collides. It goes to the smaller id's home bucket if the larger id
    probes it, and to the larger id's home bucket otherwise.
    """
    n_probes = buckets.shape[2]
    table = slots[pairs[0, 0]] // n_probes
    pairs = np.where(ids[pairs[0]] < ids[pairs[1]], pairs, pairs[::-1])
    for earlier_table in range(table):
        smaller, larger = buckets[pairs, earlier_table]
        pairs = pairs[
            :,
            ~(
                _probes_home_bucket(smaller, larger)
                | _probes_home_bucket(larger, smaller)
            ),
        ]
        if not pairs.size:
            return pairs
    smaller, larger = buckets[pairs, table]
    is_home = slots[pairs] % n_probes == 0
    return pairs[:, is_home[0] | (is_home[1] & ~_probes_home_bucket(larger, smaller))]
