"""Near-duplicate detection using a chosen-path set similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

1. Convert each text to a set of word shingles and a MinHash signature, and deduplicate identical sets.
2. Recursively split the signatures in independent trees, using tokens that each node selects at random. Once a node is
   small enough, compare its signatures pairwise. A node whose members are so similar that splitting barely shrinks it
   is a dense cluster, and all its members become candidates.
3. Form candidate groups from the connected components. Fetch only their texts and verify them on the full shingle
   sets. Groups with many similar but non-duplicate members, such as pages sharing a template, are split further by
   prefix filtering on their rarest shingles, which loses no edges.

Nodes and tiles emit at most one edge per member rather than every matching pair.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import accumulate, chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.llm.text import (
    TokenizedTexts,
    map_texts,
    concat_ranges,
    find_run_boundaries,
)
from tablework.llm.tiles import (
    map_groups,
    map_tiles,
    local_connected_components,
    spanning_forest_edges,
    iter_tile_slices,
)
from tablework.operators.components import connected_components
from tablework.operators.joins import lookup_join
from tablework.session import coalesce_by_row_count, materialize

N_TOKENS = 128

# Branching factors for the initial levels, which all texts pass through, and for every deeper level.
_FIRST_WAYS, _DEEP_WAYS = (2, 2, 2), 3

# After the initial levels, a large node that shrinks from its parent by less than this factor is a dense cluster.
_MIN_SHRINK_FACTOR = 4

# With up to this many open blocks, comparing them against the whole group is cheaper than ranking its shingles.
_OPEN_BLOCK_THRESHOLD = 2

_LINK_SCHEMA = "a bigint, b bigint"
_VERIFIED_LINK_SCHEMA = f"{_LINK_SCHEMA}, is_settled boolean"
# Rows that share an id may have different texts.
_MEMBER_KEYS = ["doc_id", "member"]
_BLOCK_KEYS = ["crowd", "block"]
_RARE_SHINGLE_SCHEMA = "crowd bigint, doc_id bigint, member bigint, load double, is_open boolean, shingle bigint, is_early boolean"
_BLOCK_SHINGLES = 1 << 18
_MATRIX_CELLS = 1 << 22


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    node_size: int = 256,
    block_size: int = 256,
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``kept``
    (whether the row has that id) for every input row. Every edge is verified exactly. A pair at the threshold is found
    with a probability of about ``recall``, and more similar pairs with a higher one. ``node_size`` and ``block_size``
    limit how many documents a task compares at once.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased, and are never truncated. A text with fewer than
    ``shingle_words`` words is a single shingle. Null or blank texts and rows with a null id match nothing and are kept;
    a null id gives a null ``component_id``. Rows that share an id are treated as one document, which can match through
    any of its texts. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError(
            "threshold must lie above 0 and up to 1, and recall between 0 and 1"
        )
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    sketch_schema = "n_shingles bigint, digest binary, signature binary"
    sketches = materialize(
        map_texts(
            documents,
            partial(_compute_minhash, shingle_words),
            sketch_schema,
            ["doc_id"],
        ),
        "sketches",
    )

    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    n_rows = valid_sketches.count()
    sketch_aggs = [F.first(name).alias(name) for name in ("n_shingles", "signature")]
    distinct_sets = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"), *sketch_aggs
    )
    distinct_sets = materialize(distinct_sets, "sets", n_rows)
    canonical_ids = distinct_sets.filter("n_copies > 1").select(
        "digest", F.col("doc_id").alias("b")
    )
    duplicate_edges = lookup_join(
        valid_sketches.select("digest", F.col("doc_id").alias("a")),
        canonical_ids,
        ["digest"],
    ).select("a", "b")

    candidates = _generate_candidates(
        distinct_sets.select("doc_id", "signature"),
        n_rows,
        threshold,
        recall,
        node_size,
    )
    groups = connected_components(candidates, n_rows).toDF("doc_id", "group")
    members = _with_loads(
        groups.join(distinct_sets.select("doc_id", "n_shingles"), "doc_id"),
        n_rows,
        block_size,
    )
    edges = _verify_candidate_groups(
        documents,
        members,
        shingle_words,
        Fraction(str(threshold)).limit_denominator(10**6),
    )

    components = connected_components(edges.union(duplicate_edges), n_rows).toDF(
        "doc_id", "component_id"
    )
    labelled = lookup_join(
        sketches.select("doc_id", "n_shingles"), components, ["doc_id"], "left"
    )
    component_id = F.coalesce("component_id", "doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _compute_minhash(shingle_words: int, texts: list[str]) -> dict:
    """Compute each text's shingle count, shingle set digest and MinHash signature (two bytes per token)."""
    shingles, offsets = TokenizedTexts.between_spaces(texts).shingles(shingle_words)
    sizes = np.diff(offsets)
    nonempty_rows = np.flatnonzero(sizes)
    shingles32 = shingles.astype(np.uint32)
    starts = offsets[nonempty_rows]
    tokens = np.zeros((len(texts), N_TOKENS), np.uint16)
    for i, multiplier in enumerate(
        np.random.default_rng(0).integers(1 << 32, size=N_TOKENS, dtype=np.uint32) | 1
    ):
        tokens[nonempty_rows, i] = np.minimum.reduceat(shingles32 * multiplier, starts)
    digests = [
        hashlib.sha256(shingles[start:end]).digest()[:16]
        for start, end in zip(offsets, offsets[1:])
    ]
    return {
        "n_shingles": sizes,
        "digest": digests,
        "signature": [row.tobytes() for row in tokens],
    }


def choose_tree_shape(threshold: float, recall: float) -> tuple[int, int]:
    """Return the number of tokens that select a child node and the number of trees needed to reach ``recall``.

    With this many tokens, a pair at the threshold collides on about half of the branches. Its shared paths form a
    branching process. With a branching factor of three it can survive to any depth, and the loop converges to that
    survival probability.
    """
    n_tokens = max(1, int(math.log(0.5) / math.log(min(threshold, 0.95))))
    survival_prob = 1.0
    for n_branches in [
        *[_deep_branching_factor(threshold)] * 100,
        *reversed(_FIRST_WAYS),
    ]:
        survival_prob = (
            1 - (1 - survival_prob * min(threshold, 0.95) ** n_tokens) ** n_branches
        )
    return n_tokens, math.ceil(math.log(1 - recall) / math.log(1 - survival_prob))


def _deep_branching_factor(threshold: float) -> int:
    """Return the deep-level branching factor, raised for thresholds below 0.5, where one token separates most pairs."""
    return math.ceil(_DEEP_WAYS / min(1, 2 * threshold))


def _min_matching_tokens(threshold: float, risk: float) -> int:
    """Return the matching token count that a pair at the threshold reaches with probability at least ``1 - risk``."""
    pmf = (
        math.comb(N_TOKENS, n) * threshold**n * (1 - threshold) ** (N_TOKENS - n)
        for n in range(N_TOKENS + 1)
    )
    return next(n for n, cdf in enumerate(accumulate(pmf)) if cdf > risk)


def _child_nodes(n_tokens: int, n_branches: int) -> Column:
    """Return the ids of the child nodes that a signature is assigned to from its current ``node``."""

    def child_id(branch: int) -> Column:
        positions = (
            F.expr(f"int(pmod(xxhash64(node, {branch}, {i}), {N_TOKENS}))")
            for i in range(n_tokens)
        )
        return F.xxhash64(
            "node",
            F.lit(branch),
            *(F.substring("signature", 2 * pos + 1, 2) for pos in positions),
        )

    return F.array(*map(child_id, range(n_branches)))


def _generate_candidates(
    signatures: DataFrame, n_rows: int, threshold: float, recall: float, node_size: int
) -> DataFrame:
    """Build all trees level by level and return candidate edges. Sizing nodes shuffles only document and node ids."""
    n_tokens, n_trees = choose_tree_shape(threshold, recall)
    roots = F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(n_trees)))
    frontier = signatures.withColumn("node", roots)
    n_frontier = n_rows * n_trees
    leaves = []
    dense_edges = []
    for depth, n_branches in enumerate(
        chain(_FIRST_WAYS, repeat(_deep_branching_factor(threshold))), 1
    ):
        parent_size = (
            [F.col("size").alias("parent_size")] if depth >= len(_FIRST_WAYS) else []
        )
        entries = frontier.select(
            "doc_id",
            *parent_size,
            F.explode(_child_nodes(n_tokens, n_branches)).alias("node"),
        )
        nodes = entries.groupBy("node").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("smallest")
        )
        level = materialize(
            lookup_join(entries, nodes.filter("size > 1"), ["node"]),
            "nodes",
            n_branches * n_frontier,
        )
        leaves.append(level.filter(F.col("size") <= node_size).select("node", "doc_id"))
        oversized = level.filter(F.col("size") > node_size)
        if parent_size:
            is_dense = F.col("size") * _MIN_SHRINK_FACTOR > F.col("parent_size")
            dense_edges.append(oversized.filter(is_dense).select("doc_id", "smallest"))
            oversized = oversized.filter(~is_dense)
        if not (n_frontier := oversized.count()):
            break
        frontier = coalesce_by_row_count(
            oversized.select("node", "size", "doc_id").join(signatures, "doc_id"),
            n_frontier,
        )

    members = reduce(DataFrame.union, leaves).join(signatures, "doc_id")
    compare = partial(
        _compare_signatures, _min_matching_tokens(threshold, (1 - recall) / 10)
    )
    return reduce(
        DataFrame.union,
        dense_edges,
        map_groups(members, ["node"], compare, _LINK_SCHEMA),
    )


def _compare_signatures(
    least: int, nodes: pa.Table, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Connect members of a node that share ``least`` or more tokens, comparing one row offset at a time across nodes."""
    tokens = np.frombuffer(b"".join(nodes["signature"].to_pylist()), np.uint16).reshape(
        -1, N_TOKENS
    )
    rows = np.arange(len(tokens))
    n_following = np.repeat(bounds[1:], np.diff(bounds)) - rows - 1
    pairs = []
    for offset in range(1, n_following.max() + 1):
        rows = rows[n_following[rows] >= offset]
        matched_rows = rows[
            (tokens[rows] == tokens[rows + offset]).sum(axis=1, dtype=np.uint8) >= least
        ]
        pairs.append([matched_rows, matched_rows + offset])
    if pairs:
        yield spanning_forest_edges(
            nodes["doc_id"].to_numpy(), *np.concatenate(pairs, axis=1)
        )


def _with_loads(members: DataFrame, n_rows: int, block_size: int) -> DataFrame:
    """Add ``load`` (the fraction of a block that a member occupies) and ``n_blocks`` (its group's block count)."""
    load = F.greatest(
        F.lit(1 / block_size),
        F.least(F.col("n_shingles") / _BLOCK_SHINGLES, F.lit(1.0)),
    )
    members = materialize(
        members.groupBy("doc_id", "group").agg(F.max(load).alias("load")),
        "members",
        n_rows,
    )
    block_counts = members.groupBy("group").agg(F.ceil(F.sum("load")).alias("n_blocks"))
    return materialize(lookup_join(members, block_counts, ["group"]), "members", n_rows)


def _verify_candidate_groups(
    documents: DataFrame, members: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the edges within each candidate group, verified by exact Jaccard similarity.

    The first pass compares every block with its group's first block, which fully resolves small groups. In large groups
    it settles, at linear cost, every member connected to the first block's largest component. The second pass compares
    only the remaining *open* members with all others, either across the whole group or within prefix-filter groups if
    that shuffles fewer texts.
    """
    verify = partial(_verify_tiles, shingle_words, threshold)
    texts = materialize(
        lookup_join(documents, members, ["doc_id"], measure=True), "texts"
    )
    first_pass = texts.drop("load").withColumns(
        {"block": F.pmod(F.xxhash64("doc_id"), "n_blocks"), "n_open": F.lit(1)}
    )
    edges = materialize(map_tiles(first_pass, verify, _VERIFIED_LINK_SCHEMA), "links")
    if not (n_large_group_rows := members.filter("n_blocks > 1").count()):
        return edges.select("a", "b")

    settled_ids = (
        edges.filter("is_settled")
        .select(F.col("a").alias("doc_id"), "is_settled")
        .distinct()
    )
    large_groups = texts.filter("n_blocks > 1").join(settled_ids, "doc_id", "left")
    large_groups = large_groups.select(
        "doc_id", "text", "group", "load", F.isnull("is_settled").alias("is_open")
    )
    large_groups = materialize(large_groups, "crowds", n_large_group_rows)
    if not (
        expensive_groups := _block_layouts(large_groups).filter(
            F.col("n_open") > _OPEN_BLOCK_THRESHOLD
        )
    ).isEmpty():
        large_groups = _regroup_by_rare_shingles(
            large_groups, expensive_groups, shingle_words, threshold
        )

    doc_hash = F.xxhash64("doc_id")
    n_open = F.col("n_open")
    n_closed = F.col("n_closed")
    block = F.when(F.col("is_open"), F.pmod(doc_hash, n_open)).otherwise(
        n_open + F.pmod(doc_hash, n_closed)
    )
    second_pass = lookup_join(
        large_groups, _block_layouts(large_groups).filter(n_open > 0), ["group"]
    ).select(
        "doc_id",
        "text",
        "group",
        block.alias("block"),
        n_open,
        (n_open + n_closed).alias("n_blocks"),
    )
    return edges.union(map_tiles(second_pass, verify, _VERIFIED_LINK_SCHEMA)).select(
        "a", "b"
    )


def _block_layouts(members: DataFrame, *extra_keys: str) -> DataFrame:
    """Count each group's open and closed blocks, and estimate ``cost`` as the number of texts sent to its tiles."""
    block_counts = members.groupBy("group", *extra_keys).agg(
        F.expr("ceil(sum(IF(is_open, load, 0))) AS n_open"),
        F.expr("ceil(sum(IF(is_open, 0, load))) AS n_closed"),
        F.expr("struct(count(*) AS all, count_if(is_open) AS open) AS rows"),
    )
    return block_counts.withColumn(
        "cost", F.expr("double(rows.all) * n_open + double(rows.open) * n_closed")
    ).drop("rows")


def _regroup_by_rare_shingles(
    large_groups: DataFrame,
    expensive_groups: DataFrame,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Split each of ``expensive_groups`` into prefix-filter groups when that lowers its estimated cost."""
    texts = lookup_join(large_groups, expensive_groups, ["group"]).withColumn(
        "member", F.xxhash64("doc_id", "text")
    )
    block = F.pmod("member", F.col("n_open") + F.col("n_closed")).alias("block")
    texts = texts.select(
        F.col("group").alias("crowd"), block, *_MEMBER_KEYS, "load", "is_open", "text"
    )
    texts = materialize(texts.distinct(), "texts")
    prefix_groups = _prefix_filter_groups(texts, shingle_words, threshold)
    split_costs = (
        _block_layouts(prefix_groups, "crowd")
        .groupBy("crowd")
        .agg(F.sum("cost").alias("in_nodes"))
    )
    costs = expensive_groups.withColumnRenamed("group", "crowd").join(
        split_costs, "crowd", "left"
    )
    split_ids = materialize(
        costs.filter("zeroifnull(in_nodes) < cost").select("crowd"), "crowds"
    )
    regrouped = lookup_join(prefix_groups, split_ids, ["crowd"], "semi").join(
        texts.select(*_MEMBER_KEYS, "text"), _MEMBER_KEYS
    )
    return lookup_join(
        large_groups, split_ids.toDF("group"), ["group"], "anti"
    ).unionByName(regrouped.select(*large_groups.columns))


def _prefix_filter_groups(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Assign each member to one ``group`` per shared prefix shingle (Xiao, Wang, Lin and Yu, WWW 2008).

    With the shingles of a candidate group (``crowd``) ordered rarest first, two sets that match at threshold t share a
    shingle within the first 1 - t of each (the probing prefix) and the first (1 - t) / (1 + t) of the smaller (the
    indexing prefix). Each group therefore only needs to compare one subset against all its members: those with its
    shingle in their indexing prefix, or the open ones, whichever is smaller.
    """
    counts_schema = "crowd bigint, block bigint, shingle bigint, n bigint"
    local_counts = materialize(
        map_groups(
            texts, _BLOCK_KEYS, partial(_count_shingles, shingle_words), counts_schema
        ),
        "shingles",
    )
    totals = local_counts.groupBy("crowd", "shingle").agg(
        F.sum("n").alias("total"), F.count("*").alias("n_blocks")
    )
    # Each block recomputes its local counts, so it only needs totals for shingles that also occur in other blocks.
    shared_totals = lookup_join(
        local_counts, totals.filter("n_blocks > 1"), ["crowd", "shingle"]
    ).select(*_BLOCK_KEYS, "shingle", "total")
    extract_prefixes = partial(_prefix_shingles, shingle_words, threshold)
    prefixes = map_groups(
        texts.unionByName(shared_totals, allowMissingColumns=True),
        _BLOCK_KEYS,
        extract_prefixes,
        _RARE_SHINGLE_SCHEMA,
    )
    prefixes = materialize(
        prefixes.withColumn("group", F.xxhash64("crowd", "shingle")).drop("shingle"),
        "shingles",
    )
    group_stats = prefixes.groupBy("group").agg(
        F.expr("count_if(is_early) < count_if(is_open) AS by_earliness"),
        F.expr(
            "struct(count(*) AS size, min(member) AS least, bit_xor(xxhash64(member, is_early)) AS all) AS roster"
        ),
    )
    # Near-duplicates share many rare shingles, so deduplicate groups that have the same members.
    distinct_groups = (
        group_stats.filter("roster.size > 1")
        .groupBy("roster", "by_earliness")
        .agg(F.min("group").alias("group"))
    )
    assignments = lookup_join(prefixes, distinct_groups.drop("roster"), ["group"])
    return materialize(
        assignments.withColumn(
            "is_open", F.expr("IF(by_earliness, is_early, is_open)")
        ),
        "nodes",
    )


def _count_shingles(
    shingle_words: int, blocks: pa.Table, bounds: np.ndarray
) -> Iterator[tuple]:
    for start, end in pairwise(bounds):
        shingles, _ = TokenizedTexts.between_spaces(
            blocks["text"][start:end].drop_null().to_pylist()
        ).shingles(shingle_words)
        distinct, counts = np.unique(shingles.view(np.int64), return_counts=True)
        yield *(
            np.full(len(distinct), blocks[name][start].as_py()) for name in _BLOCK_KEYS
        ), distinct, counts


def _prefix_shingles(
    shingle_words: int, threshold: Fraction, blocks: pa.Table, bounds: np.ndarray
) -> Iterator[tuple]:
    """Yield the shared shingles in each member's probing prefix, flagging those in its indexing prefix (``is_early``)."""
    for start, end in pairwise(bounds):
        block = blocks.slice(start, end - start)
        members, shared_totals = (
            block.filter(block[name].is_valid()) for name in ("text", "total")
        )
        shingles, offsets = TokenizedTexts.between_spaces(
            members["text"].to_pylist()
        ).shingles(shingle_words)
        distinct, codes, counts = np.unique(
            shingles.view(np.int64), return_inverse=True, return_counts=True
        )
        counts[np.searchsorted(distinct, shared_totals["shingle"].to_numpy())] = (
            shared_totals["total"].to_numpy()
        )
        rows = np.repeat(np.arange(len(members)), np.diff(offsets))
        codes = codes[np.lexsort([codes, counts[codes], rows])]
        suffix_lengths, sizes = (
            offsets[rows + 1] - np.arange(len(rows)),
            np.diff(offsets)[rows],
        )
        ratios = (threshold, 2 * threshold / (1 + threshold))
        in_probe_prefix, in_index_prefix = (
            suffix_lengths * ratio.denominator >= sizes * ratio.numerator
            for ratio in ratios
        )
        mask = in_probe_prefix & (counts[codes] > 1)
        member_columns = (
            members[name].to_numpy()[rows[mask]]
            for name in ("crowd", *_MEMBER_KEYS, "load", "is_open")
        )
        yield *member_columns, distinct[codes[mask]], in_index_prefix[mask]


def _verify_tiles(
    shingle_words: int, threshold: Fraction, tiles: pa.Table, bounds: np.ndarray
) -> Iterator[tuple]:
    """Yield edges from members to the minimum id of their component within the tile, with an ``is_settled`` flag.

    The first block's largest component is the same in every tile containing that block, so all members settled
    against the same block are connected to each other.
    """
    ids = tiles["doc_id"].to_numpy()
    texts = tiles["text"].fill_null("")
    for left, right in iter_tile_slices(tiles, bounds):
        rows = slice(left.start, right.stop)
        shingles, offsets = TokenizedTexts.between_spaces(
            texts[rows].to_pylist()
        ).shingles(shingle_words)
        sizes = np.diff(offsets)
        intersection = _intersection_sizes(shingles, sizes)
        union = sizes[:, None] + sizes - intersection
        pairs = np.argwhere(
            np.triu(
                (intersection * threshold.denominator >= union * threshold.numerator)
                & (intersection > 0),
                1,
            )
        )
        nodes, row_to_node = np.unique(ids[rows], return_inverse=True)
        n_left = left.stop - left.start
        left_roots = local_connected_components(
            len(nodes), *row_to_node[pairs[pairs[:, 1] < n_left].T]
        )
        largest_component = np.bincount(left_roots[row_to_node[:n_left]]).argmax()
        roots = local_connected_components(len(nodes), *row_to_node[pairs.T])
        is_settled = roots == roots[largest_component]
        should_emit = is_settled | (nodes[roots] != nodes)
        yield nodes[should_emit], nodes[roots][should_emit], is_settled[should_emit]


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying incidence matrices of their shared shingles."""
    order = np.argsort(shingles)
    run_bounds = find_run_boundaries(shingles[order])
    doc_freqs = np.diff(run_bounds)
    run_starts = run_bounds[:-1][doc_freqs > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    width = max(1, _MATRIX_CELLS // len(sizes))
    for start in range(0, len(run_starts), width):
        counts = doc_freqs[start : start + width]
        incidence = np.zeros((len(sizes), len(counts)), np.float32)
        incidence[
            set_ids[concat_ranges(run_starts[start : start + width], counts)],
            np.repeat(np.arange(len(counts)), counts),
        ] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection
