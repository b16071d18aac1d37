"""Detect benchmark contamination in training texts using spaced seeds (Ma, Tromp and Li, Bioinformatics 2002).

A mask hashes the words at its ``#`` positions and ignores those at ``-``, so a substitution changes only some seeds.
Documents and benchmark items are joined on seed, and each resulting alignment is verified word by word.
The corpus is scanned once and never shuffled: a size-capped Bloom filter selects only the spans around candidate hits.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.arrays import let
from tablework.llm.text import (
    HASH_BASE,
    TokenizedTexts,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from tablework.operators.joins import lookup_join
from tablework.session import materialize

# For any 2 substitutions in a 13-word window, at least one of these masks matches seven unchanged words.
MASKS = ("#######", "###-#--###", "##--###--##")

# The Bloom filter uses a 64-bit word per seed, up to 32 MB. Beyond that, it just passes more false positives to the join.
_MAX_FILTER_WORDS = 1 << 22
_FILTER_SHIFTS = (40, 46, 52, 58)

# Runs of hits longer than this many words are split into multiple spans, since each alignment carries a copy of its span.
_STRETCH_WORDS = 2048

# A seed that occurs more often than this across benchmark items is boilerplate and is not a selective join key.
_COMMON_SEED = 8

_SEEDED_SCHEMA = (
    "words array<bigint>, seeds array<struct<seed: bigint, place: int, mask: int>>"
)
_SPAN_SCHEMA = f"{_SEEDED_SCHEMA}, starts array<int>, ends array<int>, text_hash bigint, run_start bigint, first_word bigint"
_COMPLETIONS_TYPE = "array<array<array<int>>>"


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    substitutions: int = 2,
    masks: Sequence[str] = MASKS,
    key: str = "doc_id",
) -> DataFrame:
    """Find spans matching an item (``item_id``, ``text``) with at most ``substitutions`` mismatches in ``window`` words.

    Returns ``key``, ``item_id``, ``start`` and ``end`` (zero-based code point offsets, end exclusive) and ``n_matched``,
    the number of matching words. There are no false negatives: masks that cannot guarantee this raise ``ValueError``.
    Words are case-insensitive alphanumeric runs, or single letters in scripts without spaces. An item too short for the
    rule must match in full. There is no minimum length, so exclude bare answers such as "yes" from the benchmark.

    Texts are never truncated. Null or empty texts and items never match; null keys and item ids are preserved.
    Results are deduplicated, but identical items with different ids are reported separately. Other columns are ignored.
    If either input is empty, the result is empty.
    """
    if not is_lossless(masks, window, substitutions):
        raise ValueError(f"The masks {masks} would miss overlaps of {window} words")
    seed_items = partial(_seed_items, masks, window - substitutions)
    items = map_texts(benchmark, seed_items, _SEEDED_SCHEMA, ["item_id"]).filter(
        F.size("words") > 0
    )
    items = materialize(
        items.withColumn("item", F.monotonically_increasing_id()), "items"
    )

    used_ids = {
        mask_id
        for (mask_id,) in items.select(F.explode("seeds.mask")).distinct().collect()
    }
    used_masks = {
        mask_id: mask
        for mask_id, mask in _number_masks(masks, window - substitutions).items()
        if mask_id in used_ids
    }
    extract_spans = partial(
        _extract_candidate_spans,
        used_masks,
        window,
        _build_seed_filter(items.select(F.inline("seeds"))),
    )
    keyed_docs = documents.select(F.col(key).alias("row_key"), "text")
    spans = map_texts(keyed_docs, extract_spans, _SPAN_SCHEMA, ["row_key"])
    spans = materialize(
        spans.withColumn("stretch", F.monotonically_increasing_id()), "stretches"
    )

    alignments = _candidate_alignments(spans, items, masks, window, substitutions)
    aligned = alignments.join(
        items.selectExpr("item", "item_id", "words AS item_words"), "item"
    )
    overlaps = _verified(
        aligned.join(spans.drop("seeds"), "stretch"), window, window - substitutions
    )
    return (
        _merge_split_overlaps(overlaps)
        .distinct()
        .toDF(key, "item_id", "start", "end", "n_matched")
    )


def mark_contaminated(
    documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", **rule
) -> DataFrame:
    """Return each row's ``key``, ``contaminated`` flag, sorted ``item_ids`` and ``n_matched`` for its longest overlap.

    See :func:`find_overlaps` for the ``rule`` options and edge cases. Rows with equal or null keys share one result.
    """
    keyed_docs = documents.select(
        F.struct(F.col(key).alias("value")).alias("row_key"), "text"
    )
    grouped = find_overlaps(keyed_docs, benchmark, key="row_key", **rule).groupBy(
        "row_key"
    )
    summary = grouped.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("n_matched").alias("longest"),
    )
    return lookup_join(
        keyed_docs.select("row_key"), summary, ["row_key"], "left"
    ).select(
        F.col("row_key.value").alias(key),
        F.isnotnull("longest").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("longest", F.lit(0)).alias("n_matched"),
    )


def is_lossless(masks: Sequence[str], window: int, substitutions: int) -> bool:
    """Return whether at least one mask still matches for every placement of the substitutions in a window."""
    placements = [
        {shift + pos for pos in _match_positions(mask)}
        for mask in masks
        for shift in range(window - len(mask) + 1)
    ]
    return all(
        any(positions.isdisjoint(mismatches) for positions in placements)
        for mismatches in combinations(range(window), substitutions)
    )


def _match_positions(mask: str) -> list[int]:
    return [pos for pos, char in enumerate(mask) if char == "#"]


def _number_masks(masks: Sequence[str], n_agreeing: int) -> dict[int, str]:
    """Assign mask ids: spaced masks count from 0, and contiguous masks for short items use their negated length."""
    return dict(enumerate(masks)) | {
        -length: "#" * length for length in range(1, n_agreeing)
    }


def _candidate_alignments(
    spans: DataFrame,
    items: DataFrame,
    masks: Sequence[str],
    window: int,
    substitutions: int,
) -> DataFrame:
    """Return the distinct alignments to verify: span id (``stretch``), ``item`` and word offset (``shift``).

    A direct join on boilerplate seeds would pair every item containing the phrase with every text containing it.
    These hot keys are instead extended in every possible way to the required word count, so only true overlaps join.
    """
    item_seeds = items.select("item", F.inline("seeds")).withColumnRenamed(
        "place", "item_place"
    )
    hot_seeds = (
        item_seeds.filter("mask >= 0")
        .groupBy("seed")
        .count()
        .filter(F.col("count") > _COMMON_SEED)
        .select("seed")
    )
    span_seeds = spans.select("stretch", F.inline("seeds"))
    alignment_cols = [
        "stretch",
        "item",
        (F.col("place") - F.col("item_place")).alias("shift"),
    ]
    if hot_seeds.isEmpty():
        return span_seeds.join(item_seeds, "seed").select(*alignment_cols).distinct()

    def extend_hot_seeds(df: DataFrame, id_col: str) -> DataFrame:
        def with_context(seed: Column) -> Column:
            positions = F.sequence(seed["place"] - window, seed["place"] + window)
            return seed.withField(
                "context", F.transform(positions, lambda pos: F.get("words", pos))
            )

        def hash_completion(positions: Column) -> Column:
            extra_words = F.transform(
                positions, lambda pos: F.get("context", pos + window)
            )
            return let(
                extra_words,
                lambda words: F.when(
                    ~F.exists(words, F.isnull), F.xxhash64("seed", positions, words)
                ),
            )

        seeds = lookup_join(
            df.select(id_col, F.inline(F.transform("seeds", with_context))),
            hot_seeds,
            ["seed"],
            "semi",
        )
        completions = F.from_json(
            F.lit(
                json.dumps(
                    [_mask_completions(mask, window, substitutions) for mask in masks]
                )
            ),
            _COMPLETIONS_TYPE,
        )
        extended_seeds = F.array_compact(
            F.transform(F.get(completions, "mask"), hash_completion)
        )
        return seeds.select(id_col, "place", F.explode(extended_seeds).alias("seed"))

    # Extended seeds with the same (item, position) postings produce the same alignments, so deduplicate by fingerprint.
    extended_item_seeds = materialize(
        extend_hot_seeds(items, "item").withColumnRenamed("place", "item_place"),
        "seeds",
    )
    fingerprints = extended_item_seeds.groupBy("seed").agg(
        F.bit_xor(F.xxhash64("item", "item_place")).alias("roster")
    )
    postings = (
        lookup_join(extended_item_seeds, fingerprints, ["seed"]).drop("seed").distinct()
    )
    hot_matches = (
        lookup_join(extend_hot_seeds(spans, "stretch"), fingerprints, ["seed"])
        .drop("seed")
        .distinct()
        .join(postings, "roster")
    )
    rare_matches = span_seeds.join(
        lookup_join(item_seeds, hot_seeds, ["seed"], "anti"), "seed"
    )
    return (
        rare_matches.select(*alignment_cols)
        .union(hot_matches.select(*alignment_cols))
        .distinct()
    )


def _mask_completions(
    mask: str, window: int, substitutions: int
) -> list[tuple[int, ...]]:
    """Return every set of extra positions, relative to the mask's start, that extends the mask to a full overlap."""
    positions = _match_positions(mask)
    starts = range(positions[-1] - window + 1, positions[0] + 1)
    n_extra = max(0, window - substitutions - len(positions))
    free_positions = (
        [pos for pos in range(start, start + window) if pos not in positions]
        for start in starts
    )
    return sorted(
        {
            completion
            for candidates in free_positions
            for completion in combinations(candidates, n_extra)
        }
    )


def _extract_seeds(
    masks: Mapping[int, str],
    words: TokenizedTexts,
    hashes: np.ndarray,
    seed_filter: np.ndarray | None = None,
) -> np.ndarray:
    """Return the hash, start and mask id of each seed that fits in one text and passes the filter, sorted by start."""
    seed_table = [np.zeros((3, 0), np.int64)]
    for mask_id, mask in masks.items():
        seeds = np.full(max(0, len(hashes) - len(mask) + 1), mask_id).view(np.uint64)
        for pos in _match_positions(mask):
            seeds = seeds * np.uint64(HASH_BASE) + hashes[pos : pos + len(seeds)]
        seeds, seed_starts = mix64(seeds).view(np.int64), np.arange(len(seeds))
        for shift in _FILTER_SHIFTS if seed_filter is not None else ():
            is_bit_set = (
                seed_filter[seeds & (len(seed_filter) - 1)] >> ((seeds >> shift) & 63)
                & 1
            ).astype(bool)
            seeds = seeds[is_bit_set]
            seed_starts = seed_starts[is_bit_set]
        in_bounds = (
            seed_starts + len(mask)
            <= words.offsets[np.searchsorted(words.offsets, seed_starts, "right")]
        )
        seed_table.append(
            [
                seeds[in_bounds],
                seed_starts[in_bounds],
                np.full(in_bounds.sum(), mask_id),
            ]
        )
    seed_table = np.concatenate(seed_table, axis=1)
    return seed_table[:, np.argsort(seed_table[1], kind="stable")]


def _build_seeded_spans(
    hashes: np.ndarray,
    seed_table: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    n_seeds: np.ndarray,
) -> dict:
    """Build the word and seed lists for the spans from ``starts`` to ``ends``, assigning seeds to spans in order."""
    seeds, seed_starts, mask_ids = np.ascontiguousarray(seed_table)
    fields = [
        seeds,
        (seed_starts - np.repeat(starts, n_seeds)).astype(np.int32),
        mask_ids.astype(np.int32),
    ]
    return {
        "words": _to_list_array(
            hashes[concat_ranges(starts, ends - starts)].view(np.int64), ends - starts
        ),
        "seeds": _to_list_array(
            pa.StructArray.from_arrays(fields, ["seed", "place", "mask"]), n_seeds
        ),
    }


def _to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def _seed_items(masks: Sequence[str], n_agreeing: int, texts: list[str]) -> dict:
    """Compute spaced seeds for each benchmark item. Short items get a single seed covering all their words."""
    words = TokenizedTexts.of_letters(texts, split_spaceless=True)
    hashes = words.hashes()
    _, seed_starts, mask_ids = seed_table = _extract_seeds(
        _number_masks(masks, n_agreeing), words, hashes
    )
    item_lengths = words.counts[words.texts[seed_starts]]
    seed_table = seed_table[
        :, np.where(item_lengths < n_agreeing, mask_ids == -item_lengths, mask_ids >= 0)
    ]
    n_seeds = np.diff(np.searchsorted(seed_table[1], words.offsets))
    return _build_seeded_spans(
        hashes, seed_table, words.offsets[:-1], words.offsets[1:], n_seeds
    )


def _build_seed_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets a few bits of a single 64-bit word."""
    n_words = min(1 << item_seeds.count().bit_length(), _MAX_FILTER_WORDS)
    bits_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    slots = (
        item_seeds.groupBy(F.expr(f"seed & {n_words - 1}").alias("slot"))
        .agg(F.expr(f"bit_or({bits_sql})"))
        .toArrow()
    )
    seed_filter = np.zeros(n_words, np.int64)
    seed_filter[slots[0].to_numpy()] = slots[1].to_numpy()
    return seed_filter


def _extract_candidate_spans(
    masks: Mapping[int, str], window: int, seed_filter: np.ndarray, texts: list[str]
) -> dict:
    """Extract ``window`` words on either side of each Bloom filter hit and merge overlapping spans.

    A long run of hits is split into multiple spans that share the same ``text_hash`` and ``run_start``.
    """
    words = TokenizedTexts.of_letters(texts, split_spaceless=True)
    hashes = words.hashes()
    _, seed_starts, _ = seed_table = _extract_seeds(masks, words, hashes, seed_filter)
    text_idx = np.searchsorted(words.offsets, seed_starts, "right") - 1
    context_starts = np.maximum(seed_starts - window, words.offsets[text_idx])
    context_ends = np.minimum(seed_starts + window, words.offsets[text_idx + 1])
    is_span_start = context_starts >= np.concatenate([[0], context_ends[:-1]])
    run_starts = seed_starts[is_span_start][np.cumsum(is_span_start) - 1]
    is_span_start |= (
        np.diff((seed_starts - run_starts) // _STRETCH_WORDS, prepend=0) > 0
    )
    starts = context_starts[is_span_start]
    ends = context_ends[np.roll(is_span_start, -1)]
    rows = text_idx[is_span_start]
    word_idx = concat_ranges(starts, ends - starts)
    text_offsets = np.repeat(words.text_offsets[rows], ends - starts)
    text_hashes = {row: zlib.crc32(texts[row].encode()) for row in set(rows)}
    return {
        "row": rows,
        **_build_seeded_spans(
            hashes,
            seed_table,
            starts,
            ends,
            np.diff(np.flatnonzero(is_span_start), append=len(seed_starts)),
        ),
        "starts": _to_list_array(
            (words.starts[word_idx] - text_offsets).astype(np.int32), ends - starts
        ),
        "ends": _to_list_array(
            (words.ends[word_idx] - text_offsets).astype(np.int32), ends - starts
        ),
        "text_hash": [text_hashes[row] for row in rows],
        "run_start": run_starts[is_span_start] - words.offsets[rows],
        "first_word": starts - words.offsets[rows],
    }


def _verified(aligned: DataFrame, window: int, n_agreeing: int) -> DataFrame:
    """Keep alignments with ``n_agreeing`` matching words in a window. Overlaps span the first to last such window."""
    aligned_range = F.expr(
        "sequence(greatest(0, shift), least(size(words), size(item_words) + shift) - 1)"
    )
    match_positions = F.filter(
        aligned_range,
        lambda pos: F.get("words", pos) == F.get("item_words", pos - F.col("shift")),
    )
    min_matches = F.least(F.lit(n_agreeing), F.size("item_words"))
    windows = F.zip_with(
        "equal",
        F.slice("equal", min_matches, F.size("equal")),
        lambda first, last: F.when(
            last - first < window, F.struct(first.alias("first"), last.alias("last"))
        ),
    )
    candidates = aligned.withColumn("equal", match_positions).withColumn(
        "windows", F.array_compact(windows)
    )
    candidates = candidates.withColumns(
        {"first": F.array_min("windows.first"), "last": F.array_max("windows.last")}
    )
    overlap_positions = F.filter(
        "equal", lambda pos: pos.between(F.col("first"), F.col("last"))
    )
    return candidates.filter(F.isnotnull("first")).withColumns(
        {
            "start": F.get("starts", "first"),
            "end": F.get("ends", "last"),
            "matched": F.transform(overlap_positions, lambda pos: pos - F.col("shift")),
        }
    )


def _merge_split_overlaps(parts: DataFrame) -> DataFrame:
    """Merge overlaps that were split across spans. The number of parts per overlap is bounded by the item's length."""
    group_cols = ["row_key", "item_id", "item", "text_hash", "run_start", "shift"]
    parts = parts.withColumn("shift", F.col("first_word") + F.col("shift")).select(
        *group_cols, "start", "end", "matched"
    )
    n_matched = F.size(F.array_distinct(F.flatten(F.collect_list("matched"))))
    return (
        parts.distinct()
        .groupBy(*group_cols)
        .agg(F.min("start"), F.max("end"), n_matched)
        .drop(*group_cols[2:])
    )
