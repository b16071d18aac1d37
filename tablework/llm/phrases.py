"""Compute exact phrase (n-gram) counts for a corpus and rank its collocations.

1. The first scan counts words. The total determines the number of prefix partitions.
2. In the second scan, each task counts phrases in a HAT-trie and spills it when full. Subtrees are partitioned by their
   two-word prefix, producing one sorted, compressed run per partition. Only prefixes whose words are frequent enough to
   cause skew are salted across several partitions, using a hash that includes the remaining words.
3. Each partition's runs are merged, and only frequent phrases are emitted as rows.

The number of runs per spill is capped; otherwise a very large corpus would leave only a phrase or two in each. When
there are more partitions than that, a run spans a range of them, and further passes merge these runs and split them
into narrower ones.

Word ids are task-local and runs store the full phrase text, so no vocabulary is broadcast and hash collisions cannot
affect the counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.llm.hat_trie import HatTrie
from tablework.llm.text import (
    lengths_to_offsets,
    set_default_arrow_batch_size,
    find_run_boundaries,
    mix64,
)
from tablework.operators.joins import lookup_join
from tablework.operators.ordered import OrderedRows
from tablework.session import materialize

SCORE_SCALE = 1_000_000

# Segment delimiters, which phrases never cross, and the word separators within a segment.
PIECE_ENDS, SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"

_IN_WORD, _IN_SPACE, _AT_END = range(3)
_BYTE_KINDS = bytes(
    _AT_END if byte in PIECE_ENDS else _IN_SPACE if byte in SPACES else _IN_WORD
    for byte in range(256)
)

# Only words with more than 1 / _MAX_HOT_WORDS of all occurrences are salted, which bounds the number of hot words.
_MAX_HOT_WORDS = 4096
_BATCH_WORDS = 1 << 17
_PARTITIONS_PER_TASK = 4
_COUNTS_SCHEMA = "line string, count bigint"
_RUN_SCHEMA = "partition bigint, lines binary, counts binary, places binary"


@dataclass(frozen=True)
class Limits:
    """Phrase capacities of a hash container, a task's trie and a prefix partition, and the maximum runs per spill.

    These settings do not affect results.
    """

    container: int = 1 << 15
    trie: int = 1 << 20
    partition: int = 1 << 20
    fan_out: int = 1 << 14

    def __post_init__(self) -> None:
        if min(self.container, self.trie, self.partition) < 1 or self.fan_out < 2:
            raise ValueError("Limits must be 1 or more, and fan_out 2 or more")


def rank_collocations(
    documents: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    absorbing_share: float = 0.5,
    top: int | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Rank the phrases of 2 to ``max_words`` words that occur at least ``min_count`` times, per ``lang``.

    A phrase with count ``a``, split into parts with counts ``l`` and ``r``, scores floor(10^6 a^2 / (l r)). The
    lowest-scoring split is used, with ties going to the first. A phrase is dropped if a longer candidate containing it
    accounts for at least ``absorbing_share`` of its occurrences. Returns ``lang``, ``rank`` (1-based, up to ``top``),
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's total word count) and ``score``. Ties in score are broken by
    ``a`` descending, then by the phrase's byte order.

    See :func:`count_phrases` for tokenization and edge cases.
    """
    counts = count_phrases(documents, max_words, min_count, limits)
    totals = counts.filter("n_words = 1").groupBy("lang").agg(F.sum("count").alias("n"))
    # A subphrase is at least as frequent as its phrase, so this filter retains every candidate's subphrases.
    frequent = counts.filter(F.col("count") >= min_count)
    candidates = frequent.filter("n_words > 1").selectExpr(
        "*", "count AS a", "split(phrase, ' ') AS words"
    )

    ratio = Fraction(str(absorbing_share))
    is_subsumed = (
        _to_decimal("longer") * ratio.denominator >= _to_decimal("a") * ratio.numerator
    )
    scored = _weakest_splits(candidates, frequent).join(
        _enclosing_counts(candidates), ["lang", "phrase"], "left"
    )
    ranked = _rank_phrases(
        materialize(
            scored.filter(F.isnull("longer") | ~is_subsumed).drop("longer"),
            "collocations",
        )
    )
    ranked = ranked if top is None else ranked.filter(F.col("rank") <= top)
    return lookup_join(ranked, totals, ["lang"]).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def count_phrases(
    documents: DataFrame,
    max_words: int = 3,
    min_count: int = 1,
    limits: Limits = Limits(),
) -> DataFrame:
    """Count all words, and phrases of up to ``max_words`` words that occur at least ``min_count`` times, per ``lang``.

    Returns ``lang``, ``phrase`` (space-separated words), ``n_words`` and ``count``. A-Z are lowercased. Each ``text``
    is split into segments on :data:`PIECE_ENDS` and then into words on :data:`SPACES`. Occurrences may overlap.

    Texts are never truncated. Null and empty texts have no words, a null ``lang`` defaults to 'und', and duplicate rows
    are all counted. Other columns are ignored, and empty input returns an empty result.
    """
    if not 2 <= max_words <= 7:
        raise ValueError("max_words must be from 2 to 7")
    set_default_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        F.hex(F.coalesce(F.col("lang").cast("string"), F.lit("und")))
        .cast("binary")
        .alias("lang"),
        F.concat(F.make_valid_utf8(F.col("text").cast("string")), F.lit("\n"))
        .cast("binary")
        .alias("text"),
    ).filter(F.isnotnull("text"))

    word_counts = (
        texts.mapInArrow(_count_words, _COUNTS_SCHEMA)
        .groupBy("line")
        .agg(F.sum("count").alias("count"))
    )
    word_counts = materialize(word_counts, "words")
    layout = _PartitionLayout.of(word_counts, max_words, limits)
    runs = texts.mapInArrow(partial(_spill_runs, layout), _RUN_SCHEMA)
    for span, next_span in pairwise(layout.spans):
        runs = _repartition_runs(runs, layout, span).mapInArrow(
            partial(_split_wide_runs, next_span, limits), _RUN_SCHEMA
        )
    merged = _repartition_runs(runs, layout, 1).mapInArrow(
        partial(_merge_runs, min_count, limits), _COUNTS_SCHEMA
    )
    phrase_counts = materialize(merged, "phrases")

    def parse_lines(counts: DataFrame, n_words: Column) -> DataFrame:
        parts = F.split(F.rtrim("line"), " ", 2)
        parsed = counts.select(
            F.unhex(parts[0]).cast("string").alias("lang"),
            parts[1].alias("phrase"),
            "count",
        )
        return parsed.select("lang", "phrase", n_words.alias("n_words"), "count")

    return parse_lines(word_counts, F.lit(1)).union(
        parse_lines(phrase_counts, F.size(F.split("phrase", " ")))
    )


def _repartition_runs(
    runs: DataFrame, layout: _PartitionLayout, span: int
) -> DataFrame:
    """Repartition runs so that each task gets a few prefix partitions' worth of data, regardless of corpus size.

    Runs with a ``span`` above 1 are only partially merged, so they can be salted across any number of tasks.
    """
    n_cores = runs.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        min(layout.n_partitions, 2 * n_cores),
        layout.n_partitions // _PARTITIONS_PER_TASK,
    )
    salt_cols = (
        [F.pmod(F.hash("lines"), F.lit(span // _PARTITIONS_PER_TASK + 1))]
        if span > 1
        else []
    )
    return runs.repartition(n_tasks, "partition", *salt_cols).sortWithinPartitions(
        "partition"
    )


def _to_decimal(count_col: str) -> Column:
    return F.col(count_col).cast("decimal(19, 0)")


def _weakest_splits(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    splits = candidates.selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS k"
    ).selectExpr(
        "lang",
        "phrase",
        "a",
        "k",
        "array_join(slice(words, 1, k), ' ') AS head",
        "array_join(slice(words, k + 1, n_words), ' ') AS rest",
    )
    for part_col, count_col in (("head", "l"), ("rest", "r")):
        splits = lookup_join(
            splits,
            frequent.selectExpr(
                "lang", f"phrase AS {part_col}", f"count AS {count_col}"
            ),
            ["lang", part_col],
        )
    score = F.call_function(
        "div",
        _to_decimal("a") * _to_decimal("a") * SCORE_SCALE,
        _to_decimal("l") * _to_decimal("r"),
    )
    weakest_split = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(weakest_split)
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def _enclosing_counts(candidates: DataFrame) -> DataFrame:
    """For each subphrase, return the maximum count among the longer candidates that contain it, as ``longer``."""
    with_lengths = candidates.filter("n_words > 2").selectExpr(
        "*", "explode(sequence(2, n_words - 1)) AS n_inner"
    )
    with_positions = with_lengths.selectExpr(
        "*", "explode(sequence(1, n_words - n_inner + 1)) AS place"
    )
    subphrases = with_positions.selectExpr(
        "lang", "array_join(slice(words, place, n_inner), ' ') AS phrase", "a"
    )
    return subphrases.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def _rank_phrases(scored: DataFrame) -> DataFrame:
    """Rank phrases per language, distributing the work across tasks because the data may be skewed to one language."""
    with_sort_keys = scored.withColumns(
        {"by_score": -F.col("score"), "by_count": -F.col("a"), "one": F.lit(1)}
    )
    ordered = OrderedRows.of(
        with_sort_keys, ["lang"], ["by_score", "by_count", "phrase"]
    )
    return ordered.with_preceding(totals={"rank": "one"}).rows.withColumn(
        "rank", F.col("rank") + 1
    )


@dataclass(frozen=True)
class _EncodedWords:
    """Dictionary-encoded words: ``codes`` indexes the distinct ``lines``, and ``pieces`` holds each word's segment id.

    A *line* is a serialized word or phrase: the hex-encoded language and then the words, each followed by a space.
    """

    lines: pa.Array
    codes: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _EncodedWords:
        text = b"".join(batch["text"].to_pylist()).lower()
        byte_kinds = np.frombuffer(text.translate(_BYTE_KINDS), np.uint8)
        in_word = byte_kinds == _IN_WORD
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        buffers = [
            None,
            *map(
                pa.py_buffer,
                (
                    lengths_to_offsets(ends - starts),
                    np.frombuffer(text, np.uint8)[in_word],
                ),
            ),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()

        langs = batch["lang"].dictionary_encode()
        vocab_size = max(len(words.dictionary), 1)
        n_words = np.diff(
            np.searchsorted(
                starts, lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
            )
        )
        word_langs = np.repeat(langs.indices.to_numpy().astype(np.int64), n_words)
        pairs = pa.array(
            word_langs * vocab_size + words.indices.to_numpy()
        ).dictionary_encode()
        lang_codes, word_codes = np.divmod(pairs.dictionary.to_numpy(), vocab_size)
        lines = _join_binary(
            langs.dictionary.take(lang_codes),
            b" ",
            words.dictionary.take(word_codes),
            b" ",
        )

        delimiter_counts = np.bincount(
            np.searchsorted(starts, np.flatnonzero(byte_kinds == _AT_END))
        )
        return cls(
            lines, pairs.indices.to_numpy(), np.cumsum(delimiter_counts)[: len(starts)]
        )


@dataclass(frozen=True)
class _PartitionLayout:
    """Key packing and partitioning scheme for phrases. ``ways`` maps each hot word to its number of salt buckets."""

    max_words: int
    limits: Limits
    n_partitions: int
    ways: dict[bytes, int]

    @classmethod
    def of(
        cls, word_counts: DataFrame, max_words: int, limits: Limits
    ) -> _PartitionLayout:
        n_words = word_counts.agg(F.sum("count")).first()[0] or 0
        words_per_partition = max(1, limits.partition // (max_words - 1))
        # Limit each subtree to a quarter of a partition.
        words_per_subtree = max(1, words_per_partition // 4)
        hot_words = word_counts.filter(
            F.col("count") > max(words_per_subtree, n_words // _MAX_HOT_WORDS)
        ).collect()
        salt_buckets = {
            line.encode(): count // words_per_subtree + 1 for line, count in hot_words
        }
        return cls(max_words, limits, n_words // words_per_partition + 1, salt_buckets)

    @property
    def spans(self) -> list[int]:
        """The number of partitions that a run covers in each pass, decreasing to 1."""
        spans = [1]
        while spans[0] * self.limits.fan_out < self.n_partitions:
            spans.insert(0, spans[0] * self.limits.fan_out)
        return spans

    @property
    def word_bits(self) -> int:
        return 63 // self.max_words

    def shift(self, position: int) -> int:
        """Return the bit offset of the word at ``position`` within a packed phrase key."""
        return (self.max_words - 1 - position) * self.word_bits

    def partitions(self, lines: list[bytes], ids: list[np.ndarray]) -> np.ndarray:
        """Hash-partition phrases, given as word ``ids`` per position, on their text so that all tasks agree."""
        hashes = np.array([zlib.crc32(line) for line in lines], np.uint64)
        salt_buckets = np.array([self.ways.get(line, 1) for line in lines], np.uint64)
        prefix_hash = phrase_hash = mix64(
            hashes[ids[0]] << np.uint64(32) | hashes[ids[1]]
        )
        for word_ids in ids[2:]:
            phrase_hash = mix64(phrase_hash + hashes[word_ids])
        salt = phrase_hash % np.minimum(salt_buckets[ids[0]], salt_buckets[ids[1]])
        return ((prefix_hash + salt) % np.uint64(self.n_partitions)).astype(
            np.min_scalar_type(self.n_partitions)
        )


class _PhraseCounter:
    """Task-local phrase counter. Its trie and word ids are reset after each spill to bound memory usage."""

    def __init__(self, layout: _PartitionLayout):
        self._layout = layout
        self._clear()

    def add(self, words: _EncodedWords) -> Iterator[pa.RecordBatch]:
        """Count the phrases in a batch, yielding the runs of any spills that this triggers."""
        layout = self._layout
        n_ids = 1 << layout.word_bits
        stride = min(_BATCH_WORDS, n_ids // 4, layout.limits.trie)
        ids = np.zeros(len(words.lines), np.int64)
        for start in range(0, len(words.codes), stride):
            window = slice(start, start + stride + layout.max_words - 1)
            codes = words.codes[window]
            if (
                self._trie.size >= layout.limits.trie
                or len(self._ids) + len(codes) >= n_ids
            ):
                yield from self.spill()
                ids[:] = 0
            new_codes = np.flatnonzero(
                (np.bincount(codes, minlength=len(ids)) > 0) & (ids == 0)
            )
            ids[new_codes] = [
                self._ids.setdefault(line, len(self._ids))
                for line in words.lines.take(new_codes).to_numpy(False)
            ]
            self._trie.add(
                *np.unique(
                    self._keys(ids[codes], words.pieces[window], stride),
                    return_counts=True,
                )
            )

    def spill(self) -> Iterator[pa.RecordBatch]:
        """Flush the trie to runs, sorted by partition and then by line in byte order."""
        layout, lines = self._layout, list(self._ids)
        keys, counts = map(np.concatenate, zip(*self._trie.in_order()))
        self._clear()
        ids = [
            ((keys >> layout.shift(pos)) % (1 << layout.word_bits)).astype(np.int32)
            for pos in range(layout.max_words)
        ]
        prefixed_words = pa.array(lines, pa.large_binary())
        words = pa.array([line.partition(b" ")[2] for line in lines], pa.large_binary())

        ranks = np.argsort(pc.sort_indices(prefixed_words).to_numpy())
        order = np.argsort(
            sum(
                ranks[word_ids] << layout.shift(pos) for pos, word_ids in enumerate(ids)
            )
        )
        partitions = layout.partitions(lines, ids)[order]
        partition_order = np.argsort(partitions, kind="stable")
        order, partitions = order[partition_order], partitions[partition_order]

        phrase_lines = _join_binary(
            prefixed_words.take(ids[0][order]),
            *(words.take(word_ids[order]) for word_ids in ids[1:]),
            b"\n",
        )
        yield from _pack_runs(phrase_lines, counts[order], partitions, layout.spans[0])

    def _clear(self) -> None:
        self._trie = HatTrie(
            self._layout.max_words,
            self._layout.word_bits,
            self._layout.limits.container,
        )
        # Id 0 pads phrases shorter than max_words and decodes to an empty string.
        self._ids = {b"": 0}

    def _keys(
        self, ids: np.ndarray, segment_ids: np.ndarray, n_starts: int
    ) -> np.ndarray:
        """Return a packed key for each phrase that starts in the first ``n_starts`` words and stays in one segment."""
        keys = ids[:n_starts] << self._layout.shift(0)
        key_arrays = []
        for pos in range(1, self._layout.max_words):
            last_words = slice(pos, pos + n_starts)
            keys = keys[: len(ids[last_words])] | ids[last_words] << self._layout.shift(
                pos
            )
            key_arrays.append(keys[segment_ids[last_words] == segment_ids[: len(keys)]])
        return np.concatenate(key_arrays)


def _join_binary(*parts: pa.Array | bytes) -> pa.Array:
    parts = [
        pa.scalar(part) if isinstance(part, bytes) else part for part in (*parts, b"")
    ]
    return pc.binary_join_element_wise(
        *(part.cast(pa.large_binary()) for part in parts)
    )


def _to_count_batch(lines: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"line": lines.cast(pa.string()), "count": counts})


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in map(_EncodedWords.of, filter(len, batches)):
        yield _to_count_batch(words.lines, np.bincount(words.codes))


def _spill_runs(
    layout: _PartitionLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counter = _PhraseCounter(layout)
    for words in map(_EncodedWords.of, filter(len, batches)):
        yield from counter.add(words)
    yield from counter.spill()


def _pack_runs(
    lines: pa.Array, counts: np.ndarray, partitions: np.ndarray, span: int
) -> Iterator[pa.RecordBatch]:
    """Split newline-terminated lines, already sorted by partition, into compressed runs of ``span`` partitions.

    A run is keyed by its first ``partition``. Multi-partition runs store each line's partition offset in ``places``.
    """
    if not len(lines):
        return
    offsets = np.frombuffer(lines.buffers()[1], np.int64)
    text = lines.buffers()[2]
    partition_offsets = partitions % span
    bounds = find_run_boundaries(partitions - partition_offsets)
    compress = zstandard.ZstdCompressor(level=1).compress
    runs = list(pairwise(bounds.tolist()))

    def compress_per_run(values: np.ndarray) -> list[bytes]:
        return [
            compress(values[start:end].astype(np.int64, copy=False).tobytes())
            for start, end in runs
        ]

    yield pa.record_batch(
        {
            "partition": (partitions - partition_offsets)[bounds[:-1]].astype(np.int64),
            "lines": [
                compress(text[offsets[start] : offsets[end]]) for start, end in runs
            ],
            "counts": compress_per_run(counts),
            "places": (
                compress_per_run(partition_offsets)
                if span > 1
                else pa.nulls(len(runs), pa.binary())
            ),
        }
    )


@dataclass(frozen=True)
class _Run:
    """Distinct lines with their counts and partition ids."""

    lines: pa.Array
    counts: np.ndarray
    partitions: np.ndarray

    @classmethod
    def merged(cls, runs: list[_Run]) -> _Run:
        """Merge runs into one sorted by line, using Arrow's merge sort, and sum the counts of duplicate lines."""
        lines = pa.concat_arrays([run.lines for run in runs])
        order = pc.sort_indices(lines).to_numpy()
        lines = lines.take(order)
        starts = np.flatnonzero(
            np.concatenate(
                [[True], pc.not_equal(lines[1:], lines[:-1]).to_numpy(False)]
            )
        )
        counts = np.add.reduceat(
            np.concatenate([run.counts for run in runs])[order], starts
        )
        return cls(
            lines.take(starts),
            counts,
            np.concatenate([run.partitions for run in runs])[order[starts]],
        )


def _unpack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable[_Run]]:
    """Lazily deserialize runs, grouped by the partition range that they cover."""
    decompress = zstandard.ZstdDecompressor().decompress

    def unpack(
        partition: int, lines: bytes, counts: bytes, partition_offsets: bytes | None
    ) -> _Run:
        decoded_lines = pc.split_pattern(
            pa.array([decompress(lines)[:-1]], pa.large_binary()), b"\n"
        ).values
        decoded_offsets = (
            np.frombuffer(decompress(partition_offsets), np.int64)
            if partition_offsets
            else 0
        )
        partitions = np.broadcast_to(partition + decoded_offsets, len(decoded_lines))
        return _Run(
            decoded_lines, np.frombuffer(decompress(counts), np.int64), partitions
        )

    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    return (
        (unpack(*row) for row in group) for _, group in groupby(rows, itemgetter(0))
    )


def _split_wide_runs(
    span: int, limits: Limits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge wide runs in spill-sized chunks and split them into runs of ``span`` partitions."""

    def merge_and_split(runs: list[_Run]) -> Iterator[pa.RecordBatch]:
        run = _Run.merged(runs)
        order = np.argsort(run.partitions, kind="stable")
        return _pack_runs(
            _join_binary(run.lines.take(order), b"\n"),
            run.counts[order],
            run.partitions[order],
            span,
        )

    for group in _unpack_runs(batches):
        runs, n_buffered = [], 0
        for run in group:
            if n_buffered >= limits.trie:
                yield from merge_and_split(runs)
                runs, n_buffered = [], 0
            runs.append(run)
            n_buffered += len(run.lines)
        yield from merge_and_split(runs)


def _merge_runs(
    min_count: int, limits: Limits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each partition's runs and filter by ``min_count``. Merging incrementally frees the memory of duplicates."""
    for group in _unpack_runs(batches):
        runs, n_buffered = [], 0
        for run in group:
            runs.append(run)
            if (n_buffered := n_buffered + len(run.lines)) > max(
                limits.partition, len(runs[0].lines)
            ):
                runs, n_buffered = [_Run.merged(runs)], 0
        merged_run = _Run.merged(runs) if n_buffered else runs[0]
        is_frequent = merged_run.counts >= min_count
        yield _to_count_batch(
            merged_run.lines.filter(is_frequent), merged_run.counts[is_frequent]
        )
