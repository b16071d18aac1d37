"""SentencePiece N-best encoding and decoding (Kudo, ACL 2018).

The pieces that occur in a text form a lattice, and a segmentation's score is the sum of its piece scores. A forward
Viterbi pass computes the best score up to each position. A backward A* search then uses those scores as its heuristic.
The heuristic is exact, so segmentations are produced best first with no wasted expansions.

For a unigram model, the best segmentation matches the ``sentencepiece`` library. A BPE model only ranks its pieces, and
summing ranks would favour many short pieces, so ranks are converted to log-probabilities using Zipf's law. The best
path then has about the same length as the library's BPE output, and mostly the same pieces.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, islice
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from tablework.llm.text import (
    to_code_points,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)

SPACE_MARKER = "▁"

# An out-of-vocabulary character scores this much below the lowest-scoring piece, as in the sentencepiece library.
UNKNOWN_PENALTY = 10.0

# Sentinel piece ids, used as negative indices into two extra entries at the end of the score table.
_NO_PIECE, _UNKNOWN = -1, -2

# Spans longer than this are too rare to benefit from vectorisation.
_LONG_SPAN_LENGTH = 64

_CHANGES_TYPE = "array<struct<start: int, end: int, ids: array<int>>>"
_ENCODED_SCHEMA = f"ids array<int>, score double, alternatives array<struct<score: double, changes: {_CHANGES_TYPE}>>"


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece model with its pieces in a double-array trie, for vectorised matching from all positions.

    ``reader`` is the underlying ``SentencePieceProcessor``, which provides the model's normalisation rules.
    """

    reader: SentencePieceProcessor
    scores: np.ndarray
    spellings: pa.Array
    byte_ids: np.ndarray | None
    letter_of: np.ndarray
    base: np.ndarray
    parent: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, model_proto: bytes) -> Vocabulary:
        """Build a vocabulary from a serialised model. Control, unused and byte pieces are never matched in text."""
        processor = SentencePieceProcessor(model_proto=model_proto)
        ids = range(processor.get_piece_size())
        bytes_by_id = {
            i: int(processor.id_to_piece(i)[1:-1], 16)
            for i in ids
            if processor.is_byte(i)
        }
        special_ids = {
            i
            for i in ids
            if processor.is_control(i)
            or processor.is_unknown(i)
            or processor.is_unused(i)
        }
        texts = {
            i: processor.id_to_piece(i).replace(SPACE_MARKER, " ")
            for i in set(ids) - special_ids - bytes_by_id.keys()
        }
        piece_bytes = [
            (
                bytes([bytes_by_id[i]])
                if i in bytes_by_id
                else (texts[i] if i in texts else processor.decode([i])).encode()
            )
            for i in ids
        ]
        scores = np.array([processor.get_score(i) for i in ids])
        matchable_ids = sorted(texts)
        if not _is_unigram(processor):
            scores[matchable_ids] = _zipf_scores(scores[matchable_ids])
        scores = np.append(
            scores, [scores[matchable_ids].min() - UNKNOWN_PENALTY, -np.inf]
        )
        byte_ids = (
            np.array(sorted(bytes_by_id, key=bytes_by_id.get), np.int32)
            if bytes_by_id
            else None
        )
        return cls(
            processor,
            scores,
            pa.array(piece_bytes, pa.binary()),
            byte_ids,
            *_build_double_array(texts),
        )

    def normalised(self, text: str) -> str:
        """Apply the model's normalisation rules. A literal space marker in the input stays distinct from a space."""
        if SPACE_MARKER not in text:
            return self.reader.normalize(text).replace(SPACE_MARKER, " ")
        used_chars = set(text)
        placeholder = next(
            char for char in map(chr, count(0xF0000)) if char not in used_chars
        )
        return self.normalised(text.replace(SPACE_MARKER, placeholder)).replace(
            placeholder, SPACE_MARKER
        )

    def unknown_ids(self, characters: str) -> np.ndarray:
        """Encode out-of-vocabulary characters with byte fallback if the model supports it, or else the unknown id."""
        if self.byte_ids is None:
            return np.full(len(characters), self.reader.unk_id(), np.int32)
        return self.byte_ids[np.frombuffer(characters.encode(), np.uint8)]

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text."""
        flat_ids = ids.values.fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.spellings)),
            flat_ids,
            self.reader.unk_id(),
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self.spellings.take(flat_ids)), b""
        ).to_pylist()
        prefix = self.normalised("a").removesuffix("a")
        texts = (
            text_bytes.decode(errors="replace").removeprefix(prefix)
            for text_bytes in joined
        )
        return [
            text if is_valid else None
            for text, is_valid in zip(texts, ids.is_valid().to_pylist())
        ]


def encode_pieces(
    documents: DataFrame, vocabulary: Vocabulary, n_best: int = 4, key: str = "doc_id"
) -> DataFrame:
    """Encode each row, returning its ``key``, the best ``ids``, their ``score``, ``alternatives`` and ``round_trip``.

    The alternatives are the next best segmentations of the full text, best first, up to ``n_best`` including ``ids``.
    Each has a ``score`` and its ``changes`` relative to ``ids``, which :func:`segmentation` applies. ``round_trip`` is
    true if ``ids`` decode to the exact input; it is false only if the model normalises the text or lacks byte pieces.

    Ties on the best path go to the longer last piece. Texts are never truncated. Null and empty texts produce no ids,
    a score of 0 and no alternatives. Rows are processed independently, so duplicate rows and null keys are preserved.
    Other columns are ignored, and empty input produces empty output.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    return map_texts(
        documents,
        partial(_encode, vocabulary, n_best),
        f"{_ENCODED_SCHEMA}, round_trip boolean",
        [key],
    )


def segmentation(rank: int) -> Column:
    """Return the ids of an encoded row's ``rank``-th best segmentation (1-based), or null if there is none."""
    if rank == 1:
        return F.col("ids")
    changes = F.get("alternatives", rank - 2)["changes"]
    gap_starts = F.array_prepend(changes["end"], 0)
    gap_ends = F.array_append(changes["start"], F.size("ids"))
    unchanged = F.zip_with(
        gap_starts, gap_ends, lambda start, end: F.slice("ids", start + 1, end - start)
    )
    parts = F.zip_with(
        unchanged,
        changes["ids"],
        lambda gap, new_ids: F.concat(gap, F.coalesce(new_ids, F.array())),
    )
    return F.flatten(parts)


def decode_pieces(
    encoded: DataFrame, vocabulary: Vocabulary, key: str = "doc_id"
) -> DataFrame:
    """Decode each row's ``ids``, returning its ``key`` and ``text``.

    A null array decodes to null and an empty array to an empty string. Control ids produce no text, a null or
    out-of-range id decodes as the unknown piece, and invalid UTF-8 becomes the replacement character.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [batch[0], pa.array(vocabulary.decode(batch[1]), pa.string())],
                [key, "text"],
            )

    schema = StructType([encoded.schema[key], StructField("text", StringType())])
    return encoded.select(key, F.col("ids").cast("array<int>")).mapInArrow(
        decode_batches, schema
    )


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Check for a unigram model (log-probability scores), the only type for which the library supports N-best."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _zipf_scores(priorities: np.ndarray) -> np.ndarray:
    """Convert priorities to Zipf log-probabilities (weight 1/rank). Rounding to float32 keeps their sums exact."""
    weights = 1 / (1 + np.argsort(np.argsort(-priorities, kind="stable")))
    return np.log(weights / weights.sum()).astype(np.float32)


def _build_double_array(texts: dict[int, str]) -> tuple[np.ndarray, ...]:
    """Build a double-array trie. The child at ``base[node] + symbol`` is valid if its ``parent`` is ``node``."""
    alphabet = sorted(set(map(ord, "".join(texts.values()))))
    symbol_table = np.zeros(alphabet[-1] + 2, np.int32)
    symbol_table[alphabet] = np.arange(1, len(alphabet) + 1)
    root = {}
    for piece_id, text in texts.items():
        node = root
        for symbol in symbol_table[list(map(ord, text))].tolist():
            node = node.setdefault(symbol, {})
        node[None] = piece_id

    rows = []
    queue = [(0, -1, root)]
    next_free_slot = len(alphabet) + 1
    for slot, parent, node in queue:
        piece_id = node.pop(None, _NO_PIECE)
        base = next_free_slot - min(node) if node else 0
        next_free_slot = max(next_free_slot, base + max(node, default=0) + 1)
        rows.append((slot, base, parent, piece_id))
        queue.extend((base + symbol, slot, child) for symbol, child in node.items())
    table = np.full((3, next_free_slot + len(alphabet) + 1), -1, np.int32)
    rows = np.array(rows)
    table[:, rows[:, 0]] = rows[:, 1:].T
    return symbol_table, *table


class _Lattice:
    """The segmentation lattice and forward scores for a batch of texts.

    Positions that no piece crosses split the lattice into independent spans, mostly words. Scores restart at 0 in each
    span, so the Viterbi pass can be vectorised across spans.
    """

    def __init__(
        self, vocabulary: Vocabulary, code_points: np.ndarray, text_offsets: np.ndarray
    ):
        self.vocabulary = vocabulary
        self.points = code_points
        symbols = vocabulary.letter_of.take(code_points, mode="clip")
        symbols[text_offsets[1:] - 1] = 0
        self.is_crossed = np.zeros(len(code_points) + 1, bool)
        pieces_by_length = []
        ends = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int32)
        while len(ends):
            slots = vocabulary.base.take(nodes) + symbols.take(ends)
            active = np.flatnonzero(vocabulary.parent.take(slots) == nodes)
            nodes = slots.take(active)
            ends = ends.take(active)
            if pieces_by_length:
                self.is_crossed[ends] = True
            ends += 1
            pieces_by_length.append(np.full(len(code_points) + 1, _NO_PIECE, np.int32))
            pieces_by_length[-1][ends] = vocabulary.piece.take(nodes)
        pieces_by_length[0][pieces_by_length[0] == _NO_PIECE] = _UNKNOWN
        self.pieces = np.stack(pieces_by_length)
        self.cuts = np.flatnonzero(~self.is_crossed)
        self._viterbi()

    def _viterbi(self) -> None:
        """Compute each position's best score, last piece length and margin over the second-best last piece."""
        size = len(self.is_crossed)
        lengths = np.diff(self.cuts)
        self.forward, self.detour, self.last_length = (
            np.zeros(size),
            np.zeros(size),
            np.zeros(size, np.int16),
        )
        for span_idx in np.flatnonzero(lengths > _LONG_SPAN_LENGTH):
            self._viterbi_alone(self.cuts[span_idx], self.cuts[span_idx + 1])
            lengths[span_idx] = 0
        order = np.argsort(-lengths, kind="stable")
        starts = self.cuts[order]
        active_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        recent_scores = deque([np.zeros(len(starts))], len(self.pieces))
        for offset, n in enumerate(active_counts[1:].tolist(), 1):
            ends = starts[:n] + offset
            last_length = np.zeros(n, np.int16)
            best, second_best = np.full((2, n), -np.inf)
            for length, (prefix_scores, pieces) in enumerate(
                zip(recent_scores, self.pieces), 1
            ):
                score = prefix_scores[:n] + self.vocabulary.scores.take(
                    pieces.take(ends)
                )
                np.maximum(second_best, np.minimum(best, score), out=second_best)
                np.maximum(
                    last_length, (score >= best) * np.int16(length), out=last_length
                )
                np.maximum(best, score, out=best)
            recent_scores.appendleft(best)
            self.forward[ends], self.detour[ends], self.last_length[ends] = (
                best,
                best - second_best,
                last_length,
            )

    def _viterbi_alone(self, start: int, end: int) -> None:
        """Run a scalar Viterbi pass over one long span, such as a run of spaces."""
        recent_scores = deque([0.0], len(self.pieces))
        for pos in range(start + 1, end + 1):
            scores = map(
                add,
                recent_scores,
                self.vocabulary.scores.take(self.pieces[:, pos]).tolist(),
            )
            (second_best, _), (best, length) = sorted(
                [(-np.inf, 0), *zip(scores, count(1))]
            )[-2:]
            recent_scores.appendleft(best)
            self.forward[pos], self.detour[pos], self.last_length[pos] = (
                best,
                best - second_best,
                length,
            )

    def best_path(self) -> np.ndarray:
        """Return the end positions of the pieces in the best segmentation."""
        is_on_path = np.zeros(len(self.is_crossed), bool)
        ends = self.cuts[1:]
        while len(ends):
            is_on_path[ends] = True
            ends = ends - self.last_length[ends]
            ends = ends[self.is_crossed[ends]]
        return np.flatnonzero(is_on_path)

    def search(
        self, spans: list[tuple[int, int]]
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield segmentations of ``spans``, best first, as (score loss relative to the best, ids per span).

        Each A* hypothesis is a suffix of pieces. Its score plus the forward score at its start equals the score of its
        best completion. The priority queue is ordered by how far that falls below the overall best score.
        """
        forward = self.forward.item
        scores = self.vocabulary.scores.item
        tiebreaker = count()
        queue = [(0.0, spans[-1][1], next(tiebreaker), len(spans) - 1, None)]
        while queue:
            loss, end, _, span_idx, suffix = heapq.heappop(queue)
            if end == spans[span_idx][0]:
                if span_idx == 0:
                    yield loss, self._ids_by_stretch(suffix, len(spans))
                    continue
                span_idx -= 1
                end = spans[span_idx][1]
            max_length = end - spans[span_idx][0]
            for length, piece in enumerate(self.pieces[:max_length, end].tolist(), 1):
                if piece != _NO_PIECE:
                    start = end - length
                    cost = forward(end) - (
                        (forward(start) if length < max_length else 0.0) + scores(piece)
                    )
                    heapq.heappush(
                        queue,
                        (
                            loss + cost,
                            start,
                            next(tiebreaker),
                            span_idx,
                            (span_idx, start, piece, suffix),
                        ),
                    )

    def _ids_by_stretch(self, suffix: tuple | None, n_spans: int) -> list[list[int]]:
        ids = [[] for _ in range(n_spans)]
        while suffix:
            span_idx, start, piece, suffix = suffix
            is_known = piece != _UNKNOWN
            ids[span_idx] += (
                [piece]
                if is_known
                else self.vocabulary.unknown_ids(chr(self.points[start])).tolist()
            )
        return ids


def _encode(vocabulary: Vocabulary, n_best: int, texts: list[str]) -> dict:
    code_points, text_offsets = to_code_points(
        [vocabulary.normalised(text) for text in texts]
    )
    lattice = _Lattice(vocabulary, code_points, text_offsets)
    ends = lattice.best_path()
    pieces = lattice.pieces[lattice.last_length[ends] - 1, ends]
    piece_offsets = np.searchsorted(ends, text_offsets, "right")
    separators = piece_offsets[1:] - 1

    n_ids = np.ones(len(pieces), np.int64)
    piece_scores = vocabulary.scores.take(pieces)
    n_ids[separators], piece_scores[separators] = 0, 0
    unknown = np.flatnonzero((pieces == _UNKNOWN) & (n_ids > 0))
    unknown_chars = code_points[ends[unknown] - 1]
    if vocabulary.byte_ids is not None:
        n_ids[unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown_chars, "right"
        )
    id_offsets = lengths_to_offsets(n_ids)
    flat_ids = np.repeat(pieces, n_ids)
    flat_ids[concat_ranges(id_offsets[unknown], n_ids[unknown])] = (
        vocabulary.unknown_ids(unknown_chars.tobytes().decode("utf-32-le"))
    )
    ids = pa.ListArray.from_arrays(id_offsets[piece_offsets].astype(np.int32), flat_ids)
    scores = np.add.reduceat(piece_scores, piece_offsets[:-1])

    # Only the n_best - 1 spans with the smallest margins can differ among the N best, so the search skips the rest.
    first_pieces = np.concatenate([[0], np.flatnonzero(~lattice.is_crossed[ends]) + 1])
    margins = np.minimum.reduceat(lattice.detour[ends], first_pieces[:-1])
    span_id_offsets = id_offsets[first_pieces]
    span_offsets = np.searchsorted(lattice.cuts, text_offsets).tolist()
    alternatives = [[] for _ in texts]
    for text_alternatives, score, low, high in zip(
        alternatives, scores, span_offsets, span_offsets[1:]
    ):
        candidates = low + np.sort(
            np.argsort(margins[low:high], kind="stable")[: n_best - 1]
        )
        if len(candidates := candidates[np.isfinite(margins[candidates])]):
            spans = list(
                zip(
                    lattice.cuts[candidates].tolist(),
                    lattice.cuts[candidates + 1].tolist(),
                )
            )
            id_ranges = (
                span_id_offsets[np.column_stack([candidates, candidates + 1])]
                - span_id_offsets[low]
            ).tolist()
            (_, best_ids), *next_best = islice(lattice.search(spans), n_best)
            for loss, alt_ids in next_best:
                changes = [
                    (*id_range, new)
                    for id_range, new, old in zip(id_ranges, alt_ids, best_ids)
                    if new != old
                ]
                text_alternatives.append((score - loss, changes))

    round_trip = [
        decoded == text for decoded, text in zip(vocabulary.decode(ids), texts)
    ]
    return {
        "ids": ids,
        "score": scores,
        "alternatives": alternatives,
        "round_trip": round_trip,
    }
