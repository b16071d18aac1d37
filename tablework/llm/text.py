"""Process texts in small batches with NumPy, as arrays of code points, words and word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Texts are processed in chunks of about this size so that their arrays fit in the CPU cache.
_TEXT_CHUNK_BYTES = 1 << 18

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "2m"

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15

_CODE_POINT_BITS = 21

# Half-open code point ranges for Thai through Myanmar, Khmer, kana, Han (three ranges) and half-width kana.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0xFF66, 0xFFA0),
    (0x20000, 0x40000),
)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default suits narrow rows. With text data, each task holds several off-heap copies of a large batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def map_texts(
    df: DataFrame,
    func: Callable[..., dict],
    outputs: str,
    keep_cols: Sequence[str],
    input_cols=(),
) -> DataFrame:
    """Apply ``func`` to chunks of rows, passing a list of complete texts and one array for each of ``input_cols``.

    A null ``text`` is passed as an empty string. ``func`` returns a dict of the columns in the DDL schema ``outputs``,
    with one value per text, unless it also returns ``row``: the index of the source text for each value. The result
    has ``keep_cols`` first, followed by the output columns.
    """
    set_default_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(outputs)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(pc.binary_length(batch["_text"]).to_numpy() + 16)
                // _TEXT_CHUNK_BYTES
            )
            bounds = find_run_boundaries(chunk_ids)
            for start, end in zip(bounds, bounds[1:]):
                chunk = batch.slice(start, end - start)
                result = func(
                    chunk["_text"].to_pylist(),
                    *(chunk[name].to_numpy() for name in input_cols),
                )
                passthrough = [
                    chunk[name].take(result["row"]) if "row" in result else chunk[name]
                    for name in keep_cols
                ]
                columns = [
                    pa.array(result[field.name], field.type) for field in arrow_schema
                ]
                yield pa.record_batch(
                    [*passthrough, *columns], names=[*keep_cols, *arrow_schema.names]
                )

    text = F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "_text"
    )
    schema = StructType([*(df.schema[name] for name in keep_cols), *output_schema])
    return df.select(*dict.fromkeys([*keep_cols, *input_cols]), text).mapInArrow(
        process_batches, schema
    )


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment delimited by ``offsets``. Empty segments sum to 0."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer, a bijection that distributes them uniformly."""
    shifted = values >> np.uint64(30)
    mixed = values ^ shifted
    for factor, shift in ((0xBF58476D1CE4E5B9, 27), (0x94D049BB133111EB, 31)):
        mixed *= np.uint64(factor)
        mixed ^= np.right_shift(mixed, np.uint64(shift), out=shifted)
    return mixed


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with a newline after each, and return the code points and the offset of each text."""
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets([len(text) + 1 for text in texts])


def classify_code_points(
    code_points: np.ndarray, predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply a NumPy string predicate, such as ``np.char.isalnum``, to every code point."""
    return predicate(
        np.arange(int(code_points.max(initial=0)) + 1, dtype=np.uint32).view("U1")
    ).take(code_points)


def lowercase_texts(texts: Sequence[str]) -> list[str]:
    """Lowercase texts one code point at a time, preserving character offsets."""
    return pc.utf8_lower(pa.array(texts, pa.large_string())).to_pylist()


@dataclass
class TokenizedTexts:
    """A batch of texts split into words. The words of text ``i`` have indices ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_offsets: np.ndarray
    _running: np.ndarray

    @classmethod
    def marked(
        cls,
        code_points: np.ndarray,
        text_offsets: np.ndarray,
        in_word: np.ndarray,
        is_standalone: np.ndarray | None = None,
    ) -> TokenizedTexts:
        """Tokenize into maximal runs of the ``in_word`` mask, making each ``is_standalone`` character its own word."""
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        if is_standalone is not None:
            splits = (
                np.flatnonzero(
                    in_word[:-1]
                    & in_word[1:]
                    & (is_standalone[:-1] | is_standalone[1:])
                )
                + 1
            )
            boundaries = np.sort(np.concatenate([boundaries, splits, splits]))
        starts, ends = boundaries[0::2], boundaries[1::2]
        # Hash a word by summing its mixed (position, character) pairs. Polynomial hashes collide on known patterns.
        base_offsets = np.concatenate([[0], starts])
        packed = np.arange(1, len(code_points) + 1)
        packed -= np.repeat(
            base_offsets, np.diff(base_offsets, append=len(code_points))
        )
        packed <<= _CODE_POINT_BITS
        packed |= code_points
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(mix64(packed.view(np.uint64)), out=prefix_sums[1:])
        return cls(
            np.searchsorted(starts, text_offsets),
            starts,
            ends,
            text_offsets,
            prefix_sums,
        )

    @classmethod
    def of_letters(
        cls, texts: Sequence[str], split_spaceless: bool = False
    ) -> TokenizedTexts:
        """Tokenize into runs of Unicode letters and digits, ignoring case.

        With ``split_spaceless``, scripts written without spaces are tokenized one character per word.
        """
        code_points, text_offsets = to_code_points(lowercase_texts(texts))
        is_standalone = None
        if split_spaceless and len(
            candidates := np.flatnonzero(code_points >= _UNSPACED_SCRIPT_RANGES[0][0])
        ):
            is_standalone = np.zeros(len(code_points), bool)
            is_standalone[candidates] = (
                np.searchsorted(
                    np.ravel(_UNSPACED_SCRIPT_RANGES), code_points[candidates], "right"
                )
                % 2
            )
        return cls.marked(
            code_points,
            text_offsets,
            classify_code_points(code_points, np.char.isalnum),
            is_standalone,
        )

    @classmethod
    def between_spaces(cls, texts: Sequence[str]) -> TokenizedTexts:
        """Tokenize on ASCII whitespace, ignoring case for ASCII letters only."""
        code_points, text_offsets = to_code_points(texts)
        in_word = (code_points != 32) & (code_points - np.uint32(9) > 4)
        return cls.marked(
            code_points + (code_points - np.uint32(65) < 26) * np.uint32(32),
            text_offsets,
            in_word,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` characters."""
        ends = (
            self.ends
            if prefix_length is None
            else np.minimum(self.ends, self.starts + prefix_length)
        )
        return mix64(self._running[ends] - self._running[self.starts])

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's distinct ``width``-word shingles, sorted within each text, and offsets.

        A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
        """
        counts = self.counts
        # Zero-pad after each text so that no shingle spans two texts.
        padded_starts = self.offsets[:-1] + width * np.arange(len(counts))
        padded = np.zeros(self.offsets[-1] + width * (len(counts) + 1), np.uint64)
        padded[concat_ranges(padded_starts, counts)] = self.hashes()
        hashes = np.zeros(len(padded) - width, np.uint64)
        for i in range(width):
            hashes = mix64(hashes) + padded[i : i + len(hashes)]
        n_shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
        return deduplicate_segments(
            mix64(hashes[concat_ranges(padded_starts, n_shingles)]),
            lengths_to_offsets(n_shingles),
        )


def deduplicate_segments(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each segment of ``values`` in place, and return each segment's distinct values and the new offsets."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    first_indices = np.flatnonzero(is_first[:-1])
    return values[first_indices], np.searchsorted(first_indices, offsets)
