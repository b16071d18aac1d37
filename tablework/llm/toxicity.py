"""Detect toxic passages as maximal scoring segments of a text's words.

A word's score is its toxic-to-clean log-odds minus a small penalty. One linear scan finds all maximal segments (Ruzzo
and Tompa, ISMB 1999). Chance scores in clean text follow an extreme value distribution (Karlin and Altschul, PNAS
1990), which determines the significant segments for a given text length. Their summed evidence gives the text's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.tables import sample_labelled_texts
from tablework.llm.text import (
    TokenizedTexts,
    deduplicate_segments,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
)
from tablework.operators.joins import lookup_join
from tablework.session import materialize

# Each word also emits its prefixes of these lengths as stems, so that unseen inflections of a toxic word still match.
STEM_LENGTHS = (4, 5, 6)

# Per-word penalty on a segment's score. Controls how far apart two toxic words can be within one passage.
WORD_PENALTY = 0.05

# A token's toxic/clean split has one of two Dirichlet priors. The prior for toxicity markers (one token in a thousand)
# is skewed towards toxic. The neutral prior follows the corpus base rate, with a pseudo-count of _NEUTRAL_WEIGHT texts.
_MARKER_PRIOR = (9.0, 1.0)
_MARKER_SHARE = 1e-3
_NEUTRAL_WEIGHT = 20.0

# A token is scored only if it occurs in more than one toxic text and its log-odds reach the minimum score.
_LEAST_VOTES, _LEAST_SCORE = 1.5, 0.25

_MAX_NEWTON_ITERATIONS = 1000
_FILTER_SLOTS = 1 << 20
_N_MARKS = 9

_PASSAGES_SCHEMA = (
    "passages array<struct<start: int, end: int, score: double, e_value: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted token hashes with their log-odds, the null distribution of segment scores, and a logistic calibration.

    A clean text of ``n`` words is expected to contain ``rate * n * exp(-decay * s)`` segments scoring at least ``s``.
    """

    tokens: np.ndarray
    log_odds: np.ndarray
    rate: float = 1e-3
    decay: float = 1.0
    intercept: float = -3.0
    slope: float = 0.0

    def evidence(self, segment_score: float, n_words: int) -> float:
        """Return a segment's negative log E-value. If positive, fewer than one such segment is expected by chance."""
        return self.decay * segment_score - math.log(self.rate * n_words)

    def strength(self, segment_scores: Iterable[float], n_words: int) -> float:
        """Return ``log1p`` of the total evidence of a text's significant segments."""
        return math.log1p(
            sum(max(0.0, self.evidence(score, n_words)) for score in segment_scores)
        )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 40_000
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents labelled toxic or clean in ``labels`` (``doc_id``, ``label``).

    A token is counted once per text, and duplicates and near-duplicates share a total weight of one. Every scoring
    token is kept, so only the training set limits the model size. Calibration uses leave-one-out scores. If either
    class is missing, no word is scored and every text gets the smoothed toxic rate (0.25 with no examples at all).
    """
    examples = _add_example_weights(
        materialize(sample_labelled_texts(documents, labels, max_examples), "examples")
    )
    partial_counts = map_texts(
        examples,
        _count_tokens,
        "token bigint, toxic double, clean double",
        [],
        ["label", "weight"],
    )
    counts = partial_counts.groupBy("token").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    counts = materialize(counts, "tokens")
    n_toxic, n_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    toxic_share = ((n_toxic or 0) + 1) / ((n_toxic or 0) + (n_clean or 0) + 2)

    candidates = counts.filter(F.lit(bool(n_clean)) & (F.col("toxic") > _LEAST_VOTES))
    lexicon = candidates.mapInArrow(
        partial(_filter_scoring_tokens, toxic_share), counts.schema
    ).toArrow()
    tokens, toxic, clean = (
        column.to_numpy() for column in lexicon.sort_by("token").columns
    )

    def build_model(
        toxic_counts: np.ndarray, clean_counts: np.ndarray
    ) -> ToxicityModel:
        log_odds = _log_odds(
            np.maximum(toxic_counts, 0), np.maximum(clean_counts, 0), toxic_share
        )
        return ToxicityModel(
            tokens[log_odds >= _LEAST_SCORE], log_odds[log_odds >= _LEAST_SCORE]
        )

    score_held_out = partial(
        _leave_one_out_segments,
        [build_model(toxic, clean - 1), build_model(toxic - 1, clean)],
    )
    scored = map_texts(
        examples,
        score_held_out,
        "n_words bigint, scores array<double>",
        ["label", "weight"],
        ["label"],
    )
    return _calibrate_model(build_model(toxic, clean), scored.toArrow().to_pydict())


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, key: str = "doc_id"
) -> DataFrame:
    """Return ``key``, ``score`` (the probability of being toxic), ``n_words`` and ``passages`` for each row.

    Passages are all maximal segments with an E-value below 1, in order. ``start`` and ``end`` are zero-based code point
    offsets, with ``end`` exclusive. Ties are broken in favour of shorter segments. Texts are never truncated.
    Null and empty texts get no passages and the lowest score. Rows are scored independently, so duplicate rows and null
    keys pass through. Other columns are ignored, and empty input produces empty output.
    """
    return map_texts(
        documents,
        partial(_score_texts, model),
        f"score double, n_words bigint, {_PASSAGES_SCHEMA}",
        [key],
    )


def find_maximal_segments(scores: Iterable[float]) -> list[tuple[int, int, float]]:
    """Return the first index, last index and sum of each maximal scoring segment, in linear time."""
    segments, total = [], 0.0
    for i, score in enumerate(scores):
        low, total = total, total + score
        if score <= 0:
            continue
        # Each segment links to the nearest earlier one with a lower starting prefix sum, to avoid rescanning the list.
        first, prev_idx = i, len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx][0] >= low:
                prev_idx = segments[prev_idx][4]
            if prev_idx < 0 or segments[prev_idx][1] >= total:
                break
            merge_idx = prev_idx
            low, _, first, _, prev_idx = segments[merge_idx]
            del segments[merge_idx:]
        segments.append((low, total, first, i, prev_idx))
    return [(first, last, high - low) for low, high, first, last, _ in segments]


def _hash_tokens(words: TokenizedTexts) -> np.ndarray:
    """Return one row per word with its hash and its stem hashes. Stems longer than the word use the word's hash."""
    word_hashes = words.hashes()
    lengths = words.ends - words.starts
    stem_hashes = [
        np.where(lengths >= length, ~words.hashes(length), word_hashes)
        for length in STEM_LENGTHS
    ]
    return np.column_stack([word_hashes, *stem_hashes]).view(np.int64)


def _find_segments_by_text(
    model: ToxicityModel, words: TokenizedTexts
) -> dict[int, list[tuple[int, int, float]]]:
    """Map text indices to their maximal segments as (first word, last word, score), omitting texts with none."""
    tokens = _hash_tokens(words).ravel()
    prefilter = np.zeros(_FILTER_SLOTS, bool)
    prefilter[model.tokens & (_FILTER_SLOTS - 1)] = True
    candidates = np.flatnonzero(prefilter[tokens & (_FILTER_SLOTS - 1)])
    lexicon_indices = np.minimum(
        np.searchsorted(model.tokens, tokens[candidates]), len(model.tokens) - 1
    )
    is_match = model.tokens[lexicon_indices] == tokens[candidates]
    scores = np.zeros(len(words.starts))
    np.maximum.at(
        scores,
        candidates[is_match] // (1 + len(STEM_LENGTHS)),
        model.log_odds[lexicon_indices[is_match]],
    )

    # Collapse each gap between scoring words into one step, since no maximal segment starts or ends inside a gap.
    hits = np.flatnonzero(scores)
    steps = np.column_stack(
        [(1 - np.diff(hits, prepend=-1)) * WORD_PENALTY, scores[hits] - WORD_PENALTY]
    )
    text_indices = np.searchsorted(words.offsets, hits, "right") - 1
    bounds = find_run_boundaries(text_indices).tolist()
    return {
        int(text_indices[start]): [
            (hits[start + first // 2], hits[start + last // 2], score)
            for first, last, score in find_maximal_segments(
                steps[start:end].ravel()[1:].tolist()
            )
        ]
        for start, end in zip(bounds, bounds[1:])
    }


def _score_texts(model: ToxicityModel, texts: list[str]) -> dict:
    words = TokenizedTexts.of_letters(texts)
    n_words = words.counts
    strengths = np.zeros(len(texts))
    passages = [[] for _ in texts]
    for text_idx, segments in _find_segments_by_text(model, words).items():
        strengths[text_idx] = model.strength(
            (score for *_, score in segments), n_words[text_idx]
        )
        text_offset = words.text_offsets[text_idx]
        passages[text_idx] = [
            (
                words.starts[first] - text_offset,
                words.ends[last] - text_offset,
                score,
                math.exp(-evidence),
            )
            for first, last, score in segments
            if (evidence := model.evidence(score, n_words[text_idx])) > 0
        ]
    return {
        "score": _sigmoid(model.intercept + model.slope * strengths),
        "n_words": n_words,
        "passages": passages,
    }


def _add_example_weights(examples: DataFrame) -> DataFrame:
    """Weight each example by the inverse of its near-duplicate count, estimated from a bottom-k shingle sketch."""

    def compute_sketches(texts: list[str]) -> dict:
        shingles, offsets = TokenizedTexts.between_spaces(texts).shingles(3)
        sketch_sizes = np.minimum(np.diff(offsets), _N_MARKS)
        min_hashes = shingles[concat_ranges(offsets[:-1], sketch_sizes)].view(np.int64)
        return {
            "row": np.repeat(np.arange(len(texts)), sketch_sizes),
            "mark": min_hashes,
        }

    sketches = materialize(
        map_texts(examples, compute_sketches, "mark bigint", ["doc_id"]), "marks"
    )
    with_counts = lookup_join(sketches, sketches.groupBy("mark").count(), ["mark"])
    weights = materialize(
        with_counts.groupBy("doc_id").agg((1 / F.median("count")).alias("weight")),
        "weights",
    )
    return examples.join(F.broadcast(weights), "doc_id", "left").fillna({"weight": 1.0})


def _count_tokens(texts: list[str], labels: np.ndarray, weights: np.ndarray) -> dict:
    words = TokenizedTexts.of_letters(texts)
    tokens, offsets = deduplicate_segments(
        _hash_tokens(words).ravel(),
        lengths_to_offsets(words.counts * (1 + len(STEM_LENGTHS))),
    )
    unique_tokens, inverse = np.unique(tokens, return_inverse=True)
    toxic, clean = (
        np.bincount(inverse, np.repeat(weights * (labels == label), np.diff(offsets)))
        for label in (1, 0)
    )
    return {"token": unique_tokens, "toxic": toxic, "clean": clean}


def _log_odds(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Return each token's posterior log-odds under the marker prior, weighted by its probability of being a marker."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])

    def log_likelihood(a: float, b: float) -> np.ndarray:
        posterior_log_beta = (
            log_gamma(toxic + a)
            + log_gamma(clean + b)
            - log_gamma(toxic + clean + a + b)
        )
        return posterior_log_beta - math.lgamma(a) - math.lgamma(b) + math.lgamma(a + b)

    neutral_log_likelihood = log_likelihood(
        _NEUTRAL_WEIGHT * share, _NEUTRAL_WEIGHT * (1 - share)
    )
    marker_probability = _sigmoid(
        log_likelihood(*_MARKER_PRIOR)
        - neutral_log_likelihood
        + math.log(_MARKER_SHARE)
    )
    return marker_probability * np.log(
        (toxic + _MARKER_PRIOR[0]) / (clean + _MARKER_PRIOR[1]) * (1 - share) / share
    )


def _filter_scoring_tokens(
    share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep tokens that reach the minimum score, or that would with one clean example held out."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy()
        clean = batch["clean"].to_numpy()
        max_log_odds = np.maximum(
            _log_odds(toxic, clean, share),
            _log_odds(toxic, np.maximum(clean - 1, 0), share),
        )
        yield batch.filter(max_log_odds >= _LEAST_SCORE)


def _leave_one_out_segments(
    models: list[ToxicityModel], texts: list[str], labels: np.ndarray
) -> dict:
    words = TokenizedTexts.of_letters(texts)
    segments_by_label = [_find_segments_by_text(model, words) for model in models]
    scores = [
        [score for *_, score in segments_by_label[label].get(i, ())]
        for i, label in enumerate(labels)
    ]
    return {"n_words": words.counts, "scores": scores}


def _calibrate_model(model: ToxicityModel, examples: dict[str, list]) -> ToxicityModel:
    """Fit an exponential tail to the clean examples' segment scores, then a logistic regression on the evidence."""
    labels, weights, n_words = (
        np.array(examples[name], float) for name in ("label", "weight", "n_words")
    )
    clean_weights = weights * (1 - labels)
    # One pseudo-observation with score 1 keeps both estimates finite when clean texts have no segments.
    n_segments = 1 + clean_weights @ [len(scores) for scores in examples["scores"]]
    total_score = 1 + clean_weights @ [sum(scores) for scores in examples["scores"]]
    model = replace(
        model,
        rate=n_segments / (1000 + clean_weights @ n_words),
        decay=n_segments / total_score,
    )

    strengths = [
        model.strength(scores, n) for scores, n in zip(examples["scores"], n_words)
    ]
    # Two pseudo-observations with zero evidence and a small L2 penalty on the slope keep Newton's method finite.
    x = np.column_stack([np.ones(len(strengths) + 2), [*strengths, 0, 0]])
    y = np.append(labels, [0, 1])
    weights = np.append(weights, [0.75, 0.25])
    penalty = np.diag([0, 0.05])
    coefficients = np.zeros(2)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        p = _sigmoid(x @ coefficients)
        hessian = (x.T * weights * p * (1 - p)) @ x + penalty
        step = np.linalg.solve(
            hessian, x.T @ (weights * (y - p)) - penalty @ coefficients
        )
        # This damped step always decreases the logistic loss (Sun and Tran-Dinh, Mathematical Programming 2019).
        max_logit_change = max(np.abs(x @ step).max(), 1e-12)
        coefficients += step * math.log1p(max_logit_change) / max_logit_change
        if np.abs(step).max() <= 1e-8:
            break
    return replace(
        model, intercept=float(coefficients[0]), slope=max(0.0, float(coefficients[1]))
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
