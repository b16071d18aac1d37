"""An interpretable rule-ensemble text quality classifier (Friedman and Popescu, Annals of Applied Statistics 2008).

Shallow trees are trained on text statistics. The path to each tree node is a candidate rule, and a lasso logistic
regression selects a sparse subset. The selected rules are compiled into a single Spark column expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.llm.tables import sample_labelled_texts
from tablework.llm.text import (
    TokenizedTexts,
    classify_code_points,
    to_code_points,
    deduplicate_segments,
    map_texts,
    segment_sums,
)
from tablework.session import checkpoint

STATISTICS = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "letter_share",
    "upper_share",
    "digit_share",
    "symbol_share",
    "sentence_end_share",
    "short_word_share",
    "wordless_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_phrase_share",
    "repeated_line_share",
)

_PUNCTUATION = np.array([ord(char) for char in ".,;:'\"()-?"])
_SAMPLE_PARTITIONS = 4

# (statistic name, exclusive lower bound, inclusive upper bound)
Condition = tuple[str, float, float]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of the log-odds that a text is good: the intercept plus the weight of each fully matched rule."""

    intercept: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...] = ()

    def probability(self) -> Column:
        """Compile the rules into an expression over the columns of :func:`text_statistics`."""
        terms = [
            F.when(_holds(conditions), weight).otherwise(0.0)
            for weight, conditions in self.rules
        ]
        terms.append(F.lit(self.intercept))
        # Sum pairwise to keep the expression tree shallow even with many rules.
        while len(terms) > 1:
            terms = [
                sum(terms[i + 1 : i + 2], terms[i]) for i in range(0, len(terms), 2)
            ]
        return 1 / (1 + F.exp(-terms[0]))

    def describe(self) -> list[str]:
        """Format the rules as strings, in descending order of absolute weight."""
        return [
            f"{weight:+.2f} if "
            + " and ".join(
                f"{low:.4g} < {name} <= {high:.4g}" for name, low, high in conditions
            )
            for weight, conditions in sorted(self.rules, key=lambda rule: -abs(rule[0]))
        ]


def text_statistics(documents: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Return ``keep_cols`` and the :data:`STATISTICS` of each full text. Statistics are 0 for null or empty text."""
    return map_texts(
        documents,
        _compute_statistics,
        ", ".join(f"{name} double" for name in STATISTICS),
        keep_cols,
    )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 24,
    max_depth: int = 4,
    l1_penalty: float = 5e-4,
) -> RuleEnsemble:
    """Train on at most ``max_examples`` documents marked good (1) or bad (0) in ``labels`` (``doc_id``, ``label``).

    ``l1_penalty`` is the lasso regularisation strength. If either class is missing, the model has no rules and predicts
    the smoothed positive rate for every text, which is 0.5 when there are no examples.
    """
    examples = text_statistics(
        sample_labelled_texts(documents, labels, max_examples), ["doc_id", "label"]
    )
    # Bootstrap sampling depends on row position, so fix the partitioning and sort order for a reproducible fit.
    examples = examples.repartition(_SAMPLE_PARTITIONS, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    examples = checkpoint(examples.coalesce(_SAMPLE_PARTITIONS))
    n_positive, n_negative = examples.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if not (
        n_positive
        and n_negative
        and (candidates := _extract_tree_rules(examples, n_trees, max_depth))
    ):
        return RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)))

    # Rule features are not standardised, so a rule with low support needs more evidence to get a nonzero weight.
    lasso = LogisticRegression(
        regParam=l1_penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    model = lasso.setWeightCol("count").fit(_count_rule_patterns(examples, candidates))
    selected_rules = [
        (float(weight), rule)
        for weight, rule in zip(model.coefficients.toArray(), candidates)
        if weight
    ]
    return RuleEnsemble(model.intercept, tuple(selected_rules))


def score_quality(
    documents: DataFrame, model: RuleEnsemble, key: str = "doc_id"
) -> DataFrame:
    """Return each row's ``key`` and ``score``, the probability that its text is good quality.

    Texts are never truncated, and null text is scored as empty. A statistic equal to a rule's threshold falls on the
    lower side. Rows are processed independently, so duplicate rows and null keys are preserved. Other columns are
    ignored, and empty input produces empty output.
    """
    return text_statistics(documents, [key]).select(
        key, model.probability().alias("score")
    )


def _holds(conditions: tuple[Condition, ...]) -> Column:
    lower_bounds = [
        f"{name} > {low!r}D" for name, low, _ in conditions if low > -math.inf
    ]
    return F.expr(
        " AND ".join(
            lower_bounds
            + [
                f"{name} <= {high!r}D"
                for name, _, high in conditions
                if high < math.inf
            ]
        )
    )


def _to_feature_vector(values: Column) -> Column:
    return array_to_vector(values.cast("array<double>")).alias("features")


def _count_rule_patterns(
    examples: DataFrame, rules: list[tuple[Condition, ...]]
) -> DataFrame:
    """Count examples by label and matched rules. Checkpointing keeps the rule expressions out of the training plan."""
    counts = examples.groupBy(
        "label", F.array(*map(_holds, rules)).alias("holds")
    ).count()
    return checkpoint(
        counts.orderBy("label", "holds").select(
            "label", "count", _to_feature_vector(F.col("holds"))
        )
    )


def _extract_tree_rules(
    examples: DataFrame, n_trees: int, max_depth: int
) -> list[tuple[Condition, ...]]:
    """Train a random forest and parse the path to each node from its debug string, where indentation encodes depth."""
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=128,
        featureSubsetStrategy="0.4",
        seed=0,
    )
    dump = forest.fit(
        examples.select("label", _to_feature_vector(F.array(*STATISTICS)))
    ).toDebugString
    rules, path = set(), []
    for indent, index, op, threshold in re.findall(
        r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", dump, re.M
    ):
        path = [
            *(node for node in path if node[0] < len(indent)),
            (len(indent), STATISTICS[int(index)], op, threshold),
        ]
        bounds = {}
        for _, name, op, threshold in path:
            low, high = bounds.get(name, (-math.inf, math.inf))
            bounds[name] = (
                (max(low, float(threshold)), high)
                if op == ">"
                else (low, min(high, float(threshold)))
            )
        rules.add(tuple((name, *bounds[name]) for name in sorted(bounds)))
    return sorted(rules)


def _compute_statistics(texts: list[str]) -> dict:
    code_points, offsets = to_code_points(texts)
    is_space = classify_code_points(code_points, np.char.isspace)
    is_letter = classify_code_points(code_points, np.char.isalpha)
    words = TokenizedTexts.marked(code_points, offsets, ~is_space)
    lines = TokenizedTexts.marked(code_points, offsets, code_points != ord("\n"))
    hashes = words.hashes()
    lengths = words.ends - words.starts
    n_words = words.counts

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, offsets[:-1], dtype=np.int64)

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def duplicate_ratio(
        n_total: np.ndarray, distinct: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        return safe_divide(n_total - np.diff(distinct[1]), n_total)

    n_non_space = count_chars(~is_space)
    n_letters = count_chars(is_letter)
    n_digits = count_chars(classify_code_points(code_points, np.char.isdigit))
    n_symbols = (
        n_non_space
        - n_letters
        - n_digits
        - count_chars(np.isin(code_points, _PUNCTUATION, kind="table"))
    )
    is_consecutive_duplicate = (hashes == np.roll(hashes, 1)) & (
        np.diff(words.texts, prepend=-1) == 0
    )
    has_no_letters = ~np.logical_or.reduceat(is_letter, words.starts)
    return {
        "n_words": n_words.astype(float),
        "mean_word_length": safe_divide(n_non_space, n_words),
        "words_per_line": safe_divide(n_words, lines.counts),
        "letter_share": safe_divide(n_letters, n_non_space),
        "upper_share": safe_divide(
            count_chars(classify_code_points(code_points, np.char.isupper)), n_letters
        ),
        "digit_share": safe_divide(n_digits, n_non_space),
        "symbol_share": safe_divide(n_symbols, n_non_space),
        "sentence_end_share": safe_divide(
            segment_sums(code_points[words.ends - 1] == ord("."), words.offsets),
            n_words,
        ),
        "short_word_share": safe_divide(
            segment_sums((lengths <= 3) & ~has_no_letters, words.offsets), n_words
        ),
        "wordless_share": safe_divide(
            segment_sums(has_no_letters, words.offsets), n_words
        ),
        "stutter_share": safe_divide(
            segment_sums(is_consecutive_duplicate, words.offsets), n_words
        ),
        "repeated_word_share": duplicate_ratio(
            n_words, deduplicate_segments(hashes, words.offsets)
        ),
        "repeated_phrase_share": duplicate_ratio(
            np.maximum(n_words - 2, np.minimum(n_words, 1)), words.shingles(3)
        ),
        "repeated_line_share": duplicate_ratio(
            lines.counts, deduplicate_segments(lines.hashes(), lines.offsets)
        ),
    }
