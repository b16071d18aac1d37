"""Test that the rule ensemble is sparse, accurate on held-out labels, and matches a plain Python evaluation of its rules."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tablework.llm.quality import (
    STATISTICS,
    RuleEnsemble,
    _compute_statistics,
    fit_quality,
    score_quality,
    text_statistics,
)
from tests.llm.corpus import prose, table
from tests.support.tables import assert_rows

LABEL_SCHEMA = "doc_id long, label int"


def test_model_is_sparse_and_compiled_rules_match_reference(spark):
    rng = random.Random(0)
    # Synthetic all-caps and repetitive texts are the low-quality examples.
    transforms = [str.upper, lambda text: f"{text} {'again ' * 60}", str, str]
    texts = [
        (i, transforms[i % 4](prose(rng, rng.randint(20, 60)))) for i in range(500)
    ]
    documents_df = table(spark, texts)
    model = fit_quality(
        documents_df,
        table(spark, [(i, int(i % 4 > 1)) for i in range(400)], LABEL_SCHEMA),
        300,
        n_trees=8,
    )
    assert 0 < len(model.describe()) <= 30

    def reference_score(row):
        matched_weights = [
            weight
            for weight, rule in model.rules
            if all(low < row[name] <= high for name, low, high in rule)
        ]
        return 1 / (1 + math.exp(-model.intercept - sum(matched_weights)))

    expected = [
        (row.doc_id, reference_score(row))
        for row in text_statistics(documents_df, ["doc_id"]).collect()
    ]
    assert_rows(score_quality(documents_df, model), expected)
    assert all(
        (score >= 0.5) == (doc_id % 4 > 1)
        for doc_id, score in expected
        if doc_id >= 400
    )


def test_statistics_match_hand_computed_values(spark):
    documents_df = table(
        spark, [(1, "Éa éa éa 12 |.\nend.\n\nend."), (2, None), (3, " \n")]
    ).coalesce(1)
    expected = (
        7.0,
        18 / 7,
        7 / 3,
        12 / 18,
        1 / 12,
        2 / 18,
        1 / 18,
        3 / 7,
        3 / 7,
        2 / 7,
        2 / 7,
        2 / 7,
        0.0,
        1 / 3,
    )
    zeros = [0.0] * len(STATISTICS)
    assert_rows(
        text_statistics(documents_df, ["doc_id"]),
        [(1, *expected), (2, *zeros), (3, *zeros)],
    )


def reference_statistics(text):
    words = text.split()
    lines = [line for line in text.split("\n") if line]
    non_whitespace = "".join(words)

    def mean(items, func):
        return sum(map(func, items)) / max(len(items), 1)

    def duplicate_ratio(items):
        return (len(items) - len(set(items))) / max(len(items), 1)

    return [
        len(words),
        mean(words, len),
        len(words) / max(len(lines), 1),
        mean(non_whitespace, str.isalpha),
        mean([char for char in non_whitespace if char.isalpha()], str.isupper),
        mean(non_whitespace, str.isdigit),
        mean(
            non_whitespace, lambda char: not (char.isalnum() or char in ".,;:'\"()-?")
        ),
        mean(words, lambda word: word.endswith(".")),
        mean(words, lambda word: len(word) <= 3 and any(map(str.isalpha, word))),
        mean(words, lambda word: not any(map(str.isalpha, word))),
        sum(a == b for a, b in zip(words, words[1:])) / max(len(words), 1),
        *map(duplicate_ratio, (words, list(zip(words, words[1:], words[2:])), lines)),
    ]


@settings(deadline=None)
@given(st.lists(st.text("aaÉ7.,| \n\xa0", max_size=40), min_size=1, max_size=4))
def test_statistics_match_reference(texts):
    actual = _compute_statistics(texts)
    for i, text in enumerate(texts):
        assert [actual[name][i] for name in STATISTICS] == pytest.approx(
            reference_statistics(text)
        )


def test_handles_edge_case_rows(spark):
    model = RuleEnsemble(0.0, ((math.log(3), (("n_words", 2.0, 300_000.0),)),))
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, "a b c"),
        (3, "a b c"),
        (4, "a " * 300_000),
        (5, "a " * 300_001),
    ]
    assert_rows(
        score_quality(table(spark, rows), model),
        [(i, 0.75 if i in (3, 4) else 0.5) for i, _ in rows],
    )
    assert score_quality(table(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1), (2, None)], 2 / 3), ([(1, 1), (2, 0)], 0.5)]
)
def test_falls_back_to_prior_without_informative_features(spark, labels, score):
    documents_df = table(spark, [(1, "same"), (2, "same")])
    model = fit_quality(documents_df, table(spark, labels, LABEL_SCHEMA))
    assert_rows(score_quality(documents_df, model), [(1, score), (2, score)])
