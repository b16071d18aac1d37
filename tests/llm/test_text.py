"""Test the vectorized text helpers against plain Python, along with tile pair coverage and sampling."""

import re
from itertools import combinations, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tablework.llm.tables import bounded_sample, sample_labelled_texts
from tablework.llm.text import TokenizedTexts
from tablework.llm.tiles import map_tiles, iter_tile_slices
from tablework.session import overridden
from tests.llm.corpus import shingle_set
from tests.support.tables import assert_rows, collect_tuples

TEXTS = st.lists(
    st.text("aAbÉé😀 \t\n\x00\x1c\xa0.", max_size=30), min_size=1, max_size=5
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_preserve_set_overlap(texts, width):
    hashes, offsets = TokenizedTexts.between_spaces(texts).shingles(width)
    hashed = [
        set(hashes[start:end].tolist()) for start, end in zip(offsets, offsets[1:])
    ]
    expected = [shingle_set(text, width) for text in texts]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in expected]
    assert [len(a & b) for a, b in product(hashed, hashed)] == [
        len(a & b) for a, b in product(expected, expected)
    ]


@settings(deadline=None)
@given(TEXTS)
def test_alphanumeric_token_offsets_match_regex_spans(texts):
    tokens = TokenizedTexts.of_letters(texts)
    text_starts = tokens.text_offsets[tokens.texts]
    spans = [match.span() for text in texts for match in re.finditer(r"[^\W_]+", text)]
    assert list(zip(tokens.starts - text_starts, tokens.ends - text_starts)) == spans


def test_tiles_cover_each_pair_involving_an_open_block_exactly_once(spark):
    def generate_pairs(tiles, bounds):
        ids = tiles["id"].to_numpy()
        for left, right in iter_tile_slices(tiles, bounds):
            pairs = (
                combinations(ids[left], 2)
                if left == right
                else product(ids[left], ids[right])
            )
            yield np.sort(np.array(list(pairs)), axis=1).T

    members_df = spark.range(40).selectExpr(
        "id", "id % 2 AS group", "id % 5 AS block", "2 AS n_open", "5 AS n_blocks"
    )
    expected = [
        (a, b)
        for a, b in combinations(range(40), 2)
        if a % 2 == b % 2 and min(a % 5, b % 5) < 2
    ]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_rows(map_tiles(members_df, generate_pairs, "a long, b long"), expected)


def test_bounded_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    first, second = (
        sorted(
            collect_tuples(
                bounded_sample(spark.range(0, 5000, numPartitions=n), 50, "id")
            )
        )
        for n in (1, 7)
    )
    assert first == second and len(first) == 50


def test_invalid_labels_are_ignored(spark):
    documents_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "c"), (None, "d")], "doc_id long, text string"
    )
    labels_df = spark.createDataFrame(
        [(1, 0), (1, 1), (2, None), (3, 7), (None, 1), (9, 0)], "doc_id long, label int"
    )
    assert_rows(sample_labelled_texts(documents_df, labels_df, 10), [(1, "a", 1)])
