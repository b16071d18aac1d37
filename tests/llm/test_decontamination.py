"""Test that spaced seeds find every overlap found by brute-force alignment."""

import random
from collections import defaultdict

import pytest

from tablework.llm import decontamination
from tablework.llm.decontamination import (
    MASKS,
    find_overlaps,
    is_lossless,
    mark_contaminated,
)
from tests.llm.corpus import replace_random_words, prose, table
from tests.support.tables import assert_rows

ITEM_SCHEMA = "item_id long, text string"


def has_overlap(text, item):
    """Return whether 11 words match in any aligned 13-word window. Items under 11 words must match in full."""
    matches_by_offset = defaultdict(list)
    item_words = item.split()
    for pos, word in enumerate(text.split()):
        for item_pos in (
            i for i, item_word in enumerate(item_words) if item_word == word
        ):
            matches_by_offset[pos - item_pos].append(pos)
    min_matches = min(11, len(item_words))
    return any(
        b - a < 13
        for positions in matches_by_offset.values()
        for a, b in zip(positions, positions[min_matches - 1 :])
    )


def test_default_masks_are_lossless_and_lossy_config_is_rejected(spark):
    assert is_lossless(MASKS, 13, 2) and not is_lossless(MASKS[:2], 13, 2)
    with pytest.raises(ValueError, match="would miss"):
        find_overlaps(table(spark, []), table(spark, [], ITEM_SCHEMA), substitutions=3)


@pytest.mark.parametrize(
    "filter_words, stretch_words, common",
    [(1, 5, 8), (1 << 22, 2048, 8), (1 << 22, 5, 0)],
)
def test_detects_injected_passages_with_substitutions(
    spark, many_partitions, monkeypatch, filter_words, stretch_words, common
):
    monkeypatch.setattr(decontamination, "_COMMON_SEED", common)
    monkeypatch.setattr(decontamination, "_STRETCH_WORDS", stretch_words)
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", filter_words)
    rng = random.Random(0)
    items = [prose(rng, n) for n in (6, 8, 10, 12, 13, 13, 14, 20, 40)]
    texts = []
    for item in items * 30:
        passage = replace_random_words(
            rng, " ".join(item.split()[rng.choice([0, 0, 3]) :]), rng.randint(0, 3)
        )
        texts.append(
            " ".join(
                [
                    prose(rng, rng.choice([0, 20])),
                    passage,
                    prose(rng, rng.choice([0, 5])),
                ]
            )
        )
    expected = [
        (i, j)
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
        if has_overlap(text, item)
    ]
    assert 60 < len(expected) < 200
    overlaps_df = find_overlaps(
        table(spark, list(enumerate(texts))),
        table(spark, list(enumerate(items)), ITEM_SCHEMA),
    )
    assert_rows(overlaps_df.select("doc_id", "item_id").distinct(), expected)


def test_handles_edge_case_rows(spark):
    item = " ".join(f"w{i}" for i in range(14))
    long_text = prose(random.Random(1), 300_000)
    variant = item.upper().replace(" ", ",\n").replace("W5", "other")
    items_df = table(
        spark,
        [(2, item), (2, item), (1, item), (3, None), (4, ""), (None, "z " * 9)],
        ITEM_SCHEMA,
    )
    rows = [
        (1, f"😀İ {variant}!"),
        (2, f"{long_text} {item}"),
        (3, None),
        (4, ""),
        (None, item),
        (5, item),
        (5, item),
    ]
    # An item split across consecutive documents must not match.
    rows += [(6, item[:20]), (7, item[21:]), (8, "z " * 9)]
    documents_df = table(spark, rows).coalesce(1)
    spans = {
        1: (3, 3 + len(variant), 13),
        2: (len(long_text) + 1, len(long_text) + 1 + len(item), 14),
    }
    expected = [
        (i, j, *spans.get(i, (0, len(item), 14)))
        for i in (1, 2, None, 5)
        for j in (1, 2)
    ]
    assert_rows(find_overlaps(documents_df, items_df), [*expected, (8, None, 0, 17, 9)])
    expected_by_doc = {
        1: (True, [1, 2], 13),
        8: (True, [], 9),
        **dict.fromkeys([2, None, 5], (True, [1, 2], 14)),
    }
    assert_rows(
        mark_contaminated(documents_df, items_df),
        [(i, *expected_by_doc.get(i, (False, [], 0))) for i, _ in rows],
    )


def test_handles_item_repeated_many_times_in_one_document(spark):
    item = prose(random.Random(2), 15)
    marked_df = mark_contaminated(
        table(spark, [(1, f"{item} " * 20_000)]), table(spark, [(7, item)], ITEM_SCHEMA)
    )
    assert_rows(marked_df, [(1, True, [7], 15)])


def test_item_spanning_multiple_chunks_yields_one_overlap(spark):
    item = " ".join(f"w{n}" for n in range(5000))
    documents_df = table(spark, [(1, f"so {item}"), (1, f"so,  {item}")])
    expected = [(1, 7, start, start + len(item), 5000) for start in (3, 5)]
    assert_rows(
        find_overlaps(documents_df, table(spark, [(7, item)], ITEM_SCHEMA)), expected
    )


def test_matches_short_items_and_cjk_text(spark):
    # Questions made up for the test.
    chinese = "如果一列火车每小时行驶六十公里那么它在三个小时之内能够行驶多少公里"
    items = [
        "Which river runs through the old capital?",
        chinese,
        "Zyxwort",
        "東京の人口",
    ]
    texts = [
        "Quiz: which river runs through the OLD capital, and why?",
        "Which river runs through the new capital?",
        f"请回答：{chinese[:8]}某{chinese[9:20]}。",
        "a zyxwort, no zyxworts",
        "では東京の人口は",
    ]
    overlaps_df = find_overlaps(
        table(spark, list(enumerate(texts))),
        table(spark, list(enumerate(items)), ITEM_SCHEMA),
    )
    assert_rows(
        overlaps_df,
        [(0, 0, 6, 46, 7), (2, 1, 4, 24, 19), (3, 2, 2, 9, 1), (4, 3, 2, 7, 5)],
    )


def test_boilerplate_phrase_yields_no_candidate_pairs_for_clean_documents(
    spark, monkeypatch
):
    candidate_dfs = []
    original_verify = decontamination._verified
    monkeypatch.setattr(
        decontamination,
        "_verified",
        lambda df, *args: candidate_dfs.append(df) or original_verify(df, *args),
    )
    phrase = "which of the following statements is true about the"
    items = [(n, f"{phrase} i{n} j{n} k{n} l{n} m{n}") for n in range(200)]
    texts = [(n, f"a{n} {phrase} b{n} c{n} d{n} e{n}") for n in range(400)] + [
        (-1, f"{phrase} i7 other other l7")
    ]
    assert_rows(
        find_overlaps(table(spark, texts), table(spark, items, ITEM_SCHEMA)).select(
            "doc_id", "item_id"
        ),
        [(-1, 7)],
    )
    assert candidate_dfs[0].count() == 1


def test_handles_empty_tables(spark):
    text = "a b c d e f g h"
    assert_rows(
        mark_contaminated(table(spark, [(1, text)]), table(spark, [], ITEM_SCHEMA)),
        [(1, False, [], 0)],
    )
    assert (
        mark_contaminated(
            table(spark, []), table(spark, [(1, text)], ITEM_SCHEMA)
        ).collect()
        == []
    )
