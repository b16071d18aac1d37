"""Test that the Chosen Path similarity join finds the same clusters as a brute-force pairwise comparison."""

import random

import pytest
from tablework.llm import near_duplicates as module
from tablework.llm.near_duplicates import near_duplicates, choose_tree_shape
from tests.llm.corpus import (
    connected_components,
    replace_random_words,
    prose,
    shingle_set,
    table,
)
from tests.support.tables import assert_rows


def brute_force_near_duplicates(rows, width):
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in rows}

    def is_similar(a, b):
        overlap = len(shingles[a] & shingles[b])
        return overlap > 0 and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        )

    component_ids = connected_components(shingles, is_similar)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    ]


def test_matches_brute_force_when_clusters_exceed_node_and_block_sizes(
    spark, many_partitions
):
    rng = random.Random(1)
    original = prose(rng, 150)
    passage = prose(rng, 60)
    chain = [prose(rng, 120)]
    for _ in range(30):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [replace_random_words(rng, original, rng.randint(0, 6)) for _ in range(150)]
    texts += [
        *chain,
        *[original] * 40,
        *(f"{passage} {prose(rng, rng.randint(3, 40))}" for _ in range(60)),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = brute_force_near_duplicates(rows, 5)
    assert 40 < sum(kept for *_, kept in expected) < 160
    assert_rows(
        near_duplicates(table(spark, rows), node_size=8, block_size=16), expected
    )


def test_shuffle_volume_scales_linearly_for_templated_pages(spark, monkeypatch):
    def map_tiles_spy(members_df, *args):
        n_shuffled[-1] += members_df.selectExpr(
            "zeroifnull(sum(IF(block < n_open, n_blocks, n_open)))"
        ).first()[0]
        return map_tiles(members_df, *args)

    rng = random.Random(3)
    n_shuffled = []
    map_tiles = module.map_tiles
    monkeypatch.setattr(module, "map_tiles", map_tiles_spy)
    template = prose(rng, 160)
    for n_pages in (400, 800):
        texts = [
            f"{template} {prose(rng, rng.randint(28, 40))}" for _ in range(n_pages)
        ]
        rows = list(
            enumerate(
                texts + [replace_random_words(rng, text, 3) for text in texts[::10]]
            )
        )
        n_shuffled.append(0)
        assert_rows(
            near_duplicates(table(spark, rows), node_size=16, block_size=32),
            brute_force_near_duplicates(rows, 5),
        )
    assert n_shuffled[1] < 2.3 * n_shuffled[0] and n_shuffled[1] < 3 * len(rows)


def test_finds_pairs_at_similarity_threshold_in_deep_trees(spark):
    rng = random.Random(4)
    footers = [prose(rng, 70) for _ in range(2)]
    # Each text has 100 shingles, and its truncated copy shares 80 of them.
    texts = [
        f"{footers[n % 2]} {' '.join(f'w{n}x{position}' for position in range(34))}".split()
        for n in range(600)
    ]
    rows = [
        (2 * n + start // 20, " ".join(words[start:]))
        for n, words in enumerate(texts)
        for start in (0, 20)
    ]
    result = near_duplicates(table(spark, rows), node_size=4)
    assert result.filter("component_id != doc_id - doc_id % 2").count() <= 3


def test_polynomial_hash_collisions_are_not_treated_as_duplicates(spark):
    rows = [
        (n, "".join(letters[i.bit_count() & 1] for i in range(1024)))
        for n, letters in enumerate(["ab", "ba"])
    ]
    assert_rows(near_duplicates(table(spark, rows)), [(0, 1, 0, True), (1, 1, 1, True)])


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    letters = "a b c d e f g h i"
    long_text = prose(rng, 200_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t\n"),
        (5, "Two Words"),
        (6, "two\nwords"),
        (7, "two words more"),
    ]
    rows += [
        (8, "ÉA"),
        (9, "éa"),
        (10, long_text),
        (11, replace_random_words(rng, long_text, 500)),
        (11, "two words more"),
    ]
    # Sharing four of five shingles is exactly at the threshold; three of four is below it.
    rows += [
        (20, letters),
        (21, letters[:-2]),
        (21, letters[:-2]),
        (22, "j k l m n o p q"),
        (23, "j k l m n o p"),
    ]
    result = near_duplicates(table(spark, [*rows, (None, letters)]))
    component_ids = {6: 5, 10: 7, 11: 7, 21: 20}
    expected = [
        (i, len(shingle_set(text, 5)), component_ids.get(i, i), i not in component_ids)
        for i, text in rows
    ]
    assert_rows(result, [*expected, (None, 5, None, True)])


def test_handles_empty_input(spark):
    result = near_duplicates(table(spark, []))
    assert (
        result.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and result.collect() == []
    )


def test_higher_recall_requires_more_trees(spark):
    assert choose_tree_shape(0.8, 0.9) == (3, 4) and choose_tree_shape(0.8, 0.999) == (
        3,
        11,
    )
    with pytest.raises(ValueError, match="recall"):
        near_duplicates(table(spark, []), recall=1)
