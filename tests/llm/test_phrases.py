"""Test phrase counts and collocations against reference implementations, using small limits to force trie bursts and spills."""

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tablework.llm import phrases
from tablework.llm.hat_trie import Container, HatTrie
from tablework.llm.statements import TOP_COLLOCATIONS_SQL
from tests.llm.corpus import table
from tests.support.tables import assert_rows

SCHEMA = "lang string, text string"
TINY_LIMITS = phrases.Limits(container=8, trie=300, partition=200)
MULTI_PASS_LIMITS = replace(TINY_LIMITS, fan_out=5)


def reference_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                counts.update(
                    ("und" if lang is None else lang, ngram)
                    for ngram in zip(*(words[n:] for n in range(size)))
                )
    return counts


def reference_collocations(rows, max_words, min_count, top):
    counts = reference_counts(rows, max_words)
    for lang in {lang for lang, _ in counts}:
        n_tokens = sum(
            count
            for (phrase_lang, words), count in counts.items()
            if phrase_lang == lang and len(words) == 1
        )
        candidates = {
            words: n
            for (phrase_lang, words), n in counts.items()
            if phrase_lang == lang and len(words) > 1 and n >= min_count
        }
        scored = []
        for words, count in candidates.items():
            splits = [
                (k, counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            score, _, left, right = min(
                (10**6 * count * count // (left * right), k, left, right)
                for k, left, right in splits
            )
            phrase = " ".join(words)
            enclosing_counts = [
                n
                for other, n in candidates.items()
                if other != words and f" {phrase} " in f" {' '.join(other)} "
            ]
            if 2 * max(enclosing_counts, default=0) < count:
                scored.append(
                    (
                        -score,
                        -count,
                        phrase.encode(),
                        (phrase, count, left, right, n_tokens, score),
                    )
                )
        yield from (
            (lang, rank, *row[-1]) for rank, row in enumerate(sorted(scored)[:top], 1)
        )


def edge_case_rows():
    rng = random.Random(0)
    words = [
        "of",
        "of",
        "of the",
        "THE",
        "New York",
        "É",
        "é",
        "a\x01",
        "a",
        "\x00",
        "\U0001f600",
        "～",
        "x\xa0y",
    ]
    separators = [" "] * 12 + ["\t", "  ", *".,;:!?\n\x0b\x0c\r"]
    langs = ["en", "en", "en", None, "und", "", "e n\n"]
    rows = [
        (
            rng.choice(langs),
            "".join(rng.choice(words) + rng.choice(separators) for _ in range(30)),
        )
        for _ in range(80)
    ]
    return [
        *rows,
        *rows[:9],
        ("en", None),
        ("en", ""),
        ("xx", " . "),
        ("de", "ha " * 2000),
        ("de", "w" * 100_000),
    ]


@pytest.mark.parametrize("capacity", [1, 16, 10_000])
def test_trie_returns_sorted_counts_for_any_container_capacity(capacity):
    rng = np.random.default_rng(0)
    trie = HatTrie(3, 21, capacity)
    expected = Counter()
    for _ in range(5):
        keys = np.minimum(rng.zipf(1.5, size=(600, 3)), 2**21 - 1) @ [
            1 << 42,
            1 << 21,
            1,
        ]
        trie.add(*np.unique(keys, return_counts=True))
        expected.update(keys.tolist())
    containers = list(trie.in_order())
    assert list(zip(*map(np.concatenate, zip(*containers)))) == sorted(expected.items())
    assert (
        trie.size == len(expected)
        and max(len(keys) for keys, _ in containers) <= capacity
    )
    child_types = {type(child) for _, child in trie.children}
    assert child_types == (
        {Container} if capacity > len(expected) else {Container, HatTrie}
    )


@pytest.mark.parametrize(
    ("max_words", "limits"),
    [(2, TINY_LIMITS), (3, TINY_LIMITS), (3, MULTI_PASS_LIMITS), (7, phrases.Limits())],
)
def test_phrase_counts_match_reference(spark, max_words, limits):
    rows = [*edge_case_rows(), ("fr", " ".join(f"w{n % 900}" for n in range(2000)))]
    expected = [
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in reference_counts(rows, max_words).items()
    ]
    assert_rows(
        phrases.count_phrases(table(spark, rows, SCHEMA), max_words, 1, limits),
        expected,
    )


@pytest.mark.parametrize(("max_words", "top"), [(3, None), (4, 25)])
def test_collocations_match_reference_with_ties_and_subsumed_phrases(
    spark, many_partitions, max_words, top
):
    result = phrases.rank_collocations(
        table(spark, edge_case_rows(), SCHEMA),
        max_words,
        2,
        top=top,
        limits=TINY_LIMITS,
    )
    assert_rows(
        result, list(reference_collocations(edge_case_rows(), max_words, 2, top))
    )


def test_only_hot_prefixes_are_split_across_partitions():
    lines = [b"", b"00 hot ", b"00 cold ", *(b"00 w%d " % n for n in range(500))]
    layout = phrases._PartitionLayout(
        3, TINY_LIMITS, n_partitions=100, ways={b"00 hot ": 40}
    )
    ones = np.ones(500, int)
    third_word_ids = np.arange(3, 503)
    assert len(set(layout.partitions(lines, [ones, ones, third_word_ids]))) == 40
    assert len(set(layout.partitions(lines, [ones, 2 * ones, third_word_ids]))) == 1


@pytest.mark.parametrize(
    ("n_partitions", "spans"),
    [(64, [1]), (65, [64, 1]), (10**7, [64**3, 64**2, 64, 1])],
)
def test_multi_pass_spill_respects_fan_out_and_partitions_every_phrase(
    n_partitions, spans
):
    def spill(fan_out):
        layout = phrases._PartitionLayout(
            3, phrases.Limits(fan_out=fan_out), n_partitions, ways={}
        )
        text = " ".join(f"w{n * n % 1009}" for n in range(3000))
        text_batch = pa.record_batch({"lang": [b"00"], "text": [f"{text}\n".encode()]})
        return layout, list(phrases._spill_runs(layout, [text_batch]))

    def collect_entries(batches):
        runs = (run for group in phrases._unpack_runs(batches) for run in group)
        return sorted(
            entry
            for run in runs
            for entry in zip(run.lines.to_pylist(), run.counts, run.partitions)
        )

    layout, batches = spill(64)
    assert layout.spans == spans and sum(map(len, batches)) <= 64
    for span in spans[1:]:
        batches = list(phrases._split_wide_runs(span, layout.limits, batches))
    assert all(batch["places"].null_count == len(batch) <= 64 for batch in batches)
    assert collect_entries(batches) == collect_entries(spill(n_partitions)[1])


def test_scores_are_exact_beyond_64_bits(spark):
    count = 3 * 10**15 - 1
    left = 3 * 10**15
    right = 6 * 10**15
    frequent_df = spark.createDataFrame(
        [("en", "x", left), ("en", "y", right)],
        "lang string, phrase string, count long",
    )
    candidates_df = spark.createDataFrame(
        [("en", "x y", 2, count, ["x", "y"])],
        ["lang", "phrase", "n_words", "a", "words"],
    )
    assert (
        phrases._weakest_splits(candidates_df, frequent_df).first().score
        == 10**6 * count * count // (left * right)
        == 499_999
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " ")]])
def test_empty_or_blank_input_returns_no_rows(spark, rows):
    assert phrases.rank_collocations(table(spark, rows, SCHEMA)).collect() == []
