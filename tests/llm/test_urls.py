"""Test that matching rules override the model and that the model generalizes to unseen hosts. All URLs are synthetic."""

import math
import random
import re

import pyarrow as pa
import pytest
from tablework.llm.urls import UrlModel, UrlRule, fit_url_model, classify_urls
from tests.llm.corpus import executed_plan, table, random_words, write_table
from tests.support.tables import assert_rows

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("allow", "net", "/a"),
    UrlRule("block", "net", "/a"),
]


def make_labelled_rows(seed, n_rows):
    rng, rows = random.Random(seed), []
    for i in range(n_rows):
        host = random_words(rng, 2)
        path = random_words(rng, 2)
        if blocked := i % 4 == 0:
            rng.choice([host, path]).insert(
                rng.randint(0, 2), rng.choice(["casino", "pills", "jackpot"])
            )
        rows.append(
            (f"https://{''.join(host)}.example/{'-'.join(path)}?n={i}", blocked)
        )
    return rows


def test_model_generalizes_to_held_out_urls(spark):
    model = fit_url_model(
        table(
            spark, [*make_labelled_rows(0, 1500), (None, True), ("x", None)], LABELLED
        ),
        max_examples=1200,
    )
    held_out = make_labelled_rows(1, 400)
    classified_df = classify_urls(
        table(spark, [(i, url) for i, (url, _) in enumerate(held_out)], PAGES), model
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", executed_plan(classified_df))
    assert (
        sum(
            (row.verdict == "block") == held_out[row.page_id][1]
            for row in classified_df.collect()
        )
        >= 392
    )


def test_risk_is_sigmoid_of_summed_ngram_bucket_weights(spark):
    model = fit_url_model(
        table(spark, make_labelled_rows(0, 100), LABELLED), n_buckets=512
    )
    urls = [url for url, _ in make_labelled_rows(2, 20)]
    ngrams = {
        (i, part, text[start : start + length])
        for i, (host, path) in enumerate(
            re.search(URL_PARTS_PATTERN, url).groups() for url in urls
        )
        for part, text in (("host", f".{host}."), ("path", path))
        for length in (3, 4, 5)
        for start in range(len(text) - length + 1)
    }
    buckets = set(
        spark.createDataFrame(list(ngrams))
        .selectExpr("_1", "pmod(hash(_2, _3), 512)")
        .collect()
    )
    for row in classify_urls(
        table(spark, list(enumerate(urls)), PAGES), model
    ).collect():
        log_odds = model.intercept + sum(
            model.weights[bucket] for i, bucket in buckets if i == row.page_id
        )
        assert row.risk == pytest.approx(1 / (1 + math.exp(-log_odds)), abs=1e-4)


def test_parses_urls_and_applies_matching_rules(spark):
    long_path = "/" + "é" * 200_000
    cases = {
        "http://A.ExAmple.COM/en/X?q=/#f": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "block"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "block"),
        "x://É.net/a\nb#://c": ("É.net", "/a\nb", "net/a", "block"),
        f"://com{long_path}": ("com", long_path, "com/", "allow"),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None, "block")),
    }
    rows = [(None, url) for url in cases] * 2
    classified_df = classify_urls(
        table(spark, rows, PAGES), UrlModel(intercept=1.0), RULES
    )
    assert_rows(classified_df.drop("risk"), [(None, *cases[url]) for _, url in rows])


@pytest.mark.parametrize("rows, risk", [([], 0.5), ([("http://a/", False)] * 2, 1 / 3)])
def test_handles_empty_or_single_class_training_data(spark, rows, risk):
    model = fit_url_model(table(spark, rows, LABELLED))
    assert_rows(
        classify_urls(table(spark, [(1, "http://b/")], PAGES), model),
        [(1, "b", "/", None, "allow", risk)],
    )
    assert classify_urls(table(spark, [], PAGES), model, RULES).collect() == []
