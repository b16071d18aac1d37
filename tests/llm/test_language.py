"""Test language identification from page text, falling back to markup and URL when there is too little text."""

import random
import re

import numpy as np
import pytest
from tablework.llm.language import (
    SUFFIX_LANGUAGES,
    _score_texts,
    fit_languages,
    identify_languages,
)
from tests.llm.corpus import table
from tests.support.tables import assert_rows

PAGE_SCHEMA = "page_id long, url string, html string"

# Syllables for three synthetic test languages.
SYLLABLES_BY_LANGUAGE = {
    "de": "sch ein ung keit ü ber",
    "en": "th ing er ly ou wh",
    "es": "ción ñ ado ll ue rr",
}


def random_text(lang, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES_BY_LANGUAGE[lang].split(), k=2))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_text(lang, 40, seed))
        for lang in SYLLABLES_BY_LANGUAGE
        for seed in range(60)
    ] + [(None, "x"), ("en", None)]
    return fit_languages(
        table(spark, rows, "lang string, text string"), examples_per_language=30
    )


def test_identifies_language_from_url_markup_and_text(spark, model, many_partitions):
    sites = [
        ("www.uno.org", "es"),
        *[("big.com", "en")] * 3,
        ("de.big.com", "de"),
        ("eins.zz", "de"),
    ]
    background_rows = [
        (None, f"http://{host}/", random_text(lang, 30, i))
        for i in range(20)
        for host, lang in sites
    ]
    hidden_html = f"<script>{random_text('en', 300)}</script><!-- {random_text('en', 300)} --><p title='{random_text('en', 300)}'>"
    cases = [
        ("http://WWW.uno.org:80/x", "<p>1</p>", "es", None),
        ("http://new.uno.org/", None, "es", None),
        ("http://de.big.com/", "", "de", None),
        ("http://new.big.com/", "", "en", None),
        ("http://zwei.zz/", "", "de", None),
        ("http://alone.mx/", "", "es", None),
        (None, "<HTML class=a LANG='de-AT'></html>", "de", None),
        ("no address", '<meta content="es" http-equiv="Content-Language">', "es", None),
        (None, '<html lang="xx">', "en", None),
        (
            "http://big.com/",
            f'<html lang="en">{hidden_html}{random_text("es", 100_000)}',
            "es",
            "es",
        ),
    ]
    rows = [(i, url, html) for i, (url, html, *_) in enumerate(cases)]
    predictions = identify_languages(
        table(spark, background_rows + rows, PAGE_SCHEMA), model
    ).collect()
    assert len(predictions) == len(background_rows + rows) and all(
        1 / 3 < row.confidence <= 1 for row in predictions
    )
    actual = [
        (row.page_id, row.lang, row.text_lang)
        for row in predictions
        if row.page_id is not None
    ]
    assert_rows(actual, [(i, *case[2:]) for i, case in enumerate(cases)])


def test_posteriors_match_reference_implementation(spark, model):
    rng = random.Random(1)
    languages = np.array(model.languages)
    hosts = [
        "a.eins.co.uk",
        "b.eins.co.uk",
        "eins.co.uk",
        "uno.co.uk",
        "uno.mx",
        "10.0.1.1",
        "10.9.1.1",
        "",
    ]
    pages = [
        (
            rng.choice(hosts),
            rng.choice(["de", "en", "xx"]),
            random_text(rng.choice(["de", "es"]), rng.randint(0, 2), n),
        )
        for n in range(60)
    ]
    scores = _score_texts(model, [text for *_, text in pages])
    log_likelihoods, votes = (
        np.array(scores[name].to_pylist()) for name in ("log_likelihoods", "votes")
    )
    global_prior = (votes.sum(axis=0) + 1) / (votes.sum() + 3)

    def compute_smoothed_prior(lang_hint, groups, held_out_index):
        prior = (
            0.9 * (languages == lang_hint) + 0.1 / 3
            if lang_hint in languages
            else global_prior
        )
        for group in groups:
            prior = 5 * prior + sum(votes[n] for n in group if n != held_out_index)
            prior = prior / prior.sum()
        return prior

    expected = []
    for n, (host, declared_lang, _) in enumerate(pages):
        host_labels = host.split(".") if host[-1:].isalpha() else []
        domains = [
            ".".join(["", *host_labels[pos:]])
            for pos in reversed(range(len(host_labels)))
        ]
        groups = [
            [i for i, page in enumerate(pages) if f".{page[0]}".endswith(domain)]
            for domain in domains
        ]
        groups += (
            [[i for i, page in enumerate(pages) if page[0] == host]] if host else []
        )
        declared_prior = compute_smoothed_prior(
            declared_lang,
            [[i for i, page in enumerate(pages) if page[1] == declared_lang != "xx"]],
            n,
        )
        host_prior = compute_smoothed_prior(SUFFIX_LANGUAGES.get(host[-2:]), groups, n)
        posterior = (
            host_prior * declared_prior / global_prior * np.exp(log_likelihoods[n])
        )
        expected.append(
            (
                n,
                str(languages[posterior.argmax()]),
                float(posterior.max() / posterior.sum()),
            )
        )
    rows = [
        (n, f"http://{host}/", f"<html lang={lang}>{text}")
        for n, (host, lang, text) in enumerate(pages)
    ]
    assert_rows(
        identify_languages(table(spark, rows, PAGE_SCHEMA), model).select(
            "page_id", "lang", "confidence"
        ),
        expected,
    )


def test_downweights_unreliable_language_declaration(spark, model):
    rows = [
        (i, None, f'<html lang="en">{random_text("de", 30, i)}') for i in range(60)
    ] + [(-1, None, '<html lang="en">')]
    assert {
        row.lang
        for row in identify_languages(table(spark, rows, PAGE_SCHEMA), model).collect()
    } == {"de"}


def test_handles_ties_and_empty_tables(spark, model):
    blank_pages_df = table(spark, [(1, None, None)] * 2, PAGE_SCHEMA)
    assert_rows(
        identify_languages(blank_pages_df, model), [(1, "de", 1 / 3, None, None)] * 2
    )
    empty_model = fit_languages(table(spark, [], "lang string, text string"))
    assert_rows(
        identify_languages(blank_pages_df, empty_model),
        [(1, "und", 1.0, None, None)] * 2,
    )
    assert identify_languages(table(spark, [], PAGE_SCHEMA), model).collect() == []
