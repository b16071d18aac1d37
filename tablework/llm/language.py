"""Bayesian language identification for web pages, based on their text, markup and URL.

A naive Bayes model of character n-grams gives the likelihood of the visible text. The text-only posteriors (votes) are
aggregated by declared language, and by host and each parent domain. The per-declaration totals estimate how reliable a
declaration is. The host and domain totals form a hierarchical prior in which each level is smoothed towards its
parent, so a new host falls back to the nearest domain that has pages. The likelihood dominates for long texts; the
declaration and the prior determine the result for short or empty ones.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.llm.text import (
    HASH_BASE,
    classify_code_points,
    to_code_points,
    lowercase_texts,
    map_texts,
    lengths_to_offsets,
)
from tablework.llm.urls import extract_host_and_path
from tablework.operators.joins import lookup_join
from tablework.session import materialize

UNDETERMINED = "und"

# Country-code TLDs whose sites mostly use one language. Observed pages quickly outweigh this initial prior.
SUFFIX_LANGUAGES = {
    **dict.fromkeys(["uk", "us", "au", "nz", "ie"], "en"),
    **dict.fromkeys(["de", "at"], "de"),
    **dict.fromkeys(["es", "mx", "ar", "cl"], "es"),
    **dict.fromkeys(["pt", "br"], "pt"),
    **{
        "fr": "fr",
        "it": "it",
        "nl": "nl",
        "pl": "pl",
        "ru": "ru",
        "jp": "ja",
        "cn": "zh",
        "kr": "ko",
    },
}

_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 16
_MAX_HOSTNAME_LENGTH = 253

# The model takes 256 KB per language. A column with more distinct labels than this is unlikely to hold languages.
_MAX_LANGUAGES = 1000

# Corrects for naive Bayes counting each character once per n-gram that contains it.
_TEXT_WEIGHT = 1 / sum(range(1, _MAX_NGRAM_LENGTH + 1))

# Assumed accuracy of a declared language or country-code TLD before any pages are observed.
_HINT_RELIABILITY = 0.9

_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[a-z/!?][^<>]*>|&#?\w{1,10};"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities with one row per language and one column per n-gram hash bucket."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_languages(
    documents_df: DataFrame, examples_per_language: int = 5000
) -> LanguageModel:
    """Fit an n-gram model on about ``examples_per_language`` texts per ``lang``, or all of them if there are fewer.

    Rows with a null ``lang`` are ignored. If no rows remain, the model contains only ``und`` (undetermined).
    """
    labelled_df = documents_df.select(F.lower("lang").alias("lang"), "text").filter(
        "lang IS NOT NULL"
    )
    doc_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(_MAX_LANGUAGES + 1)
    ) or {UNDETERMINED: 1}
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {_MAX_LANGUAGES} values")
    lang_idx = F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
    sample_fraction = F.get(
        F.lit([examples_per_language / n_docs for n_docs in doc_counts.values()]),
        lang_idx,
    )
    sample_df = labelled_df.filter(
        F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < sample_fraction * (1 << 40)
    )
    counts_df = map_texts(
        sample_df.withColumn("number", lang_idx),
        _count_ngrams,
        "cell bigint, n bigint",
        [],
        ["number"],
    )
    cell_counts = counts_df.groupBy("cell").sum("n").toArrow()
    counts = np.zeros((len(doc_counts), 1 << _BUCKET_BITS))
    counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    # Smooth towards the pooled distribution so unseen n-grams do not favour the language with the least training text.
    pooled_probs = (counts.sum(axis=0) + 0.1) / (counts.sum() + 0.1 * counts.shape[1])
    smoothed_probs = (
        0.99 * (counts + pooled_probs) / (counts.sum(axis=1, keepdims=True) + 1)
        + 0.01 * pooled_probs
    )
    return LanguageModel(tuple(doc_counts), np.log(smoothed_probs).astype(np.float32))


def identify_languages(
    pages_df: DataFrame,
    model: LanguageModel,
    smoothing: float = 5.0,
    suffix_languages: Mapping[str, str] = SUFFIX_LANGUAGES,
    key_col: str = "page_id",
) -> DataFrame:
    """Predict the language of each page from its ``url`` and ``html`` columns.

    The output columns are ``key_col``, ``lang``, ``confidence``, ``text_lang`` and ``declared_lang``.

    ``smoothing`` is the weight of the parent level's prior, as a pseudo-count of pages. A page's own vote is excluded
    from its group totals, and a page without letters does not vote. Such a page has a null ``text_lang`` and is
    classified by markup and URL, falling back to the most common language. Null or invalid URLs provide no evidence,
    nor do declared languages that are not in the model.

    Pages are never truncated. Ties are broken alphabetically. Duplicate rows and rows with null keys are all counted
    and returned. Other columns are ignored, and empty input produces empty output.
    """
    languages = F.lit(list(model.languages))
    n_langs = len(model.languages)
    score_schema = "log_likelihoods array<double>, votes array<double>"
    features_df = _extract_page_features(pages_df, key_col)
    scored_df = materialize(
        map_texts(
            features_df,
            partial(_score_texts, model),
            score_schema,
            features_df.columns[:-1],
        ),
        "pages",
    )

    def sum_votes(df: DataFrame, *group_cols: str, name: str = "votes") -> DataFrame:
        totals = F.array(
            *(F.coalesce(F.sum(F.col("votes")[i]), F.lit(0.0)) for i in range(n_langs))
        )
        return df.groupBy(*group_cols).agg(totals.alias(name))

    def build_hint_prior(hint: Column, fallback: Column) -> Column:
        hint_prior = F.transform(
            languages,
            lambda lang: F.when(lang == hint, _HINT_RELIABILITY).otherwise(0.0)
            + (1 - _HINT_RELIABILITY) / n_langs,
        )
        return F.when(F.array_contains(languages, hint), hint_prior).otherwise(fallback)

    def update_prior(prior: Column, group_votes: Column | str) -> Column:
        """Return the Dirichlet posterior mean given a group's votes, excluding the current page (leave-one-out)."""
        other_votes = F.zip_with(
            group_votes,
            "votes",
            lambda total, vote: F.greatest(total - vote, F.lit(0.0)),
        )
        return F.coalesce(
            _normalize(
                F.zip_with(other_votes, prior, lambda count, p: count + smoothing * p)
            ),
            prior,
        )

    global_prior = sum_votes(scored_df).first()["votes"]
    global_prior = F.lit(
        [(votes + 1) / (sum(global_prior) + n_langs) for votes in global_prior]
    )
    host_votes_df = materialize(
        sum_votes(scored_df.filter("host != ''"), "host"), "hosts"
    )
    domains_df = host_votes_df.select(
        "*",
        F.posexplode_outer(_domain_hierarchy(F.col("host"))).alias("depth", "domain"),
    )
    grouped_by_host = lookup_join(
        domains_df, sum_votes(domains_df, "domain", name="shared"), ["domain"], "left"
    ).groupBy("host")
    votes_by_depth = F.sort_array(F.collect_list(F.struct("depth", "shared")))["shared"]
    levels_df = grouped_by_host.agg(
        F.array_append(votes_by_depth, F.first("votes")).alias("levels")
    )
    declared_df = scored_df.filter(F.col("declared_lang").isin(*model.languages))
    declaration_votes_df = sum_votes(declared_df, "declared_lang", name="claims")
    evidence_df = lookup_join(scored_df, levels_df, ["host"], "left")
    evidence_df = evidence_df.join(
        F.broadcast(declaration_votes_df), "declared_lang", "left"
    )

    tld_to_lang = F.from_json(
        F.lit(json.dumps(dict(suffix_languages))), "map<string, string>"
    )
    prior = build_hint_prior(
        F.try_element_at(tld_to_lang, F.substring_index("host", ".", -1)), global_prior
    ).cast("array<double>")
    evidence_df = evidence_df.withColumn(
        "prior", F.aggregate(F.coalesce("levels", F.array()), prior, update_prior)
    )
    # By Bayes' rule, P(declaration | language) is proportional to P(language | declaration) / P(language).
    declaration_ratios = F.zip_with(
        update_prior(build_hint_prior(F.col("declared_lang"), global_prior), "claims"),
        global_prior,
        lambda p, q: p / q,
    )
    log_priors = F.zip_with(
        "prior", declaration_ratios, lambda prior, ratio: F.log(prior * ratio)
    )
    posterior_df = evidence_df.withColumn(
        "log_posteriors", F.zip_with("log_likelihoods", log_priors, lambda a, b: a + b)
    )
    posterior_df = posterior_df.withColumn("top", F.array_max("log_posteriors"))

    def get_top_language(scores_col: str) -> Column:
        return F.get(
            languages,
            F.array_position(scores_col, F.array_max(scores_col)).cast("int") - 1,
        )

    return posterior_df.select(
        F.col("row_key").alias(key_col),
        get_top_language("log_posteriors").alias("lang"),
        (
            1
            / _sum_by(
                F.col("log_posteriors"), lambda value: F.exp(value - F.col("top"))
            )
        ).alias("confidence"),
        F.when(F.array_max("votes") > 0, get_top_language("log_likelihoods")).alias(
            "text_lang"
        ),
        "declared_lang",
    )


def _sum_by(
    values: Column, func: Callable[[Column], Column] = lambda value: value
) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + func(value))


def _normalize(values: Column) -> Column:
    """Scale values to sum to 1. Wrapping them in a one-element array evaluates them, and their sum, only once."""
    with_total = F.transform(
        F.array(values),
        lambda arr: F.struct(arr.alias("values"), _sum_by(arr).alias("total")),
    )
    return F.transform(
        with_total, lambda x: F.transform(x["values"], lambda value: value / x["total"])
    )[0]


def _domain_hierarchy(host: Column) -> Column:
    """Return a host's domains from the TLD down to the host itself, or null if it is not a domain name."""
    is_domain = (F.length(host) <= _MAX_HOSTNAME_LENGTH) & ~host.rlike(
        r"^\[|(?:^|\.)\d+$"
    )
    depths = F.sequence(F.lit(1), F.size(F.split(host, r"\.")))
    return F.when(
        is_domain,
        F.transform(
            depths, lambda n: F.call_function("substring_index", host, F.lit("."), -n)
        ),
    )


def _extract_page_features(pages_df: DataFrame, key_col: str) -> DataFrame:
    html = F.col("html").cast("string")
    declared_lang = F.coalesce(
        *(
            F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
            for pattern in _LANG_DECLARATION_PATTERNS
        )
    )
    host = F.regexp_replace(
        F.substring_index(extract_host_and_path(F.col("url"))[0], "@", -1),
        r"\.?(:\d*)?$",
        "",
    )
    return pages_df.select(
        F.col(key_col).alias("row_key"),
        host.alias("host"),
        F.lower(declared_lang).alias("declared_lang"),
        F.regexp_replace(html, _MARKUP_PATTERN, " ").alias("text"),
    )


def _hash_ngrams(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash buckets of the n-grams ending at each character (one array per length) and the text offsets.

    Runs of non-letters collapse to a single space, and n-grams never extend into the previous word.
    """
    code_points, offsets = to_code_points(lowercase_texts(texts))
    is_letter = classify_code_points(code_points, np.char.isalpha)
    char_indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    chars = (code_points * is_letter)[char_indices].astype(np.uint64)
    hashes = np.zeros(len(char_indices), np.uint64)
    buckets = []
    lagged_chars = chars
    within_word = np.ones(len(char_indices), bool)
    for lag in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + lagged_chars * within_word + np.uint64(1)) * np.uint64(
            HASH_BASE
        )
        buckets.append((hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64))
        within_word = within_word & ((lagged_chars > 0) | (lag == 0))
        lagged_chars = np.roll(lagged_chars, 1)
    return buckets, np.searchsorted(char_indices, offsets)


def _count_ngrams(texts: list[str], numbers: np.ndarray) -> dict:
    buckets, offsets = _hash_ngrams(texts)
    counts = np.bincount(
        (
            np.stack(buckets) + np.repeat(numbers << _BUCKET_BITS, np.diff(offsets))
        ).ravel()
    )
    return {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}


def _score_texts(model: LanguageModel, texts: list[str]) -> dict:
    """Return each text's log-likelihoods (shifted to a maximum of 0) and votes (posterior under a uniform prior)."""
    buckets, offsets = _hash_ngrams(texts)
    has_letters = np.diff(offsets) > 0
    scores = np.zeros((len(texts), len(model.languages)))
    for lang_idx, log_probabilities in enumerate(model.log_probabilities):
        char_scores = sum(log_probabilities.take(bucket) for bucket in buckets)
        scores[has_letters, lang_idx] = np.add.reduceat(
            char_scores, offsets[:-1][has_letters], dtype=float
        )
    scores = (scores - scores.max(axis=1, keepdims=True)) * _TEXT_WEIGHT
    votes = (
        np.exp(scores)
        / np.exp(scores).sum(axis=1, keepdims=True)
        * has_letters[:, None]
    )
    row_offsets = lengths_to_offsets(np.full(len(texts), len(model.languages))).astype(
        np.int32
    )
    return {
        "log_likelihoods": pa.ListArray.from_arrays(row_offsets, scores.ravel()),
        "votes": pa.ListArray.from_arrays(row_offsets, votes.ravel()),
    }
