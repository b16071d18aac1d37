"""Allow or block URLs by explicit rules, and classify the rest with logistic regression on character n-grams.

Host and path n-grams are hashed into a fixed number of buckets. The weights are trained on a small labelled table and
embedded in the query plan as one array, so inference is a Spark SQL projection with no join or shuffle.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.llm.tables import bounded_sample
from tablework.session import checkpoint

GRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block ``verdict`` for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A linear model of the log-odds of blocking: the intercept plus the weights of a URL's distinct n-gram buckets."""

    intercept: float
    weights: tuple[float, ...] = (0.0,)

    def probability(self, host: Column, path: Column) -> Column:
        """Build a column expression for the probability that a URL is blocked."""
        weights = F.from_json(
            F.lit(json.dumps([round(weight, 5) or 0 for weight in self.weights])),
            "array<double>",
        )
        buckets = _hash_ngram_buckets(host, path, len(self.weights))
        log_odds = F.aggregate(
            buckets,
            F.lit(self.intercept),
            lambda acc, bucket: acc + F.get(weights, bucket),
        )
        return 1 / (1 + F.exp(-log_odds))


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``. Both are empty if there is no ``://``."""
    host, path = (
        F.regexp_extract(
            F.coalesce(url.cast("string"), F.lit("")), _HOST_AND_PATH_PATTERN, group
        )
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fit_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 50_000,
    n_buckets: int = 1 << 16,
    reg_param: float = 1e-3,
) -> UrlModel:
    """Fit a model on at most ``max_examples`` distinct URLs (``url``), labelled by the ``blocked`` column.

    Rows with a null in either column are ignored, and a URL with conflicting labels counts as blocked. ``reg_param``
    is the L2 regularization strength. If either class is missing, every URL gets the smoothed block rate.
    """
    valid_labels = labelled_urls.select(
        "url", F.col("blocked").cast("int").alias("label")
    ).dropna()
    sample = bounded_sample(
        valid_labels.groupBy("url").agg(F.max("label").alias("label")),
        max_examples,
        "url",
    )
    buckets = _hash_ngram_buckets(*extract_host_and_path(F.col("url")), n_buckets).cast(
        "array<string>"
    )
    examples = checkpoint(sample.select("label", buckets.alias("buckets")))
    counts = examples.agg(
        F.count_if(F.col("label") == 1),
        F.count_if(F.col("label") == 0),
        F.max(F.size("buckets")),
    )
    n_blocked, n_allowed, max_buckets = counts.first()
    if not (n_blocked and n_allowed and max_buckets):
        return UrlModel(math.log((n_blocked + 1) / (n_allowed + 1)))

    vectorizer = CountVectorizer(
        inputCol="buckets", outputCol="features", vocabSize=n_buckets
    ).fit(examples)
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=50, tol=1e-5
    )
    model = estimator.fit(vectorizer.transform(examples))
    weight_by_bucket = dict(
        zip(map(int, vectorizer.vocabulary), model.coefficients.toArray().tolist())
    )
    return UrlModel(
        model.intercept,
        tuple(weight_by_bucket.get(bucket, 0.0) for bucket in range(n_buckets)),
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    key: str = "page_id",
) -> DataFrame:
    """Return ``key``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``risk`` (0 to 1) for each row.

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches, ``rule`` is null and
    the URL is blocked when its risk exceeds 0.5. Rules are compiled into the query plan, so they are best suited to a
    short, manually maintained list of exceptions.

    URLs are never truncated. A URL that is null, empty or missing ``://`` has an empty host and path and is scored by
    the intercept alone. Rows are classified independently, so duplicate rows and null keys pass through. Other columns
    are ignored, and empty input produces empty output.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(
            f"A verdict is 'allow' or 'block', not {sorted(invalid_verdicts)}"
        )
    parsed = pages.select(key, *extract_host_and_path(F.col("url"))).toDF(
        key, "host", "path"
    )
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block"),
        )
    ]
    no_match = F.lit(None).cast("struct<name: string, verdict: string>")
    scored = parsed.withColumns(
        {
            "fit": F.coalesce(*rule_matches, no_match),
            "risk": model.probability(host, path),
        }
    )
    verdict = F.coalesce(
        "fit.verdict", F.when(F.col("risk") > 0.5, "block").otherwise("allow")
    )
    return scored.select(
        key,
        host,
        path,
        F.col("fit.name").alias("rule"),
        verdict.alias("verdict"),
        "risk",
    )


def _hash_ngram_buckets(host: Column, path: Column, n_buckets: int) -> Column:
    """Hash host and path n-grams in separate namespaces. The host is padded with dots to mark its start and end."""

    def hash_ngrams(namespace: str, text: Column) -> Column:
        # A lookahead finds overlapping n-grams in one pass; extracting each substring would take quadratic time.
        ngrams = F.concat(
            *(
                F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
                for length in GRAM_LENGTHS
            )
        )
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(namespace), ngram), F.lit(n_buckets)),
        )

    return F.array_union(
        hash_ngrams("host", F.concat(F.lit("."), host, F.lit("."))),
        hash_ngrams("path", F.lower(path)),
    )
