"""Small synthetic corpora and reference implementations of the operators."""

import random
import re
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = [
    "ba",
    "do",
    "fi",
    "gu",
    "ke",
    "lo",
    "mi",
    "nu",
    "pa",
    "ri",
    "so",
    "tu",
    "ve",
    "wa",
    "ñe",
    "zü",
]

# Insults made up for the tests.
INSULTS = ["grobnik", "snarfle", "blortch", "dweezle"]

# Column names that the operators use internally and that could collide with input columns.
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "kept",
    "group",
    "node",
    "row",
    "row_key",
    "_key",
    "_text",
    "findings",
    "blob_id",
    "host",
)


def random_words(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def prose(rng, n):
    return " ".join(random_words(rng, n))


def replace_random_words(rng, text, n_edits):
    """Replace ``n_edits`` randomly chosen words with random tokens."""
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def insulting(rng, n, n_insults=3):
    words = random_words(rng, n)
    for pos in rng.sample(range(n), n_insults):
        words[pos] = rng.choice(INSULTS)
    return " ".join(words)


def make_toxicity_examples(n, seed=0):
    """Return ``(doc_id, text, label)`` rows in which every sixth text is toxic."""
    rng = random.Random(seed)
    return [
        (i, (prose if i % 6 else insulting)(rng, rng.randint(20, 120)), int(i % 6 == 0))
        for i in range(n)
    ]


def table(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame, adding any ``CONFLICTING_COLUMNS`` that are not already in the schema."""
    df = spark.createDataFrame(rows, schema)
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def write_table(data_dir, name, rows, **column_types):
    columns = {
        column: pa.array([row[i] for row in rows], dtype)
        for i, (column, dtype) in enumerate(column_types.items())
    }
    pq.write_table(pa.table(columns), f"{data_dir}/{name}.parquet")


def read_rows(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_corpus_sql(data_dir, name, query):
    """Run DuckDB SQL over one corpus table."""
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(query).fetchall()


def shingle_set(text, width):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    }


def connected_components(ids, is_linked):
    """Map each id to the smallest id in its connected component, using brute-force pairwise comparison."""
    components = {node: {node} for node in ids}
    for a, b in combinations(components, 2):
        if components[a] is not components[b] and is_linked(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
