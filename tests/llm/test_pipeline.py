"""Test that each pipeline stage filters or redacts only the rows it targets. All credentials are fake."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    replace_random_words,
    insulting,
    prose,
    table,
    make_toxicity_examples,
    write_table,
)
from tests.support.tables import assert_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)

_rng = random.Random(7)
ITEM = prose(_rng, 20)
ORIGINAL = prose(_rng, 200)
TOXIC = insulting(_rng, 40)
LONG = prose(_rng, 150_000)
NEAR_COPY = replace_random_words(_rng, ORIGINAL, 2)
LEAKED = f"{prose(_rng, 30)} {ITEM}"
SECRET = "é password: open-sesame-42 ba"
EDGE_CASE_ROWS = [
    (901, None),
    (902, None),
    (903, ""),
    (904, LONG),
    (None, "ba do"),
    (None, "ba do"),
]


def make_documents(rows):
    return [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir, examples, (string, int64) = (
        tmp_path_factory.mktemp("corpus"),
        make_toxicity_examples(500),
        (pa.string(), pa.int64()),
    )
    injected_rows = [
        (601, ORIGINAL),
        (602, NEAR_COPY),
        (603, ORIGINAL),
        (604, LEAKED),
        (605, SECRET),
        (606, TOXIC),
    ]
    rows = make_documents(
        [example[:2] for example in examples] + injected_rows + EDGE_CASE_ROWS
    )
    write_table(
        data_dir,
        "documents",
        rows,
        doc_id=int64,
        text=string,
        lang=string,
        source=string,
        n_chars=int64,
    )
    write_table(
        data_dir,
        "labels",
        [(doc_id, label) for doc_id, _, label in examples],
        doc_id=int64,
        toxic=pa.int32(),
    )
    write_table(data_dir, "benchmark", [(1, ITEM)], item_id=int64, text=string)
    return str(data_dir)


@pytest.mark.parametrize(
    "name, given, kept",
    [
        (
            "toxicity",
            [(1, TOXIC), (1, ORIGINAL), (None, TOXIC), (2, TOXIC), (2, TOXIC)],
            [(1, ORIGINAL)],
        ),
        (
            "near_duplicates",
            [(3, NEAR_COPY), (2, ORIGINAL), (2, ORIGINAL), (4, ORIGINAL)],
            [(2, ORIGINAL)],
        ),
        (
            "decontamination",
            [(1, LEAKED), (1, ORIGINAL), (None, ITEM), (2, ITEM), (2, ITEM)],
            [(1, ORIGINAL)],
        ),
        (
            "secrets",
            [(1, SECRET), (None, SECRET)],
            [(i, "é password: [REDACTED] ba") for i in (1, None)],
        ),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, given, kept):
    result = STAGES[name](
        spark, table(spark, make_documents(given + EDGE_CASE_ROWS), SCHEMA), folder
    )
    assert (
        result.schema.simpleString()
        == spark.createDataFrame([], SCHEMA).schema.simpleString()
    )
    assert_rows(result, make_documents(kept + EDGE_CASE_ROWS))
    assert STAGES[name](spark, table(spark, [], SCHEMA), folder).collect() == []
