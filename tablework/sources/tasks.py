"""Run Python code inside Spark tasks for steps with no built-in function, such as downloading or unzipping."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_BATCH_ROWS = 4096
_MAX_BATCH_BYTES = 32 << 20


def flat_map_rows(
    df: DataFrame,
    input_columns: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    output_schema: StructType,
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Call ``func`` with each row's ``input_columns`` and return one row per tuple it yields.

    Output rows contain the ``passthrough_columns`` followed by the fields of ``output_schema``. Results are emitted in
    Arrow batches of bounded size, so one input row may yield any number of output rows.
    """
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.select(passthrough_columns)
            row_indices = []
            results = []
            buffered_size = 0
            for row_index, values in enumerate(
                zip(*(batch[name] for name in input_columns))
            ):
                for result in func(*(value.as_py() for value in values)):
                    row_indices.append(row_index)
                    results.append(result)
                    buffered_size += sum(
                        len(value)
                        for value in result
                        if isinstance(value, (bytes, str))
                    )
                    if (
                        len(results) >= _MAX_BATCH_ROWS
                        or buffered_size >= _MAX_BATCH_BYTES
                    ):
                        yield _to_batch(passthrough, row_indices, results, arrow_schema)
                        row_indices, results, buffered_size = [], [], 0
            if results:
                yield _to_batch(passthrough, row_indices, results, arrow_schema)

    schema = StructType(
        [*(df.schema[name] for name in passthrough_columns), *output_schema]
    )
    return df.select(*dict.fromkeys([*passthrough_columns, *input_columns])).mapInArrow(
        process_partition, schema
    )


def _to_batch(
    passthrough: pa.RecordBatch,
    row_indices: list[int],
    results: list[tuple],
    schema: pa.Schema,
) -> pa.RecordBatch:
    output_arrays = [
        pa.array(values, field.type) for values, field in zip(zip(*results), schema)
    ]
    return pa.record_batch(
        [*passthrough.take(row_indices).columns, *output_arrays],
        names=[*passthrough.schema.names, *schema.names],
    )
