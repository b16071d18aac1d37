"""Stage a table of raw lines (``export_id``, ``line_no``, ``line_text``) as files on shared storage.

Lines are grouped into blocks of bounded length, so a large export is sorted and written by many tasks. Files have
deterministic names and are written atomically: a rerun adds missing files or overwrites existing ones, and never
creates duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablework.operators.joins import lookup_join
from tablework.session import checkpoint, create_scratch_folder
from tablework.sources.csv_files import is_data_line, sanitize_line_text, read_csv
from tablework.sources.tables import BIGINT, TEXT, build_schema
from tablework.sources.tasks import flat_map_rows
from tablework.storage.files import (
    checksum,
    max_file_name,
    make_folder,
    write_chunks_atomically,
    read_chunks,
)

LINES_PER_BLOCK = 50_000

# Staged lines end in LF only, so an embedded carriage return is read as data.
STAGED_CSV_OPTIONS = {"lineSep": "\n"}

_WRITE_RESULT_SCHEMA = build_schema(n_bytes=BIGINT, sha256=TEXT)


def write_files(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Eagerly write each row's ``content`` to its ``path``. Returns the ``keep`` columns, ``n_bytes`` and ``sha256``."""
    payloads = files.withColumn("content", F.col("content").cast("binary"))
    return checkpoint(
        flat_map_rows(
            payloads, ["path", "content"], _write_file, _WRITE_RESULT_SCHEMA, keep
        )
    )


def stage_csv(
    lines: DataFrame,
    folder: str,
    column_names: Sequence[str],
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Stage each export's data lines as one CSV file per block, and return each ``file_name``.

    Every file starts with a header of ``column_names``; the export's own header is not meaningful and is dropped. Files
    of exports that are no longer in ``lines`` are not deleted.
    """
    folder = make_folder(lines.sparkSession, folder)
    header = F.lit(",".join(column_names) + "\n")
    blocks = _group_into_blocks(
        lines.filter(is_data_line()).withColumn(
            "line_text", sanitize_line_text(len(column_names))
        ),
        lines_per_block,
    )
    files = blocks.select(
        _block_path(folder).alias("path"), F.concat(header, "content").alias("content")
    )
    return write_files(files, keep=["path"]).select(
        F.substring_index("path", "/", -1).alias("file_name")
    )


def filter_unstaged_lines(
    lines: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Return the lines whose file :func:`stage_csv` has not written yet. The files are listed, not read."""
    if not max_file_name(lines.sparkSession, f"{folder}/export_*.csv"):
        return lines
    files = lines.sparkSession.read.load(
        folder, format="binaryFile", pathGlobFilter="export_*.csv"
    )
    block_number = F.regexp_extract(
        F.col("_metadata.file_name"), r"_part_(-?\d+)", 1
    ).try_cast("bigint")
    staged_blocks = checkpoint(
        files.select(staged_export_id().alias("export_id"), block_number.alias("block"))
    )
    lines_with_block = lines.withColumn("block", _block_number(lines_per_block))
    return lookup_join(
        lines_with_block, staged_blocks, ["export_id", "block"], "anti", measure=True
    ).drop("block")


def stage_and_read(lines: DataFrame, folder: str, schema: StructType) -> DataFrame:
    """Stage the exports and read their files with ``schema``, excluding stale files from earlier runs."""
    spark = lines.sparkSession
    is_rerun = max_file_name(spark, f"{folder}/export_*.csv") is not None
    staged_files = stage_csv(lines, folder, schema.names)
    df = read_csv(spark, folder, schema, **STAGED_CSV_OPTIONS)
    if not is_rerun:
        return df
    with_file_name = df.withColumn("_file", F.col("_metadata.file_name"))
    return lookup_join(
        with_file_name, staged_files.toDF("_file"), ["_file"], "semi", measure=True
    ).drop("_file")


def staged_export_id() -> Column:
    """Extract the export ID from a row's source file name when reading staged files."""
    return F.regexp_extract(
        F.col("_metadata.file_name"), r"^export_(-?\d+)", 1
    ).try_cast("bigint")


def stage_exports(
    lines: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Copy each export, byte for byte, into a single file ``<folder>/export_<id>.csv``, skipping unchanged exports.

    Returns ``export_id``, ``n_lines``, ``n_bytes`` and ``sha256``. A checksum must be computed sequentially, so after
    the blocks are written in parallel, one task per file concatenates them, streaming a few megabytes at a time. A
    fingerprint of each file's source lines is stored in ``<folder>-fingerprints``, so that a rerun detects any change,
    even one that does not affect the file size.
    """
    spark = lines.sparkSession
    folder, blocks_folder = make_folder(spark, folder), create_scratch_folder(
        spark, "blocks"
    )
    fingerprint_folder = make_folder(spark, f"{folder}-fingerprints")
    is_rerun = bool(max_file_name(spark, f"{folder}/export_*.csv"))
    exports = lines.groupBy("export_id").agg(
        F.count("*").alias("n_lines"),
        F.sum(F.octet_length("line_text") + 1).alias("length"),
        F.sum(F.xxhash64("line_no", "line_text").cast("decimal(38, 0)"))
        .cast("string")
        .alias("fingerprint"),
    )
    if is_rerun:
        exports = checkpoint(exports)
        lines = lookup_join(
            lines,
            _find_unchanged_exports(exports, folder, fingerprint_folder),
            ["export_id"],
            "anti",
            measure=True,
        )

    blocks = write_files(
        _group_into_blocks(lines, lines_per_block).withColumn(
            "path", _block_path(blocks_folder)
        ),
        ["export_id", "block"],
    )
    new_blocks = blocks.groupBy("export_id").agg(
        F.sort_array(F.collect_list("block")).alias("blocks")
    )

    def finalize_export(
        export_id: int, fingerprint: str, block_numbers: list[int] | None
    ) -> Iterator[tuple[int, str]]:
        path = f"{folder}/export_{export_id}.csv"
        fingerprint_path = f"{fingerprint_folder}/export_{export_id}.txt"
        if block_numbers is None:
            yield checksum(read_chunks(path))
            return
        # Clear the old fingerprint first, so that an interrupted run never leaves it paired with the new content.
        if is_rerun:
            write_chunks_atomically(fingerprint_path, [])
        block_paths = (
            f"{blocks_folder}/export_{export_id}_part_{number}.csv"
            for number in block_numbers
        )
        write_result = write_chunks_atomically(
            path, chain.from_iterable(map(read_chunks, block_paths))
        )
        write_chunks_atomically(fingerprint_path, [fingerprint.encode()])
        yield write_result

    # Each row is tiny but represents a whole file, so repartition by row count rather than by data size.
    by_file = exports.join(new_blocks, "export_id", "left").repartition(
        spark.sparkContext.defaultParallelism
    )
    input_columns = ["export_id", "fingerprint", "blocks"]
    return checkpoint(
        flat_map_rows(
            by_file,
            input_columns,
            finalize_export,
            _WRITE_RESULT_SCHEMA,
            ["export_id", "n_lines"],
        )
    )


def _find_unchanged_exports(
    exports: DataFrame, folder: str, fingerprint_folder: str
) -> DataFrame:
    """Return the IDs of exports whose staged file has the expected size and fingerprint."""
    spark = exports.sparkSession
    export_id = staged_export_id().alias("export_id")
    files = spark.read.load(
        folder, format="binaryFile", pathGlobFilter="export_*.csv"
    ).select(export_id, "length")
    fingerprints = spark.read.text(fingerprint_folder).select(
        export_id, F.col("value").alias("fingerprint")
    )
    return checkpoint(
        exports.join(files, files.columns, "semi")
        .join(fingerprints, fingerprints.columns, "semi")
        .select("export_id")
    )


def _group_into_blocks(lines: DataFrame, lines_per_block: int) -> DataFrame:
    sorted_lines = F.sort_array(
        F.collect_list(
            F.struct("line_no", F.concat("line_text", F.lit("\n")).alias("text"))
        )
    )
    return lines.groupBy(
        "export_id", _block_number(lines_per_block).alias("block")
    ).agg(F.array_join(sorted_lines["text"], "").alias("content"))


def _block_number(lines_per_block: int) -> Column:
    return F.expr(f"line_no DIV {lines_per_block}")


def _block_path(folder: str) -> Column:
    return F.format_string(
        "%s/export_%s_part_%s.csv", F.lit(folder), "export_id", "block"
    )


def _write_file(path: str, content: bytes) -> Iterator[tuple[int, str]]:
    yield write_chunks_atomically(path, [content])
