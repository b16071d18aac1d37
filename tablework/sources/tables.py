"""Schemas and readers for the input tables. Explicit schemas avoid a Spark job for schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The 35 columns of the emergency-call log, in CSV export order. One row per unit dispatched to a call.
CALL_SCHEMA = build_schema(
    call_number=BIGINT,
    unit_id=TEXT,
    incident_number=BIGINT,
    call_type=TEXT,
    call_date=TEXT,
    watch_date=TEXT,
    received_dttm=TEXT,
    entry_dttm=TEXT,
    dispatch_dttm=TEXT,
    response_dttm=TEXT,
    on_scene_dttm=TEXT,
    transport_dttm=TEXT,
    hospital_dttm=TEXT,
    call_final_disposition=TEXT,
    available_dttm=TEXT,
    address=TEXT,
    city=TEXT,
    zipcode=INT,
    battalion=TEXT,
    station_area=TEXT,
    box=TEXT,
    original_priority=TEXT,
    priority=TEXT,
    final_priority=INT,
    als_unit=BOOLEAN,
    call_type_group=TEXT,
    num_alarms=INT,
    unit_type=TEXT,
    unit_sequence_in_call_dispatch=INT,
    fire_prevention_district=TEXT,
    supervisor_district=TEXT,
    neighborhood=TEXT,
    row_id=TEXT,
    case_location=TEXT,
    analysis_neighborhoods=TEXT,
)

SCHEMAS = {
    "fire_calls": CALL_SCHEMA,
    "call_csv_lines": build_schema(
        export_id=BIGINT, line_no=BIGINT, exported_at=TIMESTAMP, line_text=TEXT
    ),
    "call_api_pages": build_schema(
        fetch_id=BIGINT,
        page_offset=BIGINT,
        fetched_at=TIMESTAMP,
        http_status=INT,
        body=TEXT,
    ),
    "retail_archives": build_schema(
        archive_id=BIGINT, url=TEXT, fetched_at=TIMESTAMP, http_status=INT, body=BYTES
    ),
    "retail_lines": build_schema(
        invoice_no=TEXT,
        stock_code=TEXT,
        description=TEXT,
        quantity=BIGINT,
        invoice_date=TIMESTAMP,
        unit_price=DOUBLE,
        customer_id=BIGINT,
        country=TEXT,
    ),
    "dataset_catalog": build_schema(
        dataset_id=BIGINT,
        dataset_name=TEXT,
        subject_area=TEXT,
        task=TEXT,
        year_created=INT,
        summary=TEXT,
    ),
    "dataset_variables": build_schema(
        dataset_id=BIGINT,
        var_position=INT,
        var_name=TEXT,
        var_role=TEXT,
        var_type=TEXT,
        description=TEXT,
        units=TEXT,
        missing_values=BOOLEAN,
    ),
    "dataset_records": build_schema(
        record_id=BIGINT, dataset_id=BIGINT, cells=ArrayType(TEXT)
    ),
    "dataset_headers": build_schema(dataset_id=BIGINT, var_position=INT, header=TEXT),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, either a single Parquet file or a folder of them."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, including both existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **file_stream_options(files_per_batch)
    )
    # The braces make the path a glob pattern, which lets the stream read a single file as well as a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return options to read every file once, capping micro-batches at ``files_per_batch`` files, or 256 GB if unset.

    By default Spark stops tracking files after a week (``maxFileAge``). It would then skip a file that arrives with an
    old modification time, and reprocess a file that is rewritten.
    """
    rate_limit = (
        {"maxFilesPerTrigger": str(files_per_batch)}
        if files_per_batch
        else {"maxBytesPerTrigger": str(256 << 30)}
    )
    return {**rate_limit, "maxFileAge": "36500d"}
