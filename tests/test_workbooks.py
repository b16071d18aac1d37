"""Tests for archives and workbooks: hand-written sheets, a round-trip check, and jobs against a reference reader."""

import hashlib
import io
import zipfile
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablework.plans import lookups, streams, workbook_loads
from tablework.sources import archives
from tablework.sources.tables import read_table
from tablework.storage.store import Store
from tests.support.awkward import archive_rows
from tests.support.tables import (
    add_file,
    assert_rows,
    make_dataframe,
    read_rows,
    collect_tuples,
)
from tests.support.workbooks import (
    SALES_HEADER,
    make_download_row,
    reference_parse_download,
    naive_sheet,
    make_workbook,
    make_workbook_from_xml,
    make_zip,
)

CELL_TYPES = {str: "text", float: "number", bool: "boolean", datetime: "datetime"}


@pytest.fixture(params=["small", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_epoch_seconds(*datetime_args):
    return (datetime(*datetime_args) - datetime(1970, 1, 1)).total_seconds()


CELL_VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(
        st.characters(exclude_categories=("C",), exclude_characters="_"), min_size=1
    ),
    st.datetimes(datetime(1904, 1, 1), datetime(2200, 1, 1)).map(
        lambda timestamp: timestamp.replace(microsecond=0)
    ),
)


NUMBERED_ROWS = "".join(
    f'<row r="{3 * n}"><c><v>{n}</v></c></row><row><c><v>0</v></c></row>'
    for n in range(1, 30)
)


def test_pick_member_selects_by_name_or_reports_failure_reason(spark, awkward_tables):
    assert_rows(
        workbook_loads.archive_pick_member(spark, awkward_tables),
        [
            *((archive_id, "ok", 2, "Z.XLSX") for archive_id in (1, 2, 5)),
            (3, "ok", 1, "é.xlsx"),
            (6, "ok", 1, "only header.xlsx"),
            (7, "ok", 1, "in.xlsx"),
            *((archive_id, "ok", 1, "a.xlsx") for archive_id in (14, 15)),
            *((archive_id, "bad_status", None, None) for archive_id in (4, 9, 10)),
            *((archive_id, "bad_archive", None, None) for archive_id in (8, 11)),
            *((archive_id, "no_workbook", 0, None) for archive_id in (12, 13)),
        ],
    )


def test_strict_pick_member_error_identifies_archive(spark):
    downloads_df = make_dataframe(
        spark, "retail_archives", [make_download_row(13, make_zip({"sub/a.xlsx": ""}))]
    )
    with pytest.raises(
        Exception, match=r"No \.xlsx file in archive 13 \(https://shop.example/13.zip\)"
    ):
        archives.pick_member(downloads_df, strict=True).select("member").collect()


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_extraction_is_atomic_per_archive(spark, tmp_path):
    files = [
        ("dir/", b""),
        ("dir/É.txt", b"one"),
        ("twice", b"first"),
        ("twice", b"second"),
        ("empty", b""),
    ]
    corrupt_zip = make_zip(
        {"good": "fine", "bad": "checksummed"}, zipfile.ZIP_STORED
    ).replace(b"checksummed", b"checksummeD")
    bodies = [make_zip(files), make_zip({"dir/": ""}), corrupt_zip, None]
    rows = [
        make_download_row(archive_id, body) for archive_id, body in enumerate(bodies)
    ]
    rows.append(make_download_row(9, make_zip(files), status=206))
    target = str(tmp_path / "out")

    assert_rows(
        workbook_loads.zip_explode(
            spark, add_file(tmp_path, "retail_archives", rows), target
        ),
        [
            (0, "ok", name, len(content), hashlib.sha256(content).hexdigest())
            for name, content in files[1:]
        ]
        + [
            (1, "empty", None, None, None),
            (2, "bad_archive", None, None, None),
            (3, "bad_archive", None, None, None),
        ],
    )
    assert_rows(
        Store(spark, target).read("files").dropna().select("member", "content"),
        files[1:],
    )


def test_member_over_one_gib_is_extracted_in_chunks_alongside_other_members(spark):
    block = bytes(range(256)) * 4096
    n_blocks = 1025
    digest = hashlib.sha256()
    with zipfile.ZipFile(
        body := io.BytesIO(), "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        archive.writestr("small.xlsx", b"x")
        with archive.open("large.txt", "w") as large_member:
            for _ in range(n_blocks):
                large_member.write(block)
                digest.update(block)
    downloads_df = make_dataframe(
        spark, "retail_archives", [make_download_row(1, body.getvalue())]
    )
    sizes = {"small.xlsx": 1, "large.txt": n_blocks * len(block)}
    assert_rows(
        archives.list_files(downloads_df), [(1, *entry) for entry in sizes.items()]
    )
    grouped_chunks = (
        archives.unpack_archives(downloads_df)
        .withColumn("length", F.length("content"))
        .groupBy("member", "n_bytes", "sha256")
    )
    assert_rows(
        grouped_chunks.agg(F.sum("length"), F.max("chunk_no")),
        [
            ("small.xlsx", 1, hashlib.sha256(b"x").hexdigest(), 1, 0),
            (
                "large.txt",
                sizes["large.txt"],
                digest.hexdigest(),
                sizes["large.txt"],
                64,
            ),
        ],
    )


def test_list_files_reads_only_central_directory(spark):
    corrupt_zip = make_zip({"a.xlsx": "checksummed"}, zipfile.ZIP_STORED).replace(
        b"checksummed", b"checksummeD"
    )
    assert_rows(
        archives.list_files(
            make_dataframe(
                spark, "retail_archives", [make_download_row(1, corrupt_zip)]
            )
        ),
        [(1, "a.xlsx", 11)],
    )


def test_sample_archive_members_match_zipfile_listing(spark, small):
    expected = []
    for row in read_rows(small, "retail_archives"):
        if row["http_status"] == 200 and zipfile.is_zipfile(
            body := io.BytesIO(row["body"] or b"")
        ):
            entries = zipfile.ZipFile(body).infolist()
            expected += [
                (row["archive_id"], entry.filename, entry.file_size)
                for entry in entries
            ]
    files_df = (
        workbook_loads.zip_explode(spark, small)
        .filter("outcome = 'ok'")
        .select("archive_id", "member", "n_bytes")
    )
    assert_rows(files_df, [file for file in expected if not file[1].endswith("/")])
    assert_rows(
        lookups.workbook_files(spark, small),
        [file for file in expected if file[1].lower().endswith(".xlsx")],
    )


@pytest.mark.parametrize(
    ("columns", "join_strings"),
    [(None, False), (None, True), (["Country", "Gift", "No"], False)],
)
def test_scanned_cells_match_reference_reader(spark, data_dir, columns, join_strings):
    expected = []
    for row in read_rows(data_dir, "retail_archives"):
        header, rows = naive_sheet(row) or ({}, {})
        for row_number, cells in rows.items():
            for column, value in cells.items():
                values = [
                    value if type(value) is cell_type else None
                    for cell_type in CELL_TYPES
                ]
                expected.append(
                    (
                        row["archive_id"],
                        row_number,
                        column,
                        header.get(column),
                        CELL_TYPES[type(value)],
                        *values,
                    )
                )
    expected = [cell for cell in expected if columns is None or cell[3] in columns]
    assert_rows(
        workbook_loads.xlsx_scan(spark, data_dir, columns, join_strings), expected
    )


SHARED_STRINGS = ["unused", "Name", "Note", "", "ann", "private", "bob"]
SHARED_STRINGS_WORKBOOK = make_workbook_from_xml(
    "".join(
        f'<row r="{row_number}">'
        + "".join(
            f'<c t="s"><v>{string_index}</v></c>' for string_index in string_indices
        )
        + "</row>"
        for row_number, string_indices in enumerate(
            [(1, 2), (4, 5), (3, 5), (3, 3), (6, 99), (4, -1)], 1
        )
    ),
    "".join(f"<si><t>{text}</t></si>" for text in SHARED_STRINGS),
)


def as_text(value):
    if isinstance(value, bool):
        return str(value).lower()
    return (
        None
        if value is None
        else str(
            int(value) if isinstance(value, float) and value.is_integer() else value
        )
    )


def value_if_type(expected_type, value):
    return value if type(value) is expected_type else None


def int_or_none(value):
    return int(value) if type(value) is float and value.is_integer() else None


def line_amount(line):
    quantity = value_if_type(float, line.get("Quantity"))
    price = value_if_type(float, line.get("UnitPrice"))
    return 0.0 if quantity is None or price is None else quantity * price


def totals(lines):
    amounts = [line_amount(line) for line in lines]
    return (
        len(lines),
        sum((a for a in amounts if a > 0), 0.0),
        sum((a for a in amounts if a < 0), 0.0),
    )


def test_sales_lines_and_failed_downloads(spark, data_dir, tmp_path):
    expected, expected_failures = [], []
    for row in read_rows(data_dir, "retail_archives"):
        lines = reference_parse_download(row)
        expected_failures += [(row["archive_id"], row["url"])] if lines is None else []
        for line in lines or []:
            (
                invoice,
                stock_code,
                description,
                quantity,
                invoice_date,
                price,
                customer,
                country,
            ) = map(line.get, SALES_HEADER)
            quantity = int_or_none(quantity)
            price = value_if_type(float, price)
            amount = None if quantity is None or price is None else quantity * price
            text_fields = map(as_text, (invoice, stock_code, description))
            other_fields = (
                quantity,
                value_if_type(datetime, invoice_date),
                price,
                int_or_none(customer),
                as_text(country),
                amount,
            )
            expected.append((row["archive_id"], *text_fields, *other_fields))
    assert_rows(
        workbook_loads.retail_sales_amount(spark, data_dir, str(tmp_path)), expected
    )
    assert_rows(
        Store(spark, str(tmp_path))
        .read("failed_downloads")
        .select("archive_id", "url"),
        expected_failures,
    )


def test_products_use_most_frequent_description(spark, data_dir):
    description_counts = defaultdict(Counter)
    for line in (
        line
        for row in read_rows(data_dir, "retail_archives")
        for line in reference_parse_download(row) or []
    ):
        description_counts[as_text(line.get("StockCode"))][
            as_text(line.get("Description"))
        ] += 1
    expected = []
    for stock_code, counts in description_counts.items():
        ranked = sorted(
            (-count, description)
            for description, count in counts.items()
            if description is not None
        )
        expected += (
            [
                (
                    stock_code,
                    ranked[0][1] if ranked else None,
                    len(ranked),
                    counts.total(),
                )
            ]
            if stock_code
            else []
        )
    assert_rows(workbook_loads.workbook_products(spark, data_dir), expected)


def test_infers_column_types(spark, data_dir):
    workbook_counts = defaultdict(int)
    values = defaultdict(list)
    for header, rows in filter(
        None, map(naive_sheet, read_rows(data_dir, "retail_archives"))
    ):
        for column, name in header.items():
            workbook_counts[name] += 1
            values[name] += [
                cells[column] for cells in rows.values() if column in cells
            ]

    def infer_type(cells):
        numeric_type = (
            "bigint"
            if all(int_or_none(cell) is not None for cell in cells)
            else "double"
        )
        type_mapping = {
            (datetime,): "timestamp",
            (bool,): "boolean",
            (float,): numeric_type,
        }
        return type_mapping.get(tuple({type(cell) for cell in cells}), "string")

    expected = [
        (name, infer_type(values[name]), n, len(values[name]))
        for name, n in workbook_counts.items()
    ]
    assert_rows(workbook_loads.infer_column_types(spark, data_dir), expected)


def test_load_infers_merged_schema_across_workbooks(spark, tmp_path):
    noon = datetime(2023, 1, 1, 12)
    first_sheet = [
        ["code", "n.1", "when", "CODE", "big", 2024],
        [1, 1, noon, "007", 1e19, True],
        [2, None, None, None, 1, None],
    ]
    second_sheet = [
        ["code", "price", "blank", "sheet_row"],
        ["C2", 2.5, None, 7],
        [1e20, 2, None, None],
    ]
    rows = [
        make_download_row(archive_id, make_zip({"a.xlsx": make_workbook(sheet)}))
        for archive_id, sheet in enumerate([first_sheet, second_sheet])
    ]
    loaded_df = workbook_loads.zipped_xlsx_load(
        spark, add_file(tmp_path, "retail_archives", rows)
    )
    assert loaded_df.dtypes[2:] == [
        ("code", "string"),
        ("n.1", "bigint"),
        ("price", "double"),
        ("blank", "string"),
        ("when", "timestamp_ntz"),
        ("CODE.1", "string"),
        ("sheet_row_2", "bigint"),
        ("big", "double"),
        ("2024", "boolean"),
    ]
    assert sorted(collect_tuples(loaded_df)) == [
        (0, 2, "1", 1, None, None, noon, "007", None, 1e19, True),
        (0, 3, "2", None, None, None, None, None, None, 1.0, None),
        (1, 2, "C2", None, 2.5, None, None, None, 7, None, None),
        (1, 3, "100000000000000000000", None, 2.0, None, None, None, None, None, None),
    ]


def latest_good_downloads(rows):
    sorted_rows = sorted(rows, key=lambda row: (row["fetched_at"], row["archive_id"]))
    latest_by_url = {
        row["url"]: (row["archive_id"], lines)
        for row in sorted_rows
        if (lines := reference_parse_download(row)) is not None
    }
    return [
        (url, archive_id, *totals(lines))
        for url, (archive_id, lines) in latest_by_url.items()
    ]


def test_refresh_keeps_latest_valid_download_per_url(spark, data_dir):
    expected = latest_good_downloads(read_rows(data_dir, "retail_archives"))
    assert_rows(workbook_loads.retail_archive_refresh(spark, data_dir), expected)


@pytest.mark.parametrize("direction", [1, -1])
def test_incremental_refresh_is_order_independent_and_idempotent(
    spark, tmp_path, direction
):
    rows = archive_rows()
    target = str(tmp_path / "out")
    for batch in [rows[0::2], rows[1::2]][::direction]:
        result_df = workbook_loads.retail_archive_refresh(
            spark, add_file(tmp_path, "retail_archives", batch), target
        )
    assert_rows(result_df, latest_good_downloads(rows))

    folders_before = Store(spark, target).folders()
    workbook_loads.retail_archive_refresh(spark, str(tmp_path), target)
    assert Store(spark, target).folders() == folders_before
    assert Store(spark, target).read("downloads").count() == len(rows)


def test_refresh_supersedes_lines_without_rewriting_stored_files(spark, tmp_path):
    def refresh(archive_id, url, *quantities):
        body = make_zip(
            {
                "a.xlsx": make_workbook(
                    [["Quantity", "UnitPrice"], *([n, 2] for n in quantities)]
                )
            }
        )
        data_dir = add_file(
            tmp_path, "retail_archives", [make_download_row(archive_id, body, url)]
        )
        summary_df = workbook_loads.retail_archive_refresh(
            spark, data_dir, str(tmp_path / "out")
        )
        return summary_df, {
            folder
            for folder in Store(spark, str(tmp_path / "out")).folders()
            if "/sales/" in folder
        }

    _, first_folders = refresh(1, "https://shop.example/a", 1)
    _, second_folders = refresh(2, "https://shop.example/b", 10)
    summary_df, third_folders = refresh(3, "https://shop.example/a", -100)
    assert first_folders < second_folders < third_folders
    assert_rows(
        summary_df,
        [
            ("https://shop.example/a", 3, 1, 0.0, -200.0),
            ("https://shop.example/b", 2, 1, 20.0, 0.0),
        ],
    )
    refresh(4, "https://shop.example/b")
    assert collect_tuples(
        Store(spark, str(tmp_path / "out"))
        .read("sales")
        .select("archive_id", "quantity")
    ) == [(3, -100)]


def test_streamed_daily_sales(spark, data_dir, tmp_path):
    rows = read_rows(data_dir, "retail_archives")
    unique_downloads = {
        (row["url"], row["body"]): lines
        for row in rows
        if (lines := reference_parse_download(row)) is not None
    }
    lines_by_day = defaultdict(list)
    for line in (line for lines in unique_downloads.values() for line in lines):
        if invoice_date := value_if_type(datetime, line.get("InvoiceDate")):
            lines_by_day[invoice_date.date()].append(line)

    result_df = streams.stream_retail_daily_sales(
        spark, data_dir, str(tmp_path), files_per_batch=1
    )
    assert_rows(
        result_df, [(day, *totals(lines)) for day, lines in lines_by_day.items()]
    )
    failed_df = (
        Store(spark, str(tmp_path)).read("failed_downloads").select("archive_id")
    )
    assert_rows(
        failed_df,
        [(row["archive_id"],) for row in rows if reference_parse_download(row) is None],
    )
