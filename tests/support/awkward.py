"""Generate input tables from small pools of edge-case values. All data, including the corrupted text, is synthetic."""

import json
import random
import zipfile
from datetime import datetime, timedelta

from tablework.sources.tables import CALL_SCHEMA
from tests.support.tables import add_file
from tests.support.workbooks import (
    SALES_HEADER,
    make_download_row,
    make_workbook,
    make_workbook_from_xml,
    make_zip,
)

_TIMESTAMP_FORMAT = "%m/%d/%Y %I:%M:%S %p"

UNPARSEABLE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "02/30/2023 01:00:00 AM",
    "01/05/2023 13:00:00 PM",
    "01/05/2023 00:10:00 AM",
    "1/5/2023 01:00:00 AM",
    " 01/05/2023 01:00:00 AM",
    "2023-01-05 01:00:00",
    "01/05/2023",
]

# Covers year boundaries, a leap day, both DST transitions, and dates exactly 28 and 30 days apart.
_START_TIMES = [
    datetime(2018, 6, 1, 12),
    datetime(2020, 2, 29, 23),
    datetime(2022, 12, 31, 22),
    datetime(2023, 1, 28, 22),
    datetime(2023, 1, 30, 22),
    datetime(2023, 3, 12, 1),
    datetime(2023, 11, 5, 0),
    datetime(2023, 12, 31, 22),
    datetime(2024, 1, 1, 0),
]

# Candidate offsets from received_dttm, in seconds, for each subsequent timestamp column.
_DELAY_SECS = {
    "entry_dttm": [0, 20],
    "dispatch_dttm": [0, -10, 600],
    "response_dttm": [90],
    "on_scene_dttm": [-5, 0, 1, 300, 301, 3720, 200_000],
    "transport_dttm": [900],
    "hospital_dttm": [600, 1500],
    "available_dttm": [0, 600, 1800, 3600, 7200, 86_400 * 40],
}

_ADDRESSES = ["1 Main St"] * 3 + [
    " 1  MAIN st ",
    'Côte "Annex", 2',
    'CÔTE "annex", 2',
    "  ",
    "x" * 3000,
]

_INVALID_FIELDS = [
    {"zipcode": "9410Z"},
    {"zipcode": 3_000_000_000},
    {"num_alarms": "2.0", "als_unit": 1},
    {"final_priority": " 3"},
    {"row_id": ""},
    {"zipcode": "+094102", "als_unit": "TRUE"},
    {"als_unit": "yes", "row_id": None},
]

_MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    " 1,E1",
    "export interrupted",
    ",",
    "1,E1,2",
    ",".join(CALL_SCHEMA.names),
]

_POINTS = [
    {"type": "Point", "coordinates": [0, -1.25]},
    {"coordinates": ["n/a", 2]},
    {"type": "Point"},
    None,
]


def format_timestamp(timestamp):
    return timestamp.strftime(_TIMESTAMP_FORMAT)


def call_rows(seed=1, n=700):
    rng = random.Random(seed)
    pick = rng.choice

    def format_with_noise(timestamp):
        return (
            pick(UNPARSEABLE_TIMESTAMPS)
            if rng.random() < 0.08
            else pick([str, str, str.lower])(format_timestamp(timestamp))
        )

    rows = []
    for _ in range(n):
        received_at = pick(_START_TIMES) + timedelta(
            seconds=pick([0, 0, 1, 1800, 3600, 3601, 5400, 7200, 7202, 10800])
        )
        call_number = pick([7, rng.randrange(1, 260), rng.randrange(1, 260)])
        row = {
            "call_number": call_number,
            "unit_id": pick(["E1", "E1", "E1", "e1", "M2", "M3", "T4", ""]),
            "incident_number": pick(
                [
                    call_number,
                    call_number,
                    call_number,
                    call_number,
                    call_number + 1,
                    1000 + call_number // 3,
                ]
            ),
            "call_type": pick(
                ["Medical Incident"] * 5
                + ["medical incident", "Fire", "Fire ", "Été", "Zed", ""]
            ),
            "call_date": pick(
                [received_at.strftime("%m/%d/%Y")] * 12
                + ["02/30/2023", "1/5/2023", "", "xx/yy/2023"]
            ),
            "watch_date": (received_at - timedelta(hours=8)).strftime("%m/%d/%Y"),
            "received_dttm": format_with_noise(received_at),
            **{
                name: format_with_noise(received_at + timedelta(seconds=pick(secs)))
                for name, secs in _DELAY_SECS.items()
            },
            "call_final_disposition": pick(["Transport", "Cancelled", ""]),
            "address": pick(_ADDRESSES),
            "zipcode": pick([94102, 94102, 94110]),
            "battalion": pick(["B01", "B02"]),
            "station_area": pick(["01", "1"]),
            "priority": pick(["2", "3", "E"]),
            "final_priority": pick([2, 3]),
            "als_unit": pick([True, False]),
            "call_type_group": pick(["Alarm", "Fire", None]),
            "num_alarms": pick([1, 2]),
            "unit_type": pick(["ENGINE", "MEDIC"]),
            "neighborhood": pick(["North", "north", "South", "Île", ""]),
            "row_id": pick(["hot", f"r{rng.randrange(150)}", f"r{rng.randrange(150)}"]),
            "case_location": pick(
                [
                    f"POINT ({rng.randrange(-4, 5) / 500:.3f} {rng.randrange(-4, 5) / 500 + pick([0, 0.0019]):.4f})"
                ]
                * 8
                + [
                    "POINT (0 0)",
                    "POINT EMPTY",
                    "POINT (181 1)",
                    "POINT (-180 90)",
                    "POINT (1e-3 1)",
                    "POINT (1 1) ",
                ]
            ),
        }
        rows.append(
            {
                name: None if rng.random() < 0.04 else value
                for name, value in row.items()
            }
        )
    return [*rows, *rows[:40], {}]


def to_csv_line(row, quote_all=False):
    def format_field(value):
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '\\"') + '"'
            if quote_all or "," in text or '"' in text
            else text
        )

    return ",".join(format_field(row.get(name)) for name in CALL_SCHEMA.names)


def export_lines(export_id, lines, day=0):
    """Build the rows of one CSV export: a header followed by the given lines."""
    exported_at = datetime(2025, 1, 1) + timedelta(days=day)
    return [
        {
            "export_id": export_id,
            "line_no": line_no,
            "exported_at": exported_at,
            "line_text": text,
        }
        for line_no, text in enumerate([",".join(CALL_SCHEMA.names), *lines], 1)
    ]


def line_rows():
    rng = random.Random(2)
    calls = [
        *call_rows()[:40],
        *(
            {**row, "row_id": f"new{i % 9}"}
            for i, row in enumerate(call_rows(seed=3, n=30))
        ),
    ]
    versions = [{**calls[0], "row_id": "hot", "box": box} for box in ("1", "1", "2")]
    rows = []
    for export_id, n_lines, day in [
        (5, 300, 2),
        (1, 40, 0),
        (2, 40, 2),
        (30, 40, 1),
        (4, 0, 3),
    ]:
        lines = [
            to_csv_line(rng.choice(rng.choice([calls, versions])), rng.random() < 0.2)
            for _ in range(n_lines)
        ]
        if n_lines:
            lines += [
                to_csv_line({**rng.choice(calls), **overrides})
                for overrides in _INVALID_FIELDS
            ]
            lines += [
                *_MALFORMED_LINES,
                lines[0] + ",surplus",
                lines[1] + ",x" * 30_000,
            ]
        rng.shuffle(lines)
        rows += export_lines(export_id, lines, day)
    rows[0]["line_text"] = ""
    rng.shuffle(rows)
    return rows


def page_rows():
    rng = random.Random(4)
    calls = [row for row in call_rows() if row]

    def make_record():
        call = rng.choice(calls)
        try:
            on_scene = datetime.strptime(
                call["on_scene_dttm"], _TIMESTAMP_FORMAT
            ).isoformat(timespec="milliseconds")
        except (TypeError, ValueError):
            on_scene = rng.choice(
                [None, "n/a", "2023-02-30T00:00:00.000", "2023-01-05T01:00:00"]
            )
        values = {
            "row_id": rng.choice([call["row_id"]] * 5 + ["unknown"]),
            "call_number": rng.choice(["12", 12, "1.5", "99999999999999999999"]),
            "call_type": rng.choice([call["call_type"]] * 5 + ["Corrected"]),
            "call_final_disposition": call["call_final_disposition"],
            "zipcode": rng.choice(["94102", 94103, "9410Z", 3_000_000_000]),
            "received_dttm": "2023-03-12T"
            + rng.choice(["01:59:00.900", "02:30:00.000", "01:59:00.9"]),
            "on_scene_dttm": on_scene,
            "case_location": rng.choice(_POINTS),
        }
        extra_fields = rng.choice(
            [{}] * 9 + [{"Row_ID": "other", "place": "x", "a b": "", "never": None}]
        )
        return {
            key: value for key, value in values.items() if rng.random() < 0.95
        } | extra_fields

    def make_page():
        return json.dumps([make_record() for _ in range(12)])

    malformed_bodies = [
        make_page()[:-30],
        make_page() + "]",
        '{"error": true}',
        "[1]",
        "[null]",
        "null",
        "",
        None,
    ]
    responses = [
        (offset, 200, make_page()) for offset in [*range(0, 500, 50), 100, 100, 250]
    ] + [(500, 200, "[]")]
    responses += [
        (rng.choice([0, 50, 900]), 200, body) for body in malformed_bodies
    ] + [(100, 503, make_page()), (950, None, make_page())]
    return [
        {
            "fetch_id": i,
            "page_offset": offset,
            "fetched_at": datetime(2025, 4, rng.randint(1, 2)),
            "http_status": status,
            "body": body,
        }
        for i, (offset, status, body) in enumerate(responses)
    ]


def archive_rows():
    noon = datetime(2023, 3, 12, 12)
    lines = [
        [500001, "007", " Cup & saucer ", 2, noon, 1.5, 17, "Norvique"],
        ["C500002", 40014, None, -2, datetime(2023, 3, 12, 2, 30), 1.5, None, "Île"],
        [None] * 8,
        [500003, 1.5, True, "3", "not a date", 2.0, 17.5, noon],
        [500004, "X", "half", 2.5, noon + timedelta(days=1), 2.0, 18, None],
    ]
    base_zip = make_zip(
        {
            "notes.txt": "",
            "b.xlsx": make_workbook([["Wrong"], [1]]),
            "Z.XLSX": make_workbook([SALES_HEADER, *lines]),
        }
    )
    reordered_sheet = [
        ["UnitPrice", "Gift", "Quantity", "InvoiceDate", "Empty", None],
        [0.1, True, 3, noon, None, "stray"],
    ]
    uncompressed_zip = make_zip(
        {"in.xlsx": make_workbook([SALES_HEADER, *lines]), "after.txt": "x" * 200},
        zipfile.ZIP_STORED,
    )
    return [
        make_download_row(1, base_zip, "a"),
        make_download_row(2, base_zip, "a"),
        make_download_row(
            3,
            make_zip({"é.xlsx": make_workbook(reordered_sheet, date1904=True)}),
            "a",
            day=2,
        ),
        make_download_row(4, b"gone", "a", status=404),
        make_download_row(5, base_zip, "b"),
        make_download_row(
            6, make_zip({"only header.xlsx": make_workbook([SALES_HEADER])}), "b"
        ),
        make_download_row(7, uncompressed_zip, "c"),
        make_download_row(8, uncompressed_zip[:-250], "c"),
        make_download_row(9, base_zip, "d", status=206),
        make_download_row(10, None, "e", status=None),
        make_download_row(11, None, "f"),
        make_download_row(12, make_zip({})),
        make_download_row(
            13,
            make_zip({"sub/": "", "sub/a.xlsx": make_workbook([SALES_HEADER, *lines])}),
        ),
        make_download_row(14, make_zip({"a.xlsx": "plain text"})),
        make_download_row(
            15,
            make_zip(
                {
                    "a.xlsx": make_workbook_from_xml(
                        '<row r="1"><c r="A1"><v>1</v></c></row><row r="2"><c>'
                    )
                }
            ),
        ),
    ]


def retail_rows():
    rng = random.Random(5)
    pick = rng.choice
    rows = []
    for _ in range(900):
        row = {
            "invoice_no": pick(
                ["giant", f"I{rng.randrange(70)}", f"I{rng.randrange(70)}"]
            ),
            "stock_code": pick(
                ["hot", f"P{rng.randrange(8)}", f"p{rng.randrange(40)}"]
            ),
            "description": pick(["CUP", "cup", None]),
            "quantity": pick([1, 1, 2, 40_000, 0, -1]),
            "invoice_date": pick(_START_TIMES[2:])
            + timedelta(microseconds=pick([0, 0, 1, 250_000])),
            "unit_price": pick([0.5, 0.5, 1.25, 0.0, -2.0, float("nan"), float("inf")]),
            "customer_id": pick([1, rng.randrange(10), rng.randrange(150)]),
            "country": pick(["Norvique", "norvique"]),
        }
        rows.append(
            {
                name: None if rng.random() < 0.04 else value
                for name, value in row.items()
            }
        )
    return [*rows, *rows[:30], {}]


def dataset_tables():
    rng = random.Random(6)
    ids_by_task = {
        "Classification": (53, 4, 6),
        "Regression": (2,),
        "Clustering": (3, 7),
        None: (5,),
    }
    variable_specs = [
        ("size (mm)", "Feature", "Continuous"),
        ("class", "Target", "Categorical"),
        ("load.ratio", "Feature", "Integer"),
        ("Load.Ratio", "Feature", "Continuous"),
        ("site", "Feature", None),
        ("second", "Target", "Continuous"),
        ("record_id", "Feature", "Continuous"),
        ("note", "Other", "Continuous"),
    ]
    variables = [
        {
            "dataset_id": dataset_id,
            "var_position": position,
            "var_name": name,
            "var_role": role,
            "var_type": var_type,
        }
        | {
            "units": rng.choice([None, " °C"]),
            "missing_values": rng.choice([True, False, None]),
        }
        for dataset_id in (53, 2, 3, 4, 98)
        for position, (name, role, var_type) in enumerate(variable_specs, 1)
    ]
    records = []
    edge_case_cells = [None, "", "?", "1e3", " 1", ".5", "1,5", "NaN"]
    for record_id in range(-10, 400):
        cells = [
            f"{rng.gauss(0, 1):.2f}",
            rng.choice(["1", "1.0", "2"]),
            str(rng.randrange(9)),
        ]
        cells += ["0.1", rng.choice("nsw"), "+7", "1"]
        cells = [
            rng.choice(edge_case_cells) if rng.random() < 0.1 else cell
            for cell in cells
        ]
        cells = rng.choice([cells] * 8 + [cells[:2], [], [*cells, "4", "surplus"]])
        dataset_id = rng.choice([53, 53, 53, 2, 3, 6, 7, 98, 99])
        records.append(
            {"record_id": record_id, "dataset_id": dataset_id, "cells": cells}
        )
    catalog = [
        {"dataset_id": key, "dataset_name": f"Set {key}", "task": task}
        for task, keys in ids_by_task.items()
        for key in keys
    ]
    headers_by_dataset = {
        53: ["É", "é", "é.1", " ", "a,`b`", "RECORD_ID", None, "é.2", "surplus"],
        2: ["ı", "", "i", "i ", "7"],
        99: ["unlisted"],
    }
    headers = [
        {"dataset_id": dataset_id, "var_position": position, "header": header}
        for dataset_id, dataset_headers in headers_by_dataset.items()
        for position, header in enumerate(dataset_headers, 1)
    ]
    tables = {
        "catalog": catalog,
        "variables": variables,
        "records": records,
        "headers": headers,
    }
    return {f"dataset_{name}": rows for name, rows in tables.items()}


def write_all(data_dir):
    """Write each table as three files so that streaming reads process multiple micro-batches."""
    tables = {
        "fire_calls": call_rows(),
        "call_csv_lines": line_rows(),
        "call_api_pages": page_rows(),
        "retail_archives": archive_rows(),
        "retail_lines": retail_rows(),
        **dataset_tables(),
    }
    for name, rows in tables.items():
        for part in range(3):
            add_file(data_dir, name, rows[part::3])
    return str(data_dir)
