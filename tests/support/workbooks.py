"""Build XLSX test workbooks and parse them with an independent, deliberately naive reference parser."""

import io
import re
import zipfile
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

SALES_HEADER = "InvoiceNo StockCode Description Quantity InvoiceDate UnitPrice CustomerID Country".split()

# Cell styles 1 and 2 are date formats. Style 3 is not: its date characters are part of a colour and a quoted literal.
STYLES_XML = f"""<styleSheet xmlns="{SPREADSHEET_NS}">
<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>
<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


def make_zip(files, compression=zipfile.ZIP_DEFLATED):
    """Return ZIP archive bytes built from a {name: content} dict or a list of (name, content) pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in files.items() if isinstance(files, dict) else files:
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def _relationships(*rels):
    entries = "".join(
        f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{path}"/>'
        for rel_id, rel_type, path in rels
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{entries}</Relationships>'


def _worksheet(sheet_data):
    return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>'


def make_workbook_from_xml(sheet_data, shared_strings="", date1904=False):
    """Build a workbook from row XML. The first tab is stored as sheet2.xml; sheet1.xml is a dummy sheet."""
    sheets_xml = '<sheet name="Lines" sheetId="2" r:id="r2"/><sheet name="Decoy" sheetId="1" r:id="r1"/>'
    workbook_xml = (
        f'<workbookPr date1904="{int(date1904)}"/><sheets>{sheets_xml}</sheets>'
    )
    return make_zip(
        {
            "_rels/.rels": _relationships(("r1", "officeDocument", "xl/workbook.xml")),
            "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">{workbook_xml}</workbook>',
            "xl/_rels/workbook.xml.rels": _relationships(
                ("r1", "worksheet", "worksheets/sheet1.xml"),
                ("r2", "worksheet", "/xl/worksheets/sheet2.xml"),
                ("r3", "styles", "styles.xml"),
                ("r4", "sharedStrings", "sharedStrings.xml"),
            ),
            "xl/styles.xml": STYLES_XML,
            "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
            "xl/worksheets/sheet1.xml": _worksheet("<row><c><v>0</v></c></row>"),
            "xl/worksheets/sheet2.xml": _worksheet(sheet_data),
        }
    )


def make_workbook(rows, date1904=False):
    """Build a workbook from rows of Python values. The first row is the header, and None cells are omitted."""

    def serialize_cell(cell_ref, value):
        if isinstance(value, bool):
            return f'<c r="{cell_ref}" t="b"><v>{int(value)}</v></c>'
        if isinstance(value, datetime):
            return f'<c r="{cell_ref}" s="1"><v>{(value - _excel_epoch(date1904)) / timedelta(days=1)!r}</v></c>'
        if isinstance(value, str):
            return f'<c r="{cell_ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value!r}</v></c>'

    xml_rows = (
        f'<row r="{row_number}">'
        + "".join(
            serialize_cell(f"{chr(65 + i)}{row_number}", value)
            for i, value in enumerate(row)
        )
        + "</row>"
        for row_number, row in enumerate(rows, 1)
    )
    return make_workbook_from_xml("".join(xml_rows), date1904=date1904)


def make_download_row(archive_id, body, url=None, status=200, day=None):
    """Build a download log row."""
    return {
        "archive_id": archive_id,
        "url": url or f"https://shop.example/{archive_id}.zip",
        "fetched_at": datetime(2024, 1, 1)
        + timedelta(days=archive_id if day is None else day),
        "http_status": status,
        "body": body,
    }


def _excel_epoch(date1904):
    return datetime(1904, 1, 1) if date1904 else datetime(1899, 12, 30)


def naive_sheet(row):
    """Return the header as {column: name} and data rows as {row: {column: value}}, or None for an invalid download."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(row["body"] or b""))
        name = min(
            name
            for name in archive.namelist()
            if "/" not in name and name.lower().endswith(".xlsx")
        )
        workbook = zipfile.ZipFile(io.BytesIO(archive.read(name)))
        parts = {
            part.rpartition("/")[2]: minidom.parseString(workbook.read(part))
            for part in workbook.namelist()
        }
    except Exception:
        return None
    if row["http_status"] != 200:
        return None

    def find_all(node, tag):
        return node.getElementsByTagName(tag)

    def get_text(node, tag="t"):
        return "".join(
            child.data
            for element in find_all(node, tag)
            for child in element.childNodes
        )

    rel_id = find_all(parts["workbook.xml"], "sheet")[0].getAttribute("r:id")
    rels = find_all(parts["workbook.xml.rels"], "Relationship")
    (path,) = [
        rel.getAttribute("Target") for rel in rels if rel.getAttribute("Id") == rel_id
    ]
    epoch = _excel_epoch(
        find_all(parts["workbook.xml"], "workbookPr")[0].getAttribute("date1904") == "1"
    )
    shared_strings = (
        [get_text(item) for item in find_all(parts["sharedStrings.xml"], "si")]
        if "sharedStrings.xml" in parts
        else []
    )
    format_ids = [
        style.getAttribute("numFmtId")
        for style in find_all(find_all(parts["styles.xml"], "cellXfs")[0], "xf")
    ]
    cells = {}
    for cell in find_all(parts[path.rpartition("/")[2]], "c"):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type == "inlineStr":
            value = get_text(cell)
        elif cell_type == "e" or not raw_value:
            continue
        elif cell_type in ("s", "str", "b"):
            value = (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else raw_value if cell_type == "str" else raw_value == "1"
            )
        elif format_ids[int(cell.getAttribute("s") or 0)] in ("22", "164"):
            value = epoch + timedelta(seconds=round(float(raw_value) * 86400))
        else:
            value = float(raw_value)
        column_letter, row_number = re.fullmatch(
            r"([A-Z])(\d+)", cell.getAttribute("r")
        ).groups()
        cells.setdefault(int(row_number), {})[ord(column_letter) - 64] = value
    return cells.pop(1, {}), cells


def reference_parse_download(row):
    """Return the data rows as {header: value} dicts, or None for an invalid download."""
    if (sheet := naive_sheet(row)) is None:
        return None
    header, rows = sheet
    return [
        {header.get(column): value for column, value in cells.items()}
        for cells in rows.values()
    ]
