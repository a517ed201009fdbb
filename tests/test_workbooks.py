"""Workbook decoding on a workbook built by the test (made-up rows)."""

import io
import os
import tempfile
import tracemalloc
import zipfile

from rentalytics.sources.tables import RENTALS_SCHEMA
from rentalytics.sources.workbooks import decode_workbook, read_workbooks, workbook_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(sheet_rows: str, shared: list[str]) -> bytes:
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                           '<sheet name="Data" sheetId="1" r:id="rId7"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      f'<Relationship Id="rId7" Type="{REL}/worksheet" Target="worksheets/data.xml"/>'
                                      '</Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}">{sst}</sst>',
        "xl/worksheets/data.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_rows}</sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


# Made-up export rows: header in shared strings, a date serial, an empty
# cell, a text cell holding a number and a trailing blank row.
HEADER = ["rental_id", "car_id", "checkin_type", "delay_at_checkout_in_minutes",
          "time_delta_with_previous_rental_in_minutes", "loaded_at", "state", "source_file"]
ROWS = (
    '<row r="1">' + "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(8)) + '</row>'
    '<row r="2"><c r="A2"><v>11</v></c><c r="B2"><v>7</v></c><c r="C2" t="s"><v>8</v></c>'
    '<c r="D2"><v>-12.5</v></c><c r="F2"><v>46023.5</v></c><c r="G2" t="inlineStr"><is><t>ended</t></is></c>'
    '<c r="H2" t="s"><v>9</v></c></row>'
    '<row r="3"><c r="A3" t="str"><v>12</v></c><c r="B3"><v>7</v></c>'
    '<c r="D3"><v>30</v></c><c r="E3"><v>60</v></c><c r="F3" t="inlineStr"><is><t>2026-01-02T03:04:05</t></is></c>'
    '<c r="G3" t="inlineStr"><is><t>canceled</t></is></c></row>'
    '<row r="4"></row>'
)
SHARED = HEADER + [" Mobile", "export_a.xlsx"]


def test_decode_workbook_cells():
    rows = decode_workbook(_workbook(ROWS, SHARED))
    assert rows[0] == HEADER
    assert rows[1][0] == 11.0 and rows[1][2] == " Mobile" and rows[1][4] is None
    assert rows[2][0] == "12"


def test_read_workbooks_types_and_names(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    for name in ("a.xlsx", "b.xlsx"):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(_workbook(ROWS, SHARED))
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a workbook")
    df = read_workbooks(spark, folder, RENTALS_SCHEMA)
    assert df.schema == RENTALS_SCHEMA
    rows = sorted(df.collect(), key=lambda r: r.rental_id)
    assert [r.rental_id for r in rows] == [11, 11, 12, 12]
    first = rows[0]
    assert first.checkin_type == " Mobile" and first.delay_at_checkout_in_minutes == -12.5
    assert first.time_delta_with_previous_rental_in_minutes is None
    assert first.previous_ended_rental_id is None
    assert first.loaded_at.strftime("%Y-%m-%d %H:%M") == "2026-01-01 12:00"
    assert rows[2].loaded_at.strftime("%Y-%m-%dT%H:%M:%S") == "2026-01-02T03:04:05"
    assert rows[2].source_file is None and rows[2].state == "canceled"


def test_a_long_sheet_is_not_held_whole():
    row = '<row r="{0}"><c r="A{0}"><v>{0}</v></c><c r="AB{0}" t="inlineStr"><is><t>a &amp; b</t></is></c></row>'
    content = _workbook("".join(row.format(i) for i in range(1, 30_001)), [])
    tracemalloc.start()
    count = 0
    for count, values in enumerate(workbook_rows(content), 1):
        assert values[0] == count and values[27] == "a & b" and len(values) == 28
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 30_000 and peak < 5e6
