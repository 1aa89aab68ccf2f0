"""Decoding a small hand-written workbook (made-up content)."""

import io
import os
import zipfile

from shift_audit.sources.workbooks import column_index, read_workbook_cells, sheet_rows

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _workbook(sheet_xml: str, strings: list[str], date_style: bool = False) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId7" Type="worksheet" Target="worksheets/first.xml"/></Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>" + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        if date_style:
            z.writestr("xl/styles.xml", f'<styleSheet {NS}><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/first.xml", f"<worksheet {NS}>{sheet_xml}</worksheet>")
    return buf.getvalue()


SHEET = (
    "<sheetData>"
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>Start</t></is></c></row>'
    '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="C2"><v>45234.5</v></c></row>'
    '<row r="3"><c r="B3" t="b"><v>1</v></c><c r="C3" t="inlineStr"><is><t></t></is></c></row>'
    '<row r="5"/>'
    "</sheetData>"
)


def test_sheet_rows_without_dimension():
    rows = list(sheet_rows(_workbook(SHEET, ["Person", "Email", "Doe, Jo"])))
    assert rows == [
        (1, ["Person", "Email", "Start"]),
        (2, ["Doe, Jo", None, "45234.5"]),
        (3, [None, "TRUE", ""]),
        (5, [None, None, None]),
    ]


def test_declared_dimension_pads_rows():
    rows = list(sheet_rows(_workbook('<dimension ref="A1:D5"/>' + SHEET, ["Person", "Email", "Doe, Jo"])))
    assert rows[0] == (1, ["Person", "Email", "Start", None])
    assert column_index("AA") == 26 and column_index("Z") == 25


def test_folder_of_workbooks(spark, scratch_dir):
    for name in ("hours_10_14_2024_a.xlsx", "active_10_14_2024_a.xlsx"):
        with open(os.path.join(scratch_dir, name), "wb") as f:
            f.write(_workbook(SHEET, ["Person", "Email", "Doe, Jo"]))
    with open(os.path.join(scratch_dir, "notes.txt"), "w") as f:
        f.write("not a workbook")
    cells = read_workbook_cells(spark, scratch_dir).collect()
    assert sorted({r.file_name for r in cells}) == ["active_10_14_2024_a.xlsx", "hours_10_14_2024_a.xlsx"]
    assert len(cells) == 8
