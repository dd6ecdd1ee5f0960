"""Helpers for building minimal XLSX files in tests."""

import io
import zipfile
from xml.sax.saxutils import escape

HEADER = ("HCPC", "LONG DESCRIPTION", "SHORT DESCRIPTION")

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_inline_row(row_number: int, values) -> str:
    cells = (
        f'<c r="{column}{row_number}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        for column, value in zip("ABCDEF", values)
        if value is not None
    )
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def make_workbook(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook with the given rows on its first tab, which is stored after another sheet in the archive."""
    parts = {
        "workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="Codes" sheetId="2" r:id="b"/><sheet name="About" sheetId="1" r:id="a"/></sheets></workbook>',
        "_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        "sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        "worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(f"xl/{name}", content)
    return buffer.getvalue()


def make_catalog_workbook(rows, header=HEADER) -> bytes:
    return make_workbook(
        "".join(
            make_inline_row(row_number, values)
            for row_number, values in enumerate([header, *rows], 1)
        )
    )
