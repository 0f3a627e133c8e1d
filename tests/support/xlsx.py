"""Build minimal Excel workbooks."""

import io
import zipfile

from tallymill.schemas import TRANSACTION_COLUMNS

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """Raw XML for a cell's attributes and content, used in place of a value."""


def build_row_xml(row_number: int, values: dict, columns=TRANSACTION_COLUMNS) -> str:
    """Build the XML for a row, omitting cells for columns missing from ``values``."""
    cells = (
        f'<c r="{chr(ord("A") + index)}{row_number}" {_build_cell_content(values[name])}</c>'
        for index, name in enumerate(columns)
        if name in values
    )
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def build_workbook(
    rows: dict[int, dict],
    columns=TRANSACTION_COLUMNS,
    shared_strings: str = "",
    styles: str = "",
) -> bytes:
    """Build a workbook whose first sheet has a header and ``rows``, keyed by row number.

    The first sheet is stored as sheet2.xml.
    """
    rows_with_header = {1: dict(zip(columns, columns))} | rows
    rows_xml = "".join(
        build_row_xml(number, values, columns)
        for number, values in rows_with_header.items()
    )
    parts = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="Data" sheetId="2" r:id="rId1"/><sheet name="Notes" sheetId="1" r:id="rId0"/>'
        "</sheets></workbook>",
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings}</sst>",
        "xl/styles.xml": f"<styleSheet {_SPREADSHEET_XMLNS}>{styles}</styleSheet>",
        "xl/worksheets/sheet1.xml": _build_sheet_xml(""),
        "xl/worksheets/sheet2.xml": _build_sheet_xml(rows_xml),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, xml in parts.items():
            package.writestr(name, xml)
    return buffer.getvalue()


def _build_sheet_xml(rows_xml: str) -> str:
    return (
        f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
    )


def _build_cell_content(value) -> str:
    if isinstance(value, RawCell):
        return value
    if isinstance(value, str):
        return f't="inlineStr"><is><t xml:space="preserve">{value}</t></is>'
    return f"><v>{value}</v>"


def _build_relationships_xml(*targets: tuple[str, str]) -> str:
    relationships = (
        f'<Relationship Id="rId{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return f"<Relationships>{''.join(relationships)}</Relationships>"
