"""Build .xlsx test files from raw XML and read them with a reference parser independent of the library's."""

import io
import re
import zipfile
from xml.dom import minidom
from xml.sax.saxutils import escape

import numpy as np

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def build_xlsx_package(
    sheets: dict[str, str], shared_strings_xml: str | None = None
) -> bytes:
    """Build an .xlsx package from each sheet's row XML. Worksheet parts are numbered in reverse sheet order."""

    def build_rels_xml(*relationships: tuple[str, str, str]) -> str:
        rels_xml = "".join(
            f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{rels_xml}</Relationships>'

    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name="{sheet_name}" sheetId="{n}" r:id="r{n}"/>'
        for sheet_name, n in sheet_ids.items()
    )
    workbook_rels = [
        (f"r{n}", "worksheet", f"/xl/worksheets/sheet{n}.xml")
        for n in sheet_ids.values()
    ]
    parts = {
        "_rels/.rels": build_rels_xml(("r", "officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
    }
    for sheet_name, rows_xml in sheets.items():
        worksheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        parts[f"xl/worksheets/sheet{sheet_ids[sheet_name]}.xml"] = worksheet_xml
    if shared_strings_xml is not None:
        workbook_rels.append(("s", "sharedStrings", "sharedStrings.xml"))
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>'
        )
    parts["xl/_rels/workbook.xml.rels"] = build_rels_xml(*workbook_rels)

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for part_name, part_xml in parts.items():
            archive.writestr(zipfile.ZipInfo(part_name), part_xml)
    return buffer.getvalue()


def build_workbook(**sheets: list[list]) -> bytes:
    """Build an .xlsx workbook from each sheet's rows of text values."""

    def build_cell_xml(text: str | None) -> str:
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'
        )

    return build_xlsx_package(
        {
            sheet_name: "".join(
                f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in rows
            )
            for sheet_name, rows in sheets.items()
        }
    )


def read_sheet(
    content: bytes, sheet_name: str | None = None
) -> dict[int, dict[int, str]]:
    """Return a sheet's cell values keyed by zero-based row and column index. Defaults to the first sheet."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part_name: str, tag: str) -> list:
        return minidom.parseString(archive.read(part_name)).getElementsByTagName(tag)

    def extract_text(element, tag: str) -> str:
        return "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )

    sheet = [
        s
        for s in find_elements("xl/workbook.xml", "sheet")
        if sheet_name in (None, s.getAttribute("name"))
    ][0]
    targets_by_rel_id = {
        rel.getAttribute("Id"): rel.getAttribute("Target")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        [
            extract_text(item, "t")
            for item in find_elements("xl/sharedStrings.xml", "si")
        ]
        if has_shared_strings
        else []
    )

    cell_values = {}
    for cell in find_elements(
        "xl/" + targets_by_rel_id[sheet.getAttribute("r:id")].removeprefix("/xl/"), "c"
    ):
        cell_type = cell.getAttribute("t")
        raw_value = extract_text(cell, "v")
        if cell_type == "inlineStr":
            value = extract_text(cell, "t")
        elif cell_type == "e" or not raw_value:
            continue
        elif cell_type == "s":
            value = shared_strings[int(raw_value)]
        elif cell_type == "b":
            value = str(raw_value == "1")
        else:
            value = (
                raw_value
                if cell_type == "str"
                else np.format_float_positional(float(raw_value), trim="-")
            )
        column_letter, row_number = re.fullmatch(
            r"([A-Z])(\d+)", cell.getAttribute("r")
        ).groups()
        cell_values.setdefault(int(row_number) - 1, {})[
            ord(column_letter) - ord("A")
        ] = value
    return cell_values
