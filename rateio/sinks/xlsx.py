"""Minimal .xlsx support for single-sheet workbooks: row markup as a Spark column, and the enclosing ZIP package."""

import functools
import io
import re
import zipfile
from collections.abc import Iterable, Iterator
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateio.conventions import AMOUNT_FORMAT, TOTAL_FORMAT
from rateio.sinks.packages import (
    Part,
    compress_part,
    build_package,
    parse_parts,
    decompress_part,
)
from rateio.sources.xlsx import Rows, read_cells, unescape

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SCHEMA_BASE_URI = "http://schemas.openxmlformats.org"
_MAIN_NAMESPACE = f"{_SCHEMA_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = f"{_SCHEMA_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_WORKBOOK_PATH = "xl/workbook.xml"
_SHEET_PATH = "xl/worksheets/sheet1.xml"
_ROW_END = b"</row>"
_CHUNK_BYTES = 1 << 18
_CONTROL_BYTES = bytes(code for code in range(32) if chr(code) not in "\t\n\r")
_ILLEGAL_XML_PATTERN = re.compile(f"[{_CONTROL_BYTES.decode()}\ufffe\uffff]")
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\r": "&#13;"}

_TITLE_PATTERN = re.compile('<sheet name="([^"]*)"')
# Captures the row number (first cell of a row only), then the cell's text or numeric value.
_CELL_PATTERN = re.compile(
    '<(?:row r="([0-9]+)"><)?c r="[A-Z][0-9]+" s="[0-9]+"'
    '(?: t="inlineStr"><is><t xml:space="preserve">([^<]*)</t></is></c>|><v>([^<]*)</v></c>|/>)'
)

# Cell styles by name: number format (49 is Excel's text format), font and fill.
_STYLES = {
    "plain": (0, 0, 0),
    "text": (49, 0, 0),
    "amount": (164, 0, 0),
    "label": (49, 1, 2),
    "total": (165, 1, 2),
}
_STYLE_INDEX = {name: index for index, name in enumerate(_STYLES)}


def _build_relationships_xml(**targets: str) -> str:
    relationships = "".join(
        f'<Relationship Id="{kind}" Type="{_RELATIONSHIPS_NAMESPACE}/{kind}" Target="{target}"/>'
        for kind, target in targets.items()
    )
    return f'{_XML_DECLARATION}<Relationships xmlns="{_SCHEMA_BASE_URI}/package/2006/relationships">{relationships}</Relationships>'


_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'{_XML_DECLARATION}<Types xmlns="{_SCHEMA_BASE_URI}/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET_PATH}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>'
    ),
    "_rels/.rels": _build_relationships_xml(officeDocument="xl/workbook.xml"),
    "xl/_rels/workbook.xml.rels": _build_relationships_xml(
        worksheet="worksheets/sheet1.xml", styles="styles.xml"
    ),
    "xl/styles.xml": (
        f'{_XML_DECLARATION}<styleSheet xmlns="{_MAIN_NAMESPACE}"><numFmts count="2">'
        f"<numFmt numFmtId='164' formatCode='{AMOUNT_FORMAT}'/><numFmt numFmtId='165' formatCode='{TOTAL_FORMAT}'/>"
        '</numFmts><fonts count="2"><font><sz val="11"/><name val="Calibri"/></font>'
        '<font><b/><sz val="11"/><name val="Calibri"/></font></fonts>'
        '<fills count="3"><fill><patternFill patternType="none"/></fill>'
        '<fill><patternFill patternType="gray125"/></fill>'
        '<fill><patternFill patternType="solid"><fgColor rgb="FFE7E6E6"/></patternFill></fill></fills>'
        '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
        f'<cellXfs count="{len(_STYLES)}">'
        + "".join(
            f'<xf numFmtId="{format_id}" fontId="{font_id}" fillId="{fill_id}" borderId="0" xfId="0" applyNumberFormat="1"/>'
            for format_id, font_id, fill_id in _STYLES.values()
        )
        + '</cellXfs><cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles></styleSheet>'
    ),
}


def escape_xml(text: Column) -> Column:
    """Escape text for use as XML content. Characters that are illegal in XML are left to `build_workbook`."""
    # Excel would read '_x000D_' as an escaped character unless its underscore is escaped.
    escaped = F.regexp_replace(text, r"_(?=x\p{XDigit}{4})", "_x005F_")
    for character, entity in _ENTITIES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    # Unlike a regex, `contains` does not need to decode the string.
    may_need_escaping = functools.reduce(or_, map(text.contains, [*_ENTITIES, "_"]))
    return F.when(may_need_escaping, escaped).otherwise(text)


def with_markup(lines_df: DataFrame, max_texts: int) -> DataFrame:
    """Add a `markup` column with each line's XML, built from `line_no`, `is_record`, `texts` and optional `amount`.

    Text is always written as inline strings, so leading zeros are preserved and a leading '=' is not a formula.
    """

    def build_cell_sql(
        index: int | str, record_style: str, non_record_style: str, content: str
    ) -> str:
        style = f"IF(is_record, '{_STYLE_INDEX[record_style]}', '{_STYLE_INDEX[non_record_style]}')"
        return f"""concat('<c r="', chr(ascii('A') + {index}), sheet_row, '" s="', {style}, '"', {content})"""

    def build_inline_string_sql(text: str) -> str:
        content = f"""concat(' t="inlineStr"><is><t xml:space="preserve">', {text}, '</t></is></c>')"""
        return f"IF({text} = '', '/>', {content})"

    text_columns = {
        f"text_{index}": escape_xml(F.expr(f"get(texts, {index})"))
        for index in range(max_texts)
    }
    cells = [
        build_cell_sql(index, "text", "label", build_inline_string_sql(text))
        for index, text in enumerate(text_columns)
    ]
    cells.append(
        build_cell_sql("size(texts)", "amount", "total", "'><v>', amount, '</v></c>'")
    )
    # A missing cell has null markup, which `concat_ws` skips.
    markup = f"""concat_ws('', '<row r="', sheet_row, '">', {", ".join(cells)}, '</row>') AS markup"""
    return lines_df.withColumns(
        text_columns | {"sheet_row": F.expr("string(line_no + 1)")}
    ).selectExpr(*lines_df.columns, markup)


def make_zip_entry(name: str) -> zipfile.ZipInfo:
    """Create a deflated ZIP entry with a fixed date, so that the output is byte-identical across task retries."""
    info = zipfile.ZipInfo(name)
    info.compress_type = zipfile.ZIP_DEFLATED
    info.external_attr = 0o644 << 16
    return info


@functools.cache
def _compress_fixed_parts() -> tuple[Part, ...]:
    """Compress and cache the parts that are identical in every workbook."""
    return tuple(
        compress_part(name, [markup.encode()]) for name, markup in _FIXED_PARTS.items()
    )


@functools.cache
def _build_sheet_preamble(widths: tuple[int, ...]) -> bytes:
    columns = "".join(
        f'<col min="{n}" max="{n}" width="{width}" customWidth="1"/>'
        for n, width in enumerate(widths, 1)
    )
    return (
        f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetViews><sheetView workbookViewId="0">'
        '<pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/></sheetView></sheetViews>'
        f"<cols>{columns}</cols><sheetData>"
    ).encode()


@functools.lru_cache(maxsize=1 << 12)
def _build_workbook_part(title: str) -> Part:
    """Build the part that holds the sheet name. It is cached because all workbooks of a contract share it."""
    workbook_xml = (
        f'{_XML_DECLARATION}<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
        f'<sheets><sheet name="{title}" sheetId="1" r:id="worksheet"/></sheets></workbook>'
    )
    return compress_part(_WORKBOOK_PATH, [_escape_illegal_chars(workbook_xml.encode())])


def build_workbook(
    title: str, widths: tuple[int, ...], row_chunks: Iterable[bytes]
) -> bytes:
    """Build a single-sheet workbook with a frozen header row.

    `title` must already be XML-escaped. Each item of `row_chunks` is UTF-8 markup for any number of complete rows.
    """
    sheet = chain(
        [_build_sheet_preamble(widths)],
        map(_escape_illegal_chars, row_chunks),
        [b"</sheetData></worksheet>"],
    )
    return build_package(
        [
            *_compress_fixed_parts(),
            _build_workbook_part(title),
            compress_part(_SHEET_PATH, sheet),
        ]
    )


def _escape_illegal_chars(markup: bytes) -> bytes:
    """Escape illegal XML characters as Excel does ('_x001F_'). A cheaper byte check skips the regex when possible."""
    if len(markup.translate(None, _CONTROL_BYTES + b"\xef")) == len(markup):
        return markup
    return _ILLEGAL_XML_PATTERN.sub(
        lambda match: f"_x{ord(match[0]):04X}_", markup.decode()
    ).encode()


def read_sheet(content: bytes) -> tuple[str, Rows]:
    """Return a workbook's sheet title and rows. Numbers stay as strings to avoid floating-point precision loss.

    Unmodified workbooks written by this module have known styles and markup, so they are read without an XML parser.
    """
    if not content.startswith(
        b"".join(part.stored for part in _compress_fixed_parts())
    ):
        return read_cells(content, None, number=str)
    package = zipfile.ZipFile(io.BytesIO(content))
    return _unescape_text(
        _TITLE_PATTERN.search(package.read(_WORKBOOK_PATH).decode())[1]
    ), _parse_sheet_rows(content)


def _parse_sheet_rows(content: bytes) -> Rows:
    for chunk in _iter_sheet_chunks(content):
        markup, rows = chunk.decode(), []
        has_escapes = "&" in markup or "_x" in markup
        cells = _CELL_PATTERN.findall(markup)
        if len(cells) != chunk.count(b"<c "):
            raise ValueError(
                "The sheet has a cell that is neither a text nor a number."
            )
        for sheet_row, text, number in cells:
            if sheet_row:
                rows.append((int(sheet_row) - 1, values := []))
            values.append(
                (_unescape_text(text) if has_escapes else text) or number or None
            )
        yield from rows


def _unescape_text(text: str) -> str:
    """Reverse the escaping applied by `escape_xml` and `_escape_illegal_chars`."""
    if "&" in text:
        for character, entity in reversed(_ENTITIES.items()):
            text = text.replace(entity, character)
    return unescape(text)


def measure_sheet(content: bytes) -> tuple[int, str]:
    """Return the row count and last numeric value of a workbook written by this module, verifying the sheet checksum.

    Cell text is escaped, so tags can be counted without parsing the sheet, at a tenth of the cost.
    """
    n_rows, last_numeric_chunk = 0, b""
    for chunk in _iter_sheet_chunks(content):
        n_rows += chunk.count(_ROW_END)
        if b"<v>" in chunk:
            last_numeric_chunk = chunk
    start = last_numeric_chunk.rindex(b"<v>") + len(b"<v>")
    end = last_numeric_chunk.rindex(b"</v>")
    return n_rows, last_numeric_chunk[start:end].decode()


def _iter_sheet_chunks(content: bytes) -> Iterator[bytes]:
    """Yield the sheet markup through its last row, split on row boundaries. A full sheet can be hundreds of MB."""
    remainder = b""
    for chunk in _iter_sheet_bytes(content):
        rows, end_tag, remainder = (remainder + chunk).rpartition(_ROW_END)
        yield rows + end_tag


def _iter_sheet_bytes(content: bytes) -> Iterator[bytes]:
    """Yield the decompressed sheet XML in chunks.

    `zipfile` is only a fallback, because it takes longer to open a package than a small sheet takes to decompress.
    """
    parts = parse_parts(content, _compress_fixed_parts())
    if parts and parts[-1].name == _SHEET_PATH.encode():
        yield from decompress_part(parts[-1])
    else:
        with zipfile.ZipFile(io.BytesIO(content)).open(_SHEET_PATH) as sheet:
            yield from iter(lambda: sheet.read(_CHUNK_BYTES), b"")
