"""Read worksheet cells from an .xlsx workbook as text."""

import functools
import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator
from xml.etree import ElementTree

from rateio.errors import SheetNotFoundError
from rateio.sources.cell_types import (
    Boolean,
    Error,
    date_of_serial,
    date_of_text,
    is_date_format,
)

type Rows = Iterator[tuple[int, list[str | None]]]

_ESCAPE_PATTERN = re.compile(r"_x(00[0-9A-Fa-f]{2}|FFF[EF])_")
_CHUNK_BYTES = 1 << 18
_BOOLEANS = {
    "1": Boolean(True),
    "true": Boolean(True),
    "0": Boolean(False),
    "false": Boolean(False),
}


def read_cells(
    content: bytes, sheet_name: str | None, number: Callable[[str], str]
) -> tuple[str, Rows]:
    """Return the title and (`row_no`, cells) pairs for the named sheet, or the first if None.

    `number` formats numeric values.
    """
    package = zipfile.ZipFile(io.BytesIO(content))
    workbook_path = next(
        path
        for kind, path in _read_relationships(package, "").values()
        if kind == "officeDocument"
    )
    root = ElementTree.fromstring(package.read(workbook_path))
    namespace = root.tag.removesuffix("workbook")
    relationships = _read_relationships(package, workbook_path)

    sheet_paths = {}
    for sheet_element in root.iter(f"{namespace}sheet"):
        kind, path = relationships[
            next(value for key, value in sheet_element.items() if key.endswith("}id"))
        ]
        if kind == "worksheet":
            sheet_paths[unescape(sheet_element.get("name", ""))] = path
    title = next(iter(sheet_paths), None) if sheet_name is None else sheet_name
    if title not in sheet_paths:
        raise SheetNotFoundError(sheet_name)

    shared_strings = [
        _extract_text(element, namespace)
        for kind, path in relationships.values()
        if kind == "sharedStrings"
        for element in _iter_children(package, path, f"{namespace}sst")
    ]
    from_1904 = any(
        settings.get("date1904") in ("1", "true")
        for settings in root.iter(f"{namespace}workbookPr")
    )
    decoders = {
        "n": number,
        "s": lambda raw_value: shared_strings[int(raw_value)],
        "b": _BOOLEANS.get,
        "e": Error,
        "d": date_of_text,
        "serial": functools.partial(date_of_serial, from_1904=from_1904),
    }
    style_paths = [
        path
        for kind, path in relationships.values()
        if kind == "styles" and path in package.namelist()
    ]
    date_styles = (
        _find_date_styles(
            ElementTree.fromstring(package.read(style_paths[0])), namespace
        )
        if style_paths
        else set()
    )
    return title, _parse_rows(
        _iter_children(package, sheet_paths[title], f"*/{namespace}sheetData"),
        namespace,
        decoders,
        date_styles,
    )


def _find_date_styles(styles: ElementTree.Element, namespace: str) -> set[str]:
    """Return the indices of the cell styles that have a date or time format."""
    custom_formats = styles.iterfind(f"{namespace}numFmts/{namespace}numFmt")
    format_codes = {
        element.get("numFmtId"): element.get("formatCode") for element in custom_formats
    }
    format_ids = (
        style.get("numFmtId", "0")
        for style in styles.iterfind(f"{namespace}cellXfs/{namespace}xf")
    )
    return {
        str(i)
        for i, fmt_id in enumerate(format_ids)
        if is_date_format(int(fmt_id), format_codes.get(fmt_id))
    }


def _read_relationships(
    package: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the (type, target path) of each relationship of `part`, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    return {
        relationship.get("Id"): (
            posixpath.basename(relationship.get("Type")),
            posixpath.normpath(
                posixpath.join(folder, relationship.get("Target"))
            ).lstrip("/"),
        )
        for relationship in ElementTree.fromstring(
            package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
    }


def _iter_children(
    package: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[ElementTree.Element]:
    """Parse `part` incrementally, yielding the children of the element at `parent_path` and then discarding them."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with package.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for partial_parent in document.findall(parent_path):
                # The last child may be incomplete at the chunk boundary.
                yield from partial_parent[:-1]
                del partial_parent[:-1]
    parser.close()
    for complete_parent in document.findall(parent_path):
        yield from complete_parent


def _parse_rows(
    rows: Iterator, namespace: str, decoders: dict[str, Callable], date_styles: set[str]
) -> Rows:
    value_tag = f"{namespace}v"
    inline_tag = f"{namespace}is"
    row_no = -1
    for row in rows:
        row_no = int(row.get("r", row_no + 2)) - 1
        if not 0 <= row_no < 2**31:
            raise ValueError(f"no worksheet has the row {row_no + 1}")
        cells = []
        for cell in row:
            if address := cell.get("r"):
                cells += [None] * (
                    _column_index(address.rstrip("0123456789")) - len(cells)
                )
            cell_type = cell.get("t", "n")
            if cell_type == "n" and cell.get("s", "0") in date_styles:
                cell_type = "serial"
            if cell_type == "inlineStr":
                inline_string = cell.find(inline_tag)
                cells.append(
                    None
                    if inline_string is None
                    else _extract_text(inline_string, namespace)
                )
            else:
                raw_value = cell.findtext(value_tag)
                cells.append(
                    decoders.get(cell_type, unescape)(raw_value) if raw_value else None
                )
        yield row_no, cells


@functools.cache
def _column_index(letters: str) -> int:
    """Convert column letters such as 'AB' to a zero-based index."""
    if not re.fullmatch("[A-Z]{1,3}", letters):
        raise ValueError(f"no worksheet has the column {letters!r}")
    position = 0
    for letter in letters:
        position = position * 26 + ord(letter) - ord("A") + 1
    return position - 1


def _extract_text(element: ElementTree.Element, namespace: str) -> str:
    """Return the element's plain text or concatenated rich text runs, excluding phonetic hints."""
    text = element.findtext(f"{namespace}t")
    if text is None:
        text = "".join(
            run.findtext(f"{namespace}t", "")
            for run in element.findall(f"{namespace}r")
        )
    return unescape(text)


def unescape(text: str) -> str:
    """Decode Excel character escapes such as '_x001F_'."""
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
