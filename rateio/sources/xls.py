"""Read worksheet cells from an Excel 97-2003 workbook as text. See the [MS-XLS] and [MS-CFB] specifications."""

import io
import struct
from collections import defaultdict
from collections.abc import Callable, Iterator

from rateio.errors import SheetNotFoundError

SIGNATURE = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1"

# Record types, named as in the specification.
_FORMULA = 0x06
_EOF = 0x0A
_FILE_PASS = 0x2F
_CONTINUE = 0x3C
_BOUND_SHEET = 0x85
_MUL_RK = 0xBD
_SST = 0xFC
_LABEL_SST = 0xFD
_NUMBER = 0x203
_LABEL = 0x204
_BOOL_ERR = 0x205
_STRING = 0x207
_RK = 0x27E
_BOF = 0x809
_VERSION_97 = b"\x00\x06"
_LAST_SECTOR = 0xFFFFFFFA


def read_cells(
    content: bytes, sheet_name: str | None, number: Callable[[float], str]
) -> Iterator[tuple[int, list]]:
    """Return (`row_no`, cells) pairs for the named sheet, or the first if None. `number` formats numeric values."""
    stream = _read_workbook_stream(content)
    if stream[4:6] != _VERSION_97:
        raise ValueError("the workbook is older than Excel 97")
    sheet_offsets, shared_strings = {}, []
    for record_type, fragments in _iter_records(stream, 0):
        if record_type == _FILE_PASS:
            raise ValueError("the workbook is protected by a password")
        if record_type == _BOUND_SHEET and fragments[0][5] == 0:
            sheet_offsets[next(_parse_strings(fragments, 6, length_bytes=1))] = (
                _unpack_uint32s(fragments[0][:4])[0]
            )
        elif record_type == _SST:
            shared_strings = list(_parse_strings(fragments, 8))
    title = next(iter(sheet_offsets), None) if sheet_name is None else sheet_name
    if title not in sheet_offsets:
        raise SheetNotFoundError(sheet_name)

    rows = defaultdict(dict)
    for row_no, column, value in _parse_cells(
        _iter_records(stream, sheet_offsets[title]), shared_strings
    ):
        rows[row_no][column] = number(value) if isinstance(value, float) else str(value)
    return (
        (row_no, list(map(rows[row_no].get, range(max(rows[row_no]) + 1))))
        for row_no in sorted(rows)
    )


def _parse_cells(
    records: Iterator, shared_strings: list[str]
) -> Iterator[tuple[int, int, str | float | bool]]:
    position = None
    for record_type, fragments in records:
        body = fragments[0]
        if record_type in (
            _LABEL_SST,
            _LABEL,
            _NUMBER,
            _RK,
            _MUL_RK,
            _BOOL_ERR,
            _FORMULA,
        ):
            position = struct.unpack_from("<HH", body)
        if record_type == _LABEL_SST:
            yield *position, shared_strings[_unpack_uint32s(body[6:10])[0]]
        elif record_type in (_LABEL, _STRING):
            # A formula's string result is stored in a separate record that follows the formula.
            yield *position, next(
                _parse_strings(fragments, 6 if record_type == _LABEL else 0)
            )
        elif record_type in (_RK, _MUL_RK):
            for i in range((len(body) - 4) // 6):
                yield position[0], position[1] + i, _decode_rk_number(
                    *struct.unpack_from("<i", body, 6 + 6 * i)
                )
        elif record_type == _NUMBER or (
            record_type == _FORMULA and body[12:14] != b"\xff\xff"
        ):
            yield *position, *struct.unpack_from("<d", body, 6)
        elif record_type == _FORMULA and body[6] == 1:
            yield *position, bool(body[8])
        elif record_type == _BOOL_ERR and not body[7]:
            yield *position, bool(body[6])


def _decode_rk_number(packed: int) -> float:
    """Decode an RK number: a 30-bit integer or truncated double, plus flag bits for its type and division by 100."""
    value = (
        packed >> 2
        if packed & 2
        else struct.unpack("<d", struct.pack("<ii", 0, packed & ~3))[0]
    )
    return value / 100 if packed & 1 else float(value)


def _iter_records(stream: bytes, offset: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield (type, [body, *continuations]) for each record in a substream, skipping nested ones such as charts."""
    depth, record_type, fragments = 0, None, []
    while record_type != _EOF or depth:
        next_type, size = struct.unpack_from("<HH", stream, offset)
        body = stream[offset + 4 : offset + 4 + size]
        offset = offset + 4 + size
        if next_type == _CONTINUE:
            fragments.append(body)
            continue
        if depth == 1:
            yield record_type, fragments
        record_type, fragments = next_type, [body]
        depth += (record_type == _BOF) - (record_type == _EOF)


def _parse_strings(
    fragments: list[bytes], offset: int, length_bytes: int = 2
) -> Iterator[str]:
    """Yield the strings in a record. A string that spans a CONTINUE record redeclares its character width there."""
    buffer, end_offsets = io.BytesIO(), []
    for fragment in fragments:
        buffer.write(fragment)
        end_offsets.insert(0, buffer.tell())
    buffer.seek(offset)

    def read_uint(size: int) -> int:
        return int.from_bytes(buffer.read(size), "little")

    while buffer.tell() < end_offsets[0]:
        remaining_chars = read_uint(length_bytes)
        flags = read_uint(1)
        formatting_size = 4 * read_uint(2 if flags & 8 else 0) + read_uint(
            4 if flags & 4 else 0
        )
        utf16_bytes = b""
        while remaining_chars:
            while end_offsets[-1] < buffer.tell():
                end_offsets.pop()
            if end_offsets[-1] == buffer.tell():
                end_offsets.pop()
                flags = read_uint(1)
            char_width = 2 if flags & 1 else 1
            chunk = buffer.read(
                min(remaining_chars * char_width, end_offsets[-1] - buffer.tell())
            )
            utf16_bytes += (
                chunk
                if char_width == 2
                else chunk.decode("latin-1").encode("utf-16-le")
            )
            remaining_chars -= len(chunk) // char_width
        buffer.seek(formatting_size, io.SEEK_CUR)
        yield utf16_bytes.decode("utf-16-le", errors="replace")


def _read_workbook_stream(content: bytes) -> bytes:
    """Extract the 'Workbook' stream from a compound file, a FAT-like container of chained sectors."""
    sector_size = 1 << content[30]
    body = content[sector_size:]
    directory_start, _, mini_stream_cutoff, mini_fat_start, _, difat_sector, n_difat = (
        _unpack_uint32s(content[48:76])
    )
    fat_sectors = _unpack_uint32s(content[76:512])
    for _ in range(min(n_difat, len(body) // sector_size)):
        *sector_ids, difat_sector = _unpack_uint32s(
            body[difat_sector * sector_size : (difat_sector + 1) * sector_size]
        )
        fat_sectors += sector_ids
    fat = _unpack_uint32s(
        b"".join(
            body[n * sector_size : (n + 1) * sector_size]
            for n in fat_sectors
            if n <= _LAST_SECTOR
        )
    )

    entries = list(
        struct.iter_unpack(
            "<64sH50xII4x", _read_sector_chain(body, sector_size, fat, directory_start)
        )
    )
    for name, name_size, start, length in entries:
        if (
            name[:name_size].decode("utf-16-le", errors="replace").lower()
            != "workbook\0"
        ):
            continue
        if length >= mini_stream_cutoff:
            return _read_sector_chain(body, sector_size, fat, start)[:length]
        mini_stream = _read_sector_chain(body, sector_size, fat, entries[0][2])
        return _read_sector_chain(
            mini_stream,
            1 << content[32],
            _unpack_uint32s(_read_sector_chain(body, sector_size, fat, mini_fat_start)),
            start,
        )[:length]
    raise ValueError("the file holds no workbook of Excel 97 or later")


def _read_sector_chain(
    data: bytes, sector_size: int, fat: list[int], sector: int
) -> bytes:
    chunks = {}
    while sector <= _LAST_SECTOR:
        if sector in chunks or sector >= len(fat):
            raise ValueError("the file is damaged or cut short")
        chunks[sector], sector = (
            data[sector * sector_size : (sector + 1) * sector_size],
            fat[sector],
        )
    return b"".join(chunks.values())


def _unpack_uint32s(data: bytes) -> list[int]:
    return list(struct.unpack_from(f"<{len(data) // 4}I", data))
