"""Build and read ZIP packages of precompressed parts, which `zipfile` cannot write.

Most workbooks have only a few rows and share most of their parts, and most archives hold only a few workbooks.
For packages this small, the overhead of `zipfile` exceeds the time spent on the content.
"""

import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

_ZIP_VERSION = 20
_VERSION_MADE_BY = 3 << 8 | _ZIP_VERSION
_PERMISSIONS = 0o644 << 16
_UTF8_NAME_FLAG = 1 << 11
# The earliest date that ZIP supports. A fixed date keeps the output byte-identical across task retries.
_DOS_DATE = 1 << 5 | 1
# The best compression ratio among zlib's fast levels.
_COMPRESSION_LEVEL = 3
_LOCAL_HEADER_SIGNATURE = b"PK\3\4"
_COMMON_HEADER_STRUCT = struct.Struct("<5H3L2H")
_CENTRAL_HEADER_STRUCT = struct.Struct("<4sH26s3H2L")
_COMPRESSED_CHUNK_BYTES = 1 << 14


class Part(NamedTuple):
    """A ZIP entry: its name, the fields shared by its local and central headers, and its local header plus data."""

    name: bytes
    fields: bytes
    stored: bytes | memoryview


def compress_part(
    name: str, chunks: Iterable[bytes], level: int = _COMPRESSION_LEVEL
) -> Part:
    """Compress a file into a ZIP entry, chunk by chunk. The file must be smaller than 4 GB."""
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    data = []
    checksum = 0
    size = 0
    for chunk in chunks:
        data.append(compressor.compress(chunk))
        checksum = zlib.crc32(chunk, checksum)
        size = size + len(chunk)
    data.append(compressor.flush())
    path = name.encode()
    flags = 0 if name.isascii() else _UTF8_NAME_FLAG
    compressed_size = sum(map(len, data))
    fields = _COMMON_HEADER_STRUCT.pack(
        _ZIP_VERSION,
        flags,
        zlib.DEFLATED,
        0,
        _DOS_DATE,
        checksum,
        compressed_size,
        size,
        len(path),
        0,
    )
    return Part(path, fields, b"".join([_LOCAL_HEADER_SIGNATURE, fields, path, *data]))


def build_package(parts: Sequence[Part]) -> bytes:
    """Build a ZIP package by concatenating the parts and appending the central directory."""
    return b"".join([*(part.stored for part in parts), _build_central_directory(parts)])


def _build_central_directory(parts: Sequence[Part]) -> bytes:
    directory, offset = b"", 0
    for name, fields, stored in parts:
        directory += (
            _CENTRAL_HEADER_STRUCT.pack(
                b"PK\1\2", _VERSION_MADE_BY, fields, 0, 0, 0, _PERMISSIONS, offset
            )
            + name
        )
        offset += len(stored)
    return directory + struct.pack(
        "<4s4H2LH", b"PK\5\6", 0, 0, len(parts), len(parts), len(directory), offset, 0
    )


def parse_parts(package: bytes, prefix_parts: Sequence[Part] = ()) -> list[Part]:
    """Parse the parts that follow `prefix_parts` in a package.

    Return an empty list unless the package starts with `prefix_parts` and has the layout that `build_package` writes.
    """
    prefix = b"".join([part.stored for part in prefix_parts])
    if not package.startswith(prefix):
        return []
    parts, start = [], len(prefix)
    while package.startswith(
        _LOCAL_HEADER_SIGNATURE, start, len(package) - _COMMON_HEADER_STRUCT.size
    ):
        name_offset = start + len(_LOCAL_HEADER_SIGNATURE) + _COMMON_HEADER_STRUCT.size
        fields = package[name_offset - _COMMON_HEADER_STRUCT.size : name_offset]
        *_, compressed_size, _, name_size, _ = _COMMON_HEADER_STRUCT.unpack(fields)
        end = name_offset + name_size + compressed_size
        parts.append(
            Part(
                package[name_offset : name_offset + name_size],
                fields,
                memoryview(package)[start:end],
            )
        )
        start = end
    return (
        parts
        if package[start:] == _build_central_directory([*prefix_parts, *parts])
        else []
    )


def decompress_part(part: Part) -> Iterator[bytes]:
    """Yield the part's decompressed content in chunks. The checksum is verified after the last chunk."""
    *_, expected_checksum, compressed_size, _, _, _ = _COMMON_HEADER_STRUCT.unpack(
        part.fields
    )
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    actual_checksum = 0
    for start in range(
        len(part.stored) - compressed_size, len(part.stored), _COMPRESSED_CHUNK_BYTES
    ):
        chunk = decompressor.decompress(
            part.stored[start : start + _COMPRESSED_CHUNK_BYTES]
        )
        actual_checksum = zlib.crc32(chunk, actual_checksum)
        yield chunk
    if actual_checksum != expected_checksum or not decompressor.eof:
        raise zipfile.BadZipFile(f"Bad CRC-32 for file {part.name.decode()!r}")
