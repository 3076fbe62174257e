"""Decode multi-page 8-bit TIFF files. Spark's built-in image source returns only the first page of a file."""

import struct
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Protocol

import numpy as np

# Tag numbers from the TIFF 6.0 specification.
_WIDTH = 256
_HEIGHT = 257
_BITS = 258
_COMPRESSION = 259
_PHOTOMETRIC = 262
_STRIP_OFFSETS = 273
_SAMPLES = 277
_ROWS_PER_STRIP = 278
_STRIP_LENGTHS = 279
_PLANAR, _PREDICTOR = 284, 317

# Bytes per value for each field type, and struct format codes for the unsigned integer types.
_FIELD_BYTES = {
    1: 1,
    2: 1,
    3: 2,
    4: 4,
    5: 8,
    6: 1,
    7: 1,
    8: 2,
    9: 4,
    10: 8,
    11: 4,
    12: 8,
}
_INTEGER_CODES = {1: "B", 3: "H", 4: "I"}

_BYTE_ORDERS = {b"II*\0": "<", b"MM\0*": ">"}
_GREY = (0, 1)

Tags = dict[int, tuple[int, ...]]


class UnreadableImage(ValueError):
    """Raised when a file is corrupt or uses an unsupported format."""


class ByteSource(Protocol):
    """Sliceable file content, either held in memory or fetched with range reads."""

    def __len__(self) -> int: ...

    def __getitem__(self, byte_range: slice) -> bytes: ...


def read_tiff(content: ByteSource, any_encoding: bool = False) -> list[np.ndarray]:
    """Decode all pages as uint8 arrays indexed [row, column, sample]. Raises `UnreadableImage` if any page is invalid.

    Pages must be greyscale and either uncompressed or Deflate. `any_encoding` also allows colour, LZW and PackBits.
    """
    return [
        read_page(content, offset, any_encoding)
        for offset in iter_page_offsets(content)
    ]


def iter_page_offsets(content: ByteSource) -> Iterator[int]:
    """Yield the offset of each page's image file directory (IFD), reading only the links between IFDs."""
    with _reraise_as_unreadable():
        byte_order = _BYTE_ORDERS[content[:4]]
        visited = set()
        (offset,) = struct.unpack(f"{byte_order}I", _read_bytes(content, 4, 4))
        if not offset:
            raise UnreadableImage("no pages")
        while offset:
            if offset in visited:
                raise UnreadableImage("the pages form a loop")
            visited.add(offset)
            yield offset
            (entry_count,) = struct.unpack(
                f"{byte_order}H", _read_bytes(content, offset, 2)
            )
            (offset,) = struct.unpack(
                f"{byte_order}I", _read_bytes(content, offset + 2 + 12 * entry_count, 4)
            )


def read_page(
    content: ByteSource, offset: int, any_encoding: bool = False
) -> np.ndarray:
    """Decode the page at an offset from `iter_page_offsets`, without reading any other page."""
    with _reraise_as_unreadable():
        return _decode_raster(content, _read_ifd(content, offset), any_encoding)


@contextmanager
def _reraise_as_unreadable() -> Iterator[None]:
    try:
        yield
    except (LookupError, ValueError, OverflowError, struct.error, zlib.error) as error:
        raise UnreadableImage(repr(error)) from error


def _read_bytes(content: ByteSource, offset: int, length: int) -> bytes:
    if offset + length > len(content):
        raise UnreadableImage("the file is cut off")
    return content[offset : offset + length]


def _read_ifd(content: ByteSource, offset: int) -> Tags:
    """Read the integer tags from one page's IFD."""
    byte_order, tags = _BYTE_ORDERS[content[:4]], {}
    (entry_count,) = struct.unpack(f"{byte_order}H", _read_bytes(content, offset, 2))
    for tag, field_type, count, data in struct.iter_unpack(
        f"{byte_order}HHI4s", _read_bytes(content, offset + 2, 12 * entry_count)
    ):
        length = count * _FIELD_BYTES.get(field_type, 0)
        if length > len(data):
            data = _read_bytes(content, *struct.unpack(f"{byte_order}I", data), length)
        if field_type in _INTEGER_CODES:
            tags[tag] = struct.unpack_from(
                f"{byte_order}{count}{_INTEGER_CODES[field_type]}", data
            )
    return tags


def _decode_raster(content: ByteSource, tags: Tags, any_encoding: bool) -> np.ndarray:
    def get_tag(tag: int, default: int = 1) -> int:
        return tags.get(tag, (default,))[0]

    width = tags[_WIDTH][0]
    height = tags[_HEIGHT][0]
    samples = get_tag(_SAMPLES)
    if set(tags[_BITS]) != {8} or width * height * samples == 0:
        raise UnreadableImage("not a raster of bytes")
    if not any_encoding and (samples != 1 or get_tag(_PHOTOMETRIC) not in _GREY):
        raise UnreadableImage("not grey")
    decompress = (_ALL_CODECS if any_encoding else _DEFAULT_CODECS)[
        get_tag(_COMPRESSION)
    ]

    bands = samples if get_tag(_PLANAR) == 2 else 1
    row_bytes = width * samples // bands
    rows_per_strip = min(get_tag(_ROWS_PER_STRIP, height), height)
    start_rows = range(0, height, rows_per_strip)
    raster = bytearray()
    for strip_index, (offset, length) in enumerate(
        zip(tags[_STRIP_OFFSETS], tags[_STRIP_LENGTHS], strict=True)
    ):
        row_count = min(
            rows_per_strip, height - start_rows[strip_index % len(start_rows)]
        )
        raster += _read_bytes(
            decompress(_read_bytes(content, offset, length)), 0, row_count * row_bytes
        )

    page = np.concatenate(
        np.frombuffer(raster, np.uint8).reshape(bands, height, width, samples // bands),
        axis=2,
    )
    return page.cumsum(axis=1, dtype=np.uint8) if get_tag(_PREDICTOR) == 2 else page


def _decompress_packbits(strip: bytes) -> bytes:
    decompressed, offset = bytearray(), 0
    while offset < len(strip):
        header, offset = strip[offset], offset + 1
        if header < 128:
            decompressed += strip[offset : offset + header + 1]
            offset += header + 1
        elif header > 128:
            decompressed += strip[offset : offset + 1] * (257 - header)
            offset += 1
    return bytes(decompressed)


def _decompress_lzw(strip: bytes) -> bytes:
    clear_code, end_code = 256, 257
    code_table = [bytes([byte]) for byte in range(256)] + [b"", b""]
    decompressed = bytearray()
    previous = b""
    bit_offset = 0
    while bit_offset + (
        code_width := min((len(code_table) + 1).bit_length(), 12)
    ) <= 8 * len(strip):
        window = int.from_bytes(
            strip[bit_offset // 8 : bit_offset // 8 + 3].ljust(3, b"\0")
        )
        code = (window >> (24 - bit_offset % 8 - code_width)) % (1 << code_width)
        bit_offset = bit_offset + code_width
        if code == end_code:
            break
        if code == clear_code:
            code_table = code_table[: end_code + 1]
            previous = b""
            continue
        entry = previous + previous[:1] if code == len(code_table) else code_table[code]
        if previous:
            code_table.append(previous + entry[:1])
        decompressed += entry
        previous = entry
    return bytes(decompressed)


# Compression codes: 1 is none, 8 and 32946 are Deflate, 5 is LZW and 32773 is PackBits.
_DEFAULT_CODECS = {1: bytes, 8: zlib.decompress, 32946: zlib.decompress}
_ALL_CODECS = {**_DEFAULT_CODECS, 5: _decompress_lzw, 32773: _decompress_packbits}
