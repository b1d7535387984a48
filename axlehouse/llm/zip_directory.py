"""Locate the members of a ZIP file using byte-range reads, following the ZIP specification."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from zipfile import ZIP_DEFLATED, ZIP_STORED, BadZipFile

import pyarrow as pa

# Signature and struct layout of each record type; ``x`` skips the bytes of unused fields.
_END = b"PK\x05\x06", struct.Struct("<4s8xIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<4s4xQ4x")
_ZIP64_END = b"PK\x06\x06", struct.Struct("<4s36xQQ")
_CENTRAL_HEADER = b"PK\x01\x02", struct.Struct("<4s4xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4s22xHH")

_ZIP64_EXTRA = 1
_IN_ZIP64 = 0xFFFFFFFF
_MAX_COMMENT = 0xFFFF
_ENCRYPTED = 0x1
_UTF8_NAME = 0x800

_BLOCK_BYTES = 1024**2


class Member(NamedTuple):
    """A ZIP member with its compression ``method``, data ``offset`` and compressed ``size``."""

    name: str
    method: int
    offset: int
    size: int


def list_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the central directory's members. A corrupt or encrypted file raises ``BadZipFile``."""
    directory = file.read_at(*_directory_range(file))
    offset = 0
    while offset < len(directory):
        (
            flags,
            method,
            compress_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _fields(_CENTRAL_HEADER, directory, offset)
        name_start = offset + _CENTRAL_HEADER[1].size
        extra_start = name_start + name_size
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise BadZipFile(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + extra_size]
        _, compress_size, header_offset = _resolve_zip64_values(
            [file_size, compress_size, header_offset], extra
        )
        # The local header has its own name and extra field, whose lengths may differ.
        fixed_size = _LOCAL_HEADER[1].size
        header_size = fixed_size + sum(
            _fields(_LOCAL_HEADER, file.read_at(fixed_size, header_offset))
        )
        yield Member(name, method, header_offset + header_size, compress_size)
        offset = extra_start + extra_size + comment_size


def read_member_blocks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream a member's content in blocks of bounded size, also decompressing ``.gz`` members."""
    blocks = (
        file.read_at(
            min(_BLOCK_BYTES, member.size - bytes_read), member.offset + bytes_read
        )
        for bytes_read in range(0, member.size, _BLOCK_BYTES)
    )
    if member.method == ZIP_DEFLATED:
        blocks = _decompress_blocks(blocks, -zlib.MAX_WBITS)
    elif member.method != ZIP_STORED:
        raise BadZipFile(
            f"{member.name} is packed by the unsupported method {member.method}"
        )
    return (
        _decompress_blocks(blocks, 16 + zlib.MAX_WBITS)
        if member.name.endswith(".gz")
        else blocks
    )


def _decompress_blocks(blocks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress a single stream or several concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for block in blocks:
        while block:
            yield decompressor.decompress(block, _BLOCK_BYTES)
            block = decompressor.unconsumed_tail
            if decompressor.eof:
                block = decompressor.unused_data
                decompressor = zlib.decompressobj(window_bits)
    yield decompressor.flush()


def _directory_range(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset, using the ZIP64 end record if present."""
    signature, layout = _END
    tail_size = min(file.size(), _ZIP64_LOCATOR[1].size + layout.size + _MAX_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature; the real end record ends exactly at EOF.
    end_pos = tail.rfind(signature, 0, max(len(tail) - layout.size + len(signature), 0))
    while end_pos >= 0 and end_pos + layout.size + _fields(_END, tail, end_pos)[
        2
    ] != len(tail):
        end_pos = tail.rfind(signature, 0, end_pos)
    if end_pos < 0:
        raise BadZipFile("no end of central directory")
    locator_pos = end_pos - _ZIP64_LOCATOR[1].size
    if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
        (zip64_end_offset,) = _fields(_ZIP64_LOCATOR, tail, locator_pos)
        return _fields(_ZIP64_END, file.read_at(_ZIP64_END[1].size, zip64_end_offset))
    return _fields(_END, tail, end_pos)[:2]


def _fields(
    record_format: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple:
    signature, layout = record_format
    if not data.startswith(signature, offset) or offset + layout.size > len(data):
        raise BadZipFile(f"expected a record that starts with {signature!r}")
    return layout.unpack_from(data, offset)[1:]


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace ``values`` that overflowed 32 bits with those from the ZIP64 extra field."""
    while _IN_ZIP64 in values:
        if len(extra) < 4:
            raise BadZipFile("a ZIP64 extra field is missing")
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_IN_ZIP64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _IN_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    return values
