"""Read and write the records of a WARC file (ISO 28500), either uncompressed or with one gzip member per record.

A record's header is parsed first, and its block is decoded lazily. In an uncompressed file, the reader seeks past
unread blocks. It can also seek in a compressed file if the member stores its length in the ``sl`` extra field, as
members written by this module do; otherwise the block is decompressed in small chunks and discarded.
"""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO, NamedTuple

COMPRESSION_LEVEL = 4

_CHUNK_BYTES = 4_096
_SCAN_BYTES = 256 << 10
_MAX_LINE_BYTES = 16 << 20
# Maximum size of a stored (uncompressed) deflate block.
_STORED_BLOCK_BYTES = 65_535
# Gzip header: magic number, deflate, FEXTRA flag, no mtime, unknown OS; then one 8-byte extra field, "sl".
_MEMBER_START = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_MEMBER_HEADER_BYTES = len(_MEMBER_START) + 8


class Record(NamedTuple):
    """A record's offset and header, with lowercase names. ``read_block`` is valid until the next record is read."""

    offset: int
    header: dict[str, str]
    read_block: Callable[[], bytes]


def encode_record(
    header: Mapping[str, str | None], block: bytes, compress: bool = True
) -> bytes:
    """Serialize a record. Null fields are omitted, and line breaks within a field are percent-encoded."""
    fields = {**header, "Content-Length": str(len(block))}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    text = "".join(
        line.replace("\r", "%0D").replace("\n", "%0A") + "\r\n"
        for line in ["WARC/1.1", *lines, ""]
    )
    record = text.encode() + block + b"\r\n\r\n"
    if not compress:
        return record
    compressed = zlib.compress(record, COMPRESSION_LEVEL, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    member_size = _MEMBER_HEADER_BYTES + len(compressed) + len(trailer)
    return (
        _MEMBER_START
        + struct.pack("<II", member_size, len(record))
        + compressed
        + trailer
    )


def read_records(
    file: io.BufferedReader, start: int = 0, end: int | None = None
) -> Iterator[Record]:
    """Yield the records of a seekable file. Raises ``ValueError`` on reaching truncated or invalid WARC data.

    Given a byte range, only gzip members that start within it are read, so adjacent ranges yield each record exactly
    once regardless of the split point. An uncompressed file has no reliable boundary marker and is not splittable:
    the range starting at 0 reads all of it.
    """
    file_size = file.seek(0, io.SEEK_END)
    end = file_size if end is None else min(end, file_size)
    file.seek(0)
    if file.peek(2).startswith(_MEMBER_START[:2]):
        first_offset = _find_next_member(file, start, end, file_size) if start else 0
        if first_offset < end:
            yield from _read_compressed_records(
                file,
                first_offset,
                _find_next_member(file, end, file_size, file_size),
                file_size,
            )
    elif start == 0:
        yield from _read_uncompressed_records(file, file_size)


def parse_http_message(block: bytes) -> tuple[int | None, bytes]:
    """Return an HTTP message's status code (``None`` for a request) and body, decoding chunked transfer encoding."""
    head, _, body = block.partition(b"\r\n\r\n")
    first_line, *fields = head.lower().split(b"\r\n")
    code = first_line.partition(b" ")[2][:3]
    is_chunked = any(
        field.startswith(b"transfer-encoding:") and b"chunked" in field
        for field in fields
    )
    return int(code) if code.isdigit() else None, (
        _decode_chunked_body(body) if is_chunked else body
    )


class _Header(NamedTuple):
    fields: dict[str, str]
    size: int


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_CHUNK_BYTES)
            try:
                decompressed = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise ValueError(f"A gzip member is damaged: {error}") from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not decompressed:
                raise ValueError("The file ends within a gzip member")
        buffer[: len(decompressed)] = decompressed
        self._position += len(decompressed)
        return len(decompressed)


def _read_uncompressed_records(
    file: io.BufferedReader, file_size: int
) -> Iterator[Record]:
    while (header := _read_header(file)) is not None:
        block_start, length = file.tell(), int(header.fields["content-length"])
        yield Record(
            block_start - header.size,
            header.fields,
            lambda length=length: _read_exactly(file, length),
        )
        _seek_within(file, block_start + length, file_size)


def _read_compressed_records(
    file: io.BufferedReader, start: int, end: int, file_size: int
) -> Iterator[Record]:
    file.seek(start)
    while (offset := file.tell()) < end:
        gzip_header = file.read(_MEMBER_HEADER_BYTES).ljust(_MEMBER_HEADER_BYTES)
        has_length_field = (
            gzip_header[3] & _MEMBER_START[3]
            and gzip_header[12:16] == _MEMBER_START[12:]
        )
        member_size = (
            int.from_bytes(gzip_header[16:20], "little") if has_length_field else 0
        )
        file.seek(offset)
        member = io.BufferedReader(_GzipMemberReader(file), 1_024)
        while (header := _read_header(member)) is not None:
            block_start, length = member.tell(), int(header.fields["content-length"])
            yield Record(
                offset,
                header.fields,
                lambda member=member, length=length: _read_exactly(member, length),
            )
            if member_size and member.tell() == block_start:
                _seek_within(file, offset + member_size, file_size)
                break
            while (remaining := block_start + length - member.tell()) > 0:
                _read_exactly(member, min(remaining, 16 * _CHUNK_BYTES))
    if offset != end:
        raise ValueError(
            f"A gzip member runs across what seems to be the start of another, at byte {end}"
        )


def _find_next_member(
    file: io.BufferedReader, start: int, end: int, file_size: int
) -> int:
    """Return the offset of the first gzip member starting in ``[start, end)``, or ``end`` if there is none.

    An archive nested in a payload may be stored verbatim and look like a real member, but only until the end of its
    deflate block. An offset is therefore accepted only if valid members continue for more than a block, or until EOF.
    """
    scanned_to = start
    for chunk_start in range(start, end, _SCAN_BYTES):
        file.seek(chunk_start)
        for magic in re.finditer(
            _MEMBER_START[:3], file.read(min(_SCAN_BYTES, end - chunk_start) + 2)
        ):
            offset = chunk_start + magic.start()
            target_offset = min(offset + _STORED_BLOCK_BYTES + 1, file_size)
            if (
                offset >= scanned_to
                and (scanned_to := _scan_valid_members(file, offset, target_offset))
                >= target_offset
            ):
                return offset
    return end


def _scan_valid_members(
    file: io.BufferedReader, offset: int, target_offset: int
) -> int:
    """Scan valid WARC gzip members from ``offset``, stopping at or past ``target_offset``, and return where they end."""
    file.seek(offset)
    with suppress(ValueError):
        while (
            offset < target_offset
            and (member := io.BufferedReader(_GzipMemberReader(file), 1_024)).read(5)
            == b"WARC/"
        ):
            while member.read(16 * _CHUNK_BYTES):
                continue
            offset = file.tell()
    return offset


def _read_header(stream: BinaryIO) -> _Header | None:
    while (line := stream.readline(_MAX_LINE_BYTES)) in (b"\r\n", b"\n"):
        continue
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"A record begins with {line[:20]!r}")
    start = stream.tell() - len(line)
    fields = {}
    name = ""
    while (line := stream.readline(_MAX_LINE_BYTES)) not in (b"\r\n", b"\n"):
        if not line.endswith(b"\n"):
            raise ValueError("The file ends within a record's header")
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("A record has no valid Content-Length")
    return _Header(fields, stream.tell() - start)


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    content = stream.read(length)
    if len(content) < length:
        raise ValueError("The file ends within a record")
    return content


def _seek_within(file: BinaryIO, position: int, file_size: int) -> None:
    if position > file_size:
        raise ValueError("The file ends within a record")
    file.seek(position)


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body. Return it unchanged if parsing fails, as some crawlers decode it but keep the header."""
    stream, chunks = io.BytesIO(body), []
    try:
        while length := int(stream.readline().partition(b";")[0], 16):
            chunks.append(_read_exactly(stream, length))
            stream.readline()
    except (ValueError, OverflowError):
        return body
    return b"".join(chunks)
