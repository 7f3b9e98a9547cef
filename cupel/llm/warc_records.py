"""Encoding and parsing of WARC 1.1 records (ISO 28500), either uncompressed or as one gzip member per record.

Members are written with the ``sl`` extra field, which stores their compressed length. This lets a reader seek past
an unwanted record after decompressing little more than its header.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with no timestamp and one 8-byte extra field, "sl". The compressed and uncompressed lengths follow.
_MEMBER_START = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + b"\x0c\0sl\x08\0"
_MEMBER_HEADER_BYTES = len(_MEMBER_START) + 8
_READ_CHUNK_BYTES = 1024


class WarcError(ValueError):
    """Raised when an archive is truncated or does not consist of valid WARC records."""


def encode_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize one record. Line breaks in header values are replaced with spaces to prevent header injection."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    header_text = "".join(
        line.replace("\r", " ").replace("\n", " ") + "\r\n" for line in lines
    )
    record = b"".join((header_text.encode(), b"\r\n", block, b"\r\n\r\n"))
    if not compress:
        return record
    body = zlib.compress(record, wbits=-15) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        _MEMBER_START
        + struct.pack("<II", _MEMBER_HEADER_BYTES + len(body), len(record))
        + body
    )


class Block:
    """Lazy reader for the content block of the current record."""

    def __init__(self, stream: BinaryIO, length: int) -> None:
        self._stream, self.unread = stream, length

    def read(self, size: int | None = None) -> bytes:
        """Read up to ``size`` bytes from the block, or all remaining bytes by default."""
        size = self.unread if size is None else min(size, self.unread)
        content = self._stream.read(size)
        if len(content) < size:
            raise WarcError("A record is shorter than its Content-Length")
        self.unread -= size
        return content

    def skip(self) -> None:
        """Skip the rest of the block."""
        if self._stream.seekable() and self.unread:
            self._stream.seek(self.unread - 1, io.SEEK_CUR)
            self.unread = 1
        while self.unread:
            self.read(1 << 20)


def scan_records(
    file: io.BufferedReader, start: int, end: int
) -> Iterator[tuple[int, dict[str, str], Block]]:
    """Yield the offset, headers (keyed by lowercase name) and block of each record that starts in the byte range.

    ``start`` must be the offset of a record or a gzip member. Records in the same member share its offset.
    """
    file.seek(start)
    while (offset := file.tell()) < end:
        prefix = file.read(_MEMBER_HEADER_BYTES)
        file.seek(offset)
        if not prefix.startswith(_GZIP_MAGIC):
            if not (record := _read_next_record(file)):
                return
            yield offset, *record
            record[1].skip()
            while file.peek(1)[:1] in (b"\r", b"\n"):
                file.read(1)
            continue
        member = io.BufferedReader(_GzipMember(file), _READ_CHUNK_BYTES)
        length = _parse_member_length(prefix)
        while record := _read_next_record(member):
            yield offset, *record
            if length and record[1].unread:
                file.seek(offset)
                Block(file, length).skip()
                break
            record[1].skip()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its header section, including the terminating blank line, and its raw body."""
    header_ends = [
        index + len(sep)
        for sep in (b"\r\n\r\n", b"\n\n")
        if (index := block.find(sep)) >= 0
    ]
    end = min(header_ends, default=len(block))
    return block[:end], block[end:]


def _parse_member_length(header: bytes) -> int | None:
    has_sl_field = (
        len(header) == _MEMBER_HEADER_BYTES
        and header[3] & 4
        and header[12:16] == b"sl\x08\0"
    )
    return (
        struct.unpack_from("<I", header, len(_MEMBER_START))[0]
        if has_sl_field
        else None
    )


def _read_next_record(stream: BinaryIO) -> tuple[dict[str, str], Block] | None:
    while (line := stream.readline(_READ_CHUNK_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise WarcError(f"A record starts with {line[:20]!r}")
    headers: dict[str, str] = {}
    name = ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise WarcError("A record has no valid Content-Length")
    return headers, Block(stream, int(headers["content-length"]))


class _GzipMember(io.RawIOBase):
    """Stream that lazily decompresses one gzip member. At EOF, the file is positioned just after the member."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, content = self._inflater, b""
        while not content and not inflater.eof:
            compressed = inflater.unconsumed_tail or self._file.read(len(buffer))
            try:
                content = inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise WarcError(f"A gzip member is damaged: {error}") from error
            if inflater.eof:
                self._file.seek(-len(inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not content:
                raise WarcError("A gzip member is cut off")
        buffer[: len(content)] = content
        return len(content)
