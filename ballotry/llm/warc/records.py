"""Read and write WARC records. Each record is a separate gzip member, which allows random access by offset."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP = 31
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 15


class Record(NamedTuple):
    """A WARC record occupying ``length`` bytes at ``offset`` in its file. Header names are lowercased."""

    offset: int
    length: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialise and gzip a WARC record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return zlib.compress(
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]),
        level,
        _GZIP,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from the stream's current position, holding one in memory at a time. Raise on a corrupt record."""
    for offset, length, content in _read_gzip_members(stream):
        raw_headers, _, body = content.partition(_BLANK_LINE)
        headers = _parse_headers(raw_headers)
        content_length = int(headers.get("content-length", -1))
        if (
            not raw_headers.startswith(b"WARC/")
            or not 0 <= content_length <= len(body)
            or body[content_length:].strip()
        ):
            raise ValueError(
                f"The gzip member at offset {offset} is not exactly one WARC record"
            )
        raw_http_headers = b""
        payload = body[:content_length]
        if headers.get("content-type", "").startswith("application/http"):
            raw_http_headers, _, payload = payload.partition(_BLANK_LINE)
        yield Record(offset, length, headers, _parse_headers(raw_http_headers), payload)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    pairs = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _read_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    offset, buffer = stream.tell(), b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise EOFError(f"The record at offset {offset} is cut short")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length
