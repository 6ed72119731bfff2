"""Serialise and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

LINE_END = b"\r\n"

_MAX_HEADER_LINE = 1 << 20
_READ_BYTES = 1 << 24
_CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,32}")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"(?im)^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$"
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class MalformedRecordError(ValueError):
    """Raised when a WARC record or HTTP message cannot be parsed."""


def serialise_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting headers whose value is None."""
    header_lines = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    header_text = "\r\n".join(
        ["WARC/1.1", *header_lines, f"Content-Length: {len(block)}", "", ""]
    )
    return b"".join([header_text.encode(), block, LINE_END, LINE_END])


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each WARC record, with header names lowercased."""
    while line := stream.readline(_MAX_HEADER_LINE):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedRecordError("A record doesn't start with its version")
        headers, name = {}, None
        while (line := stream.readline().decode(errors="replace")).strip():
            if line[0] in " \t" and name:
                headers[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                name = name.strip().lower()
                headers[name] = value.strip()
        length = headers.get("content-length", "")
        if not line or not _CONTENT_LENGTH_PATTERN.fullmatch(length):
            raise MalformedRecordError(
                "A record's header is cut short or has no length"
            )
        yield headers, _read_exactly(stream, int(length))


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read exactly ``size`` bytes, in chunks so a corrupt length can't cause a huge allocation."""
    chunks = []
    while size:
        chunks.append(stream.read(min(size, _READ_BYTES)))
        if not chunks[-1]:
            raise MalformedRecordError("A record's block is cut short")
        size -= len(chunks[-1])
    return b"".join(chunks)


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode ``payload`` with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP message body, stripping any chunk framing, chunk extensions and trailers."""
    header_end = _HEADER_END_PATTERN.search(message)
    if not header_end:
        raise MalformedRecordError("The HTTP headers don't end")
    if not _CHUNKED_ENCODING_PATTERN.search(message, 0, header_end.start()):
        return message[header_end.end() :]
    chunks, offset = [], header_end.end()
    while size_line := _CHUNK_SIZE_PATTERN.match(message, offset):
        start = size_line.end()
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        offset = start + size + len(LINE_END)
        if message[start + size : offset] != LINE_END:
            break
        chunks.append(message[start : start + size])
    raise MalformedRecordError("The chunks don't have their stated sizes")
