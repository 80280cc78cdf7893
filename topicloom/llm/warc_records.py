"""WARC 1.1 records (ISO 28500), stored as separate gzip members to allow random access by offset and length."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_GZIP_WBITS = zlib.MAX_WBITS | 16
_READ_BYTES = 1 << 15
_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A parsed WARC record with lowercase header names."""

    headers: dict[str, str]
    block: bytes

    def http(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and payload of a response or revisit record."""
        raw_headers, _, payload = self.block.partition(_BLANK_LINE)
        return _parse_headers(raw_headers), payload


def serialize_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member, omitting headers whose value is None."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_text = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"])
    return zlib.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS
    )


def build_http_headers(payload_bytes: int) -> bytes:
    lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {payload_bytes}",
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def encode_header_uri(url: str | None) -> str | None:
    """Percent-encode spaces and control characters in a URL to prevent header injection."""
    return url and re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url)


def iter_records(stream: BinaryIO) -> Iterator[tuple[int, int, WarcRecord]]:
    """Yield (offset, compressed length, record), buffering one record at a time. Raise ValueError on corrupt input."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError(
                    f"the archive ends within the record at offset {offset}"
                )
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise ValueError(f"the record at offset {offset} is damaged") from error
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, _parse_record(b"".join(chunks))
        offset += length


def _parse_record(content: bytes) -> WarcRecord:
    raw_headers, _, body = content.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    if not raw_headers.startswith(b"WARC/") or headers.get("content-length") != str(
        len(body) - len(_BLANK_LINE)
    ):
        raise ValueError("a gzip member does not hold exactly one WARC record")
    return WarcRecord(headers, body[: -len(_BLANK_LINE)])


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    fields = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}
