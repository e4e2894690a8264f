"""Parse and serialize WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"


class MalformedRecordError(ValueError):
    """Raised when input does not follow the format. The message describes the problem."""


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting header ``fields`` whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields, keyed by lowercase name, and block from a plain or gzipped file."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    try:
        for version_line in stream:
            if not version_line.strip():
                continue
            if not version_line.startswith(b"WARC/"):
                raise MalformedRecordError("no record starts here")
            fields = _parse_headers(
                b"\n".join(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
            )
            length = parse_int64(fields.get("content-length"))
            if length is None or not 0 <= length < 1 << 31:
                raise MalformedRecordError("record without a usable length")
            block = stream.read(length)
            if len(block) < length:
                raise MalformedRecordError("archive ends inside a record")
            yield fields, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise MalformedRecordError("broken compression") from error


def parse_int64(text: str | None) -> int | None:
    """Parse a numeric field, returning None if it is missing or not a signed 64-bit integer."""
    if (
        text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(1 << 63) <= int(text) < 1 << 63
    ):
        return int(text)
    return None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode ``payload`` with HTTP chunked transfer encoding."""
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP body, decoding chunked transfer encoding but not any content encoding."""
    header_end = _HEADER_END.search(message)
    if not header_end:
        raise MalformedRecordError("HTTP head without an end")
    transfer_encoding = _parse_headers(message[: header_end.start()]).get(
        "transfer-encoding", ""
    )
    if not transfer_encoding.lower().endswith("chunked"):
        return message[header_end.end() :]
    chunks, boundary = [], header_end
    while boundary and (chunk_header := _CHUNK_HEADER.match(message, boundary.end())):
        size = int(chunk_header[1], 16)
        if size == 0:
            return b"".join(chunks)
        end = min(chunk_header.end() + size, len(message))
        chunks.append(message[chunk_header.end() : end])
        boundary = _LINE_END.match(message, end)
    raise MalformedRecordError("broken chunk framing")


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines that start with whitespace."""
    lines = re.sub(r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\n"
    )
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip(" \t\r") for name, _, value in pairs}
