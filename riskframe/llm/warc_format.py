"""Serialize and parse WARC 1.1 records and the HTTP messages they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

_CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_HEADER = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_MAX_CELL_BYTES = (1 << 31) - 1


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record from its header fields and content block, adding ``Content-Length``."""
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header.encode(),
        len(block),
        block,
    )


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield ``(fields, block)`` for each record in a plain or gzipped file, with field names lowercased.

    The block is None for a corrupt record. Parsing then resumes at the next record, unless the gzip stream itself is
    corrupt.
    """
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    fields, is_resyncing = {}, False
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                while line := stream.readline().strip():
                    name, _, value = line.decode(errors="replace").partition(":")
                    fields[name.lower()] = value.strip()
                block = _read_block(stream, fields.get("content-length", ""))
                yield fields, block
                fields, is_resyncing = {}, block is None
            elif line.strip() and not is_resyncing:
                yield {}, None
                is_resyncing = True
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield fields, None


def _read_block(stream: io.BufferedIOBase, length: str) -> bytes | None:
    if not re.fullmatch("[0-9]{1,10}", length) or int(length) > _MAX_CELL_BYTES:
        return None
    block = stream.read(int(length))
    return (
        block if len(block) == int(length) and not stream.readline().strip() else None
    )


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0"
        + 2 * _CRLF
    )


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the body of an HTTP message with any chunked encoding removed, or None if the framing is malformed.

    Revisit records have an empty body.
    """
    if not (header_end := _BLANK_LINE.search(message)):
        return None
    if header_end.end() == len(message) or not _CHUNKED_ENCODING_HEADER.search(
        message, 0, header_end.start()
    ):
        return message[header_end.end() :]
    chunks, separator = [], header_end
    while separator and (chunk_header := _CHUNK_HEADER.match(message, separator.end())):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        chunks.append(message[chunk_header.end() : chunk_header.end() + size])
        separator = _LINE_END.match(
            message, min(chunk_header.end() + size, len(message))
        )
    return None
