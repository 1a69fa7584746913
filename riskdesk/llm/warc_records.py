"""Serialization and parsing of WARC 1.1 records and their CDXJ index lines."""

import json
import re
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

from riskdesk.llm.zip_directory import ArchiveError

# The standard WARC profile for revisit records with an unchanged payload.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

# Maps each output column to its source WARC header.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "declared_digest": "warc-payload-digest",
}

_UNSAFE_URL_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f\s]")
_HOST_AND_PATH_PATTERN = re.compile(r"[a-z][a-z0-9+.-]*://(?:www\.)?([^/?#]*)/?([^#]*)")
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\b", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9a-fA-F]{1,12})[ \t]*(?:;[^\r\n]*)?\r?\n"
)


def encode_target_uri(url: str | None) -> str:
    """Percent-encode whitespace and control characters so that the URL is safe in a header."""
    return (
        _UNSAFE_URL_CHAR_PATTERN.sub(lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def encode_record(page: Mapping, date: datetime) -> bytes:
    """Encode a response record, or a revisit with no payload if ``refers_to_record`` is set."""
    is_revisit = page["refers_to_record"] is not None
    block = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
    block += b"" if is_revisit else page["payload"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": f"{date:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Refers-To": page["refers_to_record"],
        "WARC-Profile": _REVISIT_PROFILE_URI if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{fields}\r\n".encode() + block + b"\r\n\r\n"


def format_index_line(
    page: Mapping, date: datetime, filename: str, offset: int, length: int
) -> str:
    """Format a record's CDXJ line: SURT-style URL key, timestamp, and JSON with its location."""
    url = encode_target_uri(page["url"])
    key = url.lower()
    if parts := _HOST_AND_PATH_PATTERN.match(key):
        key = f"{','.join(reversed(parts[1].split('.')))})/{parts[2]}"
    fields = {
        "url": url,
        "mime": "text/html" if page["refers_to_record"] is None else "warc/revisit",
        "status": 200,
        "digest": f"sha256:{page['digest']}",
        "filename": filename,
        "offset": offset,
        "length": length,
    }
    return f"{key} {date:%Y%m%d%H%M%S} {json.dumps(fields)}\n"


def parse_index_line(line: bytes) -> dict | None:
    """Parse the JSON fields of a CDXJ line; return None for blank lines and file headers."""
    if not line.strip() or line.startswith((b"!", b"@")):
        return None
    try:
        return json.loads(line.split(b" ", 2)[-1])
    except ValueError as error:
        raise ArchiveError(f"the index line {line[:60]!r} is not CDXJ") from error


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield each record's ``HEADER_COLUMNS`` and ``payload``, with HTTP headers stripped."""
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ArchiveError(
                f"a record should start with WARC/, not with {version_line[:20]!r}"
            )
        headers = _parse_headers(stream)
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ArchiveError(f"record {headers.get('warc-record-id')} is cut off")
        if headers.get("content-type", "").startswith("application/http"):
            block = http_payload(block)
        columns = {name: headers.get(field) for name, field in HEADER_COLUMNS.items()}
        yield columns | {"payload": block}


def http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, decoding any chunked transfer encoding.

    Some crawlers dechunk the body but keep the header, so a body that is not a complete
    sequence of chunks is returned unchanged. Content encodings are not decoded.
    """
    head, *rest = _BLANK_LINE_PATTERN.split(message, maxsplit=1)
    body, chunks, offset = b"".join(rest), [], 0
    if _CHUNKED_ENCODING_PATTERN.search(head):
        while size_line := _CHUNK_SIZE_PATTERN.match(body, offset):
            if not (size := int(size_line[1], 16)):
                return b"".join(chunks)
            offset = size_line.end() + size
            chunks.append(body[size_line.end() : offset])
    return body


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    return headers
