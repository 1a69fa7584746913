"""Tests for parsing third-party WARC records, using synthetic valid and malformed messages."""

import io

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskdesk.llm.warc_records import http_payload, parse_index_line, parse_records
from riskdesk.llm.zip_directory import ArchiveError

CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"


@given(st.lists(st.binary(min_size=1, max_size=40), max_size=5))
def test_chunked_payload_is_decoded(chunks):
    body = b"".join(
        b"%x;note\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )
    warc_header = (
        b"WARC/1.0\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n"
    )
    (record,) = parse_records(
        io.BytesIO(
            warc_header % len(CHUNKED_RESPONSE_HEADERS + body)
            + CHUNKED_RESPONSE_HEADERS
            + body
        )
    )
    assert record["payload"] == b"".join(chunks)


@pytest.mark.parametrize("body", [b"", b"<p>joined already</p>", b"ff\r\ncut off"])
def test_body_with_invalid_chunked_encoding_is_returned_unchanged(body):
    assert http_payload(CHUNKED_RESPONSE_HEADERS + body) == body


def test_body_without_chunked_header_is_returned_unchanged():
    body = b"1\r\na\r\n0\r\n\r\nTransfer-Encoding: chunked"
    assert http_payload(b"HTTP/1.1 200 OK\r\n\r\n" + body) == body


def test_malformed_index_line_raises_archive_error():
    with pytest.raises(ArchiveError, match="not CDXJ"):
        parse_index_line(b'org,example)/ 20250101000000 {"url": ')
