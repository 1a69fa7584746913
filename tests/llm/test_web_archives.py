"""Round-trip tests for ZIP-packaged web archives. All pages and corrupt files are synthetic."""

import gzip
import hashlib
import io
import json
import shutil
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from riskdesk.llm.warc_records import parse_records
from riskdesk.llm.web_archives import (
    describe_payloads,
    find_packages,
    read_index,
    read_packages,
    read_ranges,
    write_packages,
)
from riskdesk.llm.zip_directory import ArchiveError, list_members
from riskdesk.workspace import create_small_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import TextGenerator, add_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_LIKE_CONTENT = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nPK\x05\x06\0"


def make_external_warc_record(page_id):
    block = f"HTTP/1.1 200 OK\nServer: x\n\nbody {page_id}"
    return (
        f"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://example.com/{page_id}\r\n"
        f"Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: {len(block)}\r\n"
        f"\r\n{block}\r\n\r\n"
    ).encode()


def test_pages_round_trip_across_packages_and_splits(spark, folder):
    generator = TextGenerator()
    texts = [
        RECORD_LIKE_CONTENT,
        generator.text(400_000),
        *(generator.text(150) for _ in range(200)),
    ]
    rows = [
        (page_id, f"http://example.com/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    packages_df = write_packages(
        create_small_dataframe(spark, rows, PAGE_SCHEMA), folder, package_bytes=10_000
    )
    assert packages_df.count() > 12 and sum(
        row.records for row in packages_df.collect()
    ) == len(rows)
    records_df = read_packages(packages_df, split_bytes=1500)
    assert collect_sorted_rows(records_df, "page_id", "url", "payload") == [
        (*r[:2], r[2].encode()) for r in rows
    ]

    index_entry_df = read_index(packages_df).filter("url = 'http://example.com/77'")
    assert collect_sorted_rows(read_ranges(index_entry_df), "payload") == [
        (texts[77].encode(),)
    ]
    with zipfile.ZipFile(packages_df.first().package.removeprefix("file:")) as package:
        assert package.testzip() is None
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{digest}"


def test_revisit_records_and_edge_case_rows(spark, folder):
    large_html, small_html = "é" * 50, "x" * 99
    rows = [
        (5, "a", large_html),
        (3, "b\r\nWARC-Type: x", large_html),
        (3, None, large_html),
        (None, "", large_html),
    ]
    rows += [(6, "c", small_html), (7, "d", small_html), (8, "e", None), (9, "f", "")]
    pages_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, PAGE_SCHEMA), "payload", "digest"
    )
    records_df = read_packages(write_packages(pages_df, folder / "with space"))
    metadata_df = describe_payloads(records_df)
    assert collect_sorted_rows(
        metadata_df, "page_id", "payload_bytes", "record_type", "refers_to"
    ) == [
        (None, 100, "revisit", 3),
        *[(3, 100, "response", None)] * 2,
        (5, 100, "revisit", 3),
        *[
            (page_id, size, "response", None)
            for page_id, size in [(6, 99), (7, 99), (8, 0), (9, 0)]
        ],
    ]
    assert metadata_df.filter("NOT intact").isEmpty()
    assert collect_sorted_rows(records_df.filter("page_id = 5"), "payload") == [(b"",)]
    urls = collect_sorted_rows(records_df.filter("page_id = 3"), "url")
    assert urls == [("about:blank",), ("b%0D%0AWARC-Type:%20x",)]


def test_orphan_files_from_failed_task_attempts_are_ignored(spark, folder):
    packages_df = write_packages(
        create_small_dataframe(spark, [(1, "a", "b")], PAGE_SCHEMA), folder
    )
    package_path = Path(packages_df.first().package.removeprefix("file:"))
    shutil.copy(package_path, package_path.with_stem("first-attempt"))
    assert read_packages(packages_df).count() == 1


def test_empty_input_writes_no_packages(spark, folder):
    packages_df = write_packages(create_small_dataframe(spark, [], PAGE_SCHEMA), folder)
    assert (
        packages_df.isEmpty()
        and describe_payloads(read_packages(packages_df)).isEmpty()
    )


@pytest.mark.parametrize("zip64_from", [0, zipfile.ZIP64_LIMIT], ids=["ZIP64", "plain"])
def test_third_party_package_is_read_in_place(spark, tmp_path, monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    gzip_records = [
        gzip.compress(make_external_warc_record(page_id)) for page_id in range(3)
    ]
    entry = {
        "filename": "a.warc.gz",
        "offset": str(len(gzip_records[0])),
        "length": len(gzip_records[1]),
    }
    index = gzip.compress(b"!meta 0 {}\n") + gzip.compress(
        f"key 2025 {json.dumps(entry)}".encode()
    )
    path = tmp_path / "their crawl.wacz"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED)
        package.writestr("archive/a.warc.gz", b"".join(gzip_records))
        package.writestr("archive/ünindexed.warc", make_external_warc_record(3))
        package.comment = b"PK\x05\x06 is only a comment, however long it may go on"
    assert (b"PK\x06\x06" in path.read_bytes()) == (zip64_from == 0)

    packages_df = find_packages(spark, str(tmp_path))
    payloads = collect_sorted_rows(
        read_packages(packages_df, split_bytes=10), "payload"
    )
    assert payloads == [(f"body {page_id}".encode(),) for page_id in range(4)]
    assert collect_sorted_rows(read_ranges(read_index(packages_df)), "payload") == [
        (b"body 1",)
    ]


def test_corrupt_archives_raise_archive_error():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.writestr("archive/a.warc", make_external_warc_record(1))
    for corrupt_bytes in (b"", buffer.getvalue()[:-5], buffer.getvalue()[9:]):
        with pytest.raises(ArchiveError):
            list_members(pa.BufferReader(corrupt_bytes))
    for corrupt_bytes in (make_external_warc_record(1)[:-9], b"HTTP/1.1 200 OK\r\n"):
        with pytest.raises(ArchiveError):
            list(parse_records(io.BytesIO(corrupt_bytes)))
