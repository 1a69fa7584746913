"""Write WACZ web archives (ZIP packages of WARC files and indexes) and read them in place.

A package's WARC members are stored, not deflated, and each record in them is a separate gzip
member. The ZIP directory and the index therefore give every record's offset in the package, so
tasks can use range reads to fetch one record, or a split of a package of any size, without
extracting anything.

Tasks open packages through PyArrow, so they must be on a mounted filesystem, HDFS, S3, GCS
or Azure.
"""

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskdesk.llm.frames import lookup
from riskdesk.llm.warc_records import (
    HEADER_COLUMNS,
    encode_record,
    format_index_line,
    parse_index_line,
    parse_records,
)
from riskdesk.llm.zip_directory import (
    STORED,
    ArchiveError,
    ZipMember,
    list_members,
    read_lines,
)
from riskdesk.workspace import Folder, materialize

_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_WARC_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 4 << 20

_TEXT, _LONG = pa.string(), pa.int64()
_PACKAGE_SCHEMA = pa.schema({"package": _TEXT, "records": _LONG})
_RANGE_SCHEMA = pa.schema({"package": _TEXT, "offset": _LONG, "length": _LONG})
_INDEX_SCHEMA = pa.schema(
    [*_RANGE_SCHEMA, ("url", _TEXT), ("mime", _TEXT), ("digest", _TEXT)]
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(HEADER_COLUMNS, _TEXT) | {"payload": pa.binary()}
)


def write_packages(
    pages_df: DataFrame,
    folder: Folder,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    package_bytes: int = 256 << 20,
    compression_level: int = 3,
) -> DataFrame:
    """Archive (page_id, url, html) rows in a new folder and return a (package, records) manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response record and the others as revisit records. Rows that repeat that id are
    also responses, as are duplicates whose ids are all null. Null html is written as an empty
    payload, and a null URL as ``about:blank``.

    The manifest is saved to ``<folder>/manifest``. It lists only packages from successful task
    attempts, so orphan files left by a lost executor are never read.
    """
    date = (captured_at or datetime.now(UTC)).astimezone(UTC)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.sha2(payload, 256).alias("digest")
    hashed_df = pages_df.select("page_id", "url", payload.alias("payload"), digest)
    originals_df = (
        hashed_df.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("page_id"), F.count("*").alias("pages"))
        .where((F.col("pages") > 1) & F.isnotnull("page_id"))
    )
    original_id = F.col("original.page_id")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(F.col("page_id"))
    joined_df = lookup(
        hashed_df,
        F.col("digest"),
        materialize(originals_df),
        "original",
        salt_by="page_id",
    )
    records_df = joined_df.select(
        *hashed_df.columns,
        _record_id(F.col("page_id")).alias("record_id"),
        F.when(is_revisit, _record_id(original_id)).alias("refers_to_record"),
    )
    output_dir = (folder / "packages").create().full_path()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches)
        for first_row in rows:
            path = f"{output_dir}/{uuid.uuid4().hex}.wacz"
            pending_rows = chain([first_row], rows)
            record_count = _write_package(
                path, pending_rows, date, package_bytes, compression_level
            )
            yield pa.record_batch([[path], [record_count]], _PACKAGE_SCHEMA)

    schema = from_arrow_schema(_PACKAGE_SCHEMA)
    manifest_path = (folder / "manifest").path
    records_df.mapInArrow(write_partition, schema).write.parquet(manifest_path)
    return pages_df.sparkSession.read.schema(schema).parquet(manifest_path)


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list ``package`` paths in a folder with no manifest, e.g. from another tool."""
    reader = spark.read.options(
        pathGlobFilter="*.{wacz,zip}", recursiveFileLookup="true"
    )
    return (
        reader.format("binaryFile").load(folder).select(F.col("path").alias("package"))
    )


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return each indexed record's package, offset in that package, length, url, mime and digest.

    Filter the result and pass it to ``read_ranges`` to fetch a subset of the records.
    """

    def read_entries(row: dict) -> Iterator[dict]:
        with _open(row["package"]) as file:
            for entry in _iter_index_entries(file, list_members(file)):
                yield entry | row

    return _flat_map(
        _repartition_for_parallelism(packages_df.select("package")),
        read_entries,
        _INDEX_SCHEMA,
    )


def read_packages(packages_df: DataFrame, *, split_bytes: int = 16 << 20) -> DataFrame:
    """Read all records from the packages, with the same output schema as ``read_ranges``.

    WARC members are divided at indexed record boundaries into splits of about ``split_bytes``.
    Records missing from the index are also read, and a member without an index is one split.
    """

    def plan_splits(row: dict) -> Iterator[dict]:
        with _open(row["package"]) as file:
            members = list_members(file)
            entries = _iter_index_entries(file, members)
            boundaries = {
                entry["offset"] // split_bytes: entry["offset"] for entry in entries
            }
            for member in _get_warc_members(members).values():
                start, end = member.start, member.start + member.length
                member_boundaries = sorted(
                    pos for pos in boundaries.values() if start < pos < end
                )
                for offset, next_offset in pairwise(
                    [start, *member_boundaries[:-1], end]
                ):
                    yield row | {"offset": offset, "length": next_offset - offset}

    ranges_df = _flat_map(
        _repartition_for_parallelism(packages_df.select("package")),
        plan_splits,
        _RANGE_SCHEMA,
    )
    return read_ranges(_repartition_for_parallelism(ranges_df))


def read_ranges(ranges_df: DataFrame) -> DataFrame:
    """Read records from (package, offset, length) ranges, which must align with record boundaries.

    The columns are record_type, record_id, refers_to_record, page_id, url, date, declared_digest
    and payload; a missing header is null. A corrupt package fails with ``ArchiveError``.
    """

    def read_records(row: dict) -> Iterator[dict]:
        with _open(row["package"]) as file:
            stream = file.get_stream(row["offset"], row["length"])
            if row["length"] and file.read_at(2, row["offset"]) == _GZIP_MAGIC:
                stream = pa.CompressedInputStream(stream, "gzip")
            yield from parse_records(io.BufferedReader(stream, 1 << 18))

    records_df = _flat_map(
        ranges_df.select(*_RANGE_SCHEMA.names), read_records, _RECORD_SCHEMA
    )
    casts = {
        "page_id": F.col("page_id").try_cast("long"),
        "date": F.try_to_timestamp("date"),
    }
    return records_df.withColumns(casts)


def describe_payloads(records_df: DataFrame) -> DataFrame:
    """Return payload metadata and a digest check for each response and revisit record.

    The columns are page_id, payload_bytes, payload_digest, record_type, refers_to and intact.
    Size and SHA-256 are computed from the stored bytes. A revisit takes them from the response
    for page ``refers_to``; they are null if that response is not in the input. ``intact`` is
    true when the computed digest matches the record's declared digest.
    """
    is_response = F.col("record_type") == "response"
    metadata_df = materialize(
        records_df.where(F.col("record_type").isin("response", "revisit"))
        .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
        .withColumn("payload_digest", F.sha2("payload", 256))
        .drop("payload", "url", "date")
    )
    referenced_ids_df = (
        metadata_df.select(F.col("refers_to_record").alias("record_id"))
        .dropna()
        .distinct()
    )
    originals_df = materialize(
        metadata_df.where(is_response)
        .join(referenced_ids_df, "record_id", "left_semi")
        .select("record_id", "page_id", "payload_bytes", "payload_digest")
        .dropDuplicates(["record_id"])
    )
    join_key = F.col("refers_to_record")
    resolved_df = lookup(
        metadata_df, join_key, originals_df, "response", salt_by="record_id"
    )
    size, digest = (
        F.when(is_response, F.col(name)).otherwise(F.col("response")[name]).alias(name)
        for name in ("payload_bytes", "payload_digest")
    )
    is_intact = F.col("declared_digest").eqNullSafe(F.concat(F.lit("sha256:"), digest))
    refers_to = F.col("response.page_id").alias("refers_to")
    return resolved_df.select(
        "page_id", size, digest, "record_type", refers_to, is_intact.alias("intact")
    )


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID from the page id and the payload digest."""
    md5_hex = F.md5(F.concat_ws(" ", page_id, "digest"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop-style path to a PyArrow filesystem and path."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _open(path: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(path)
    return filesystem.open_input_file(path)


def _write_package(
    path: str,
    pages: Iterator[dict],
    date: datetime,
    package_bytes: int,
    compression_level: int,
) -> int:
    """Stream pages into one package until it reaches ``package_bytes``; return the record count."""
    filesystem, path = _resolve_filesystem(path)
    filename = posixpath.basename(_WARC_MEMBER)
    index_lines = []
    warc_size = 0
    index_size = 0
    digest = hashlib.sha256()
    with filesystem.open_output_stream(path) as sink, zipfile.ZipFile(
        sink, "w"
    ) as package:
        with package.open(_WARC_MEMBER, "w", force_zip64=True) as archive:
            for page in pages:
                record = gzip.compress(
                    encode_record(page, date), compression_level, mtime=0
                )
                index_lines.append(
                    format_index_line(page, date, filename, warc_size, len(record))
                )
                warc_size, index_size = warc_size + archive.write(
                    record
                ), index_size + len(index_lines[-1])
                digest.update(record)
                if warc_size + index_size >= package_bytes:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr(_INDEX_MEMBER, index)
        contents = (_WARC_MEMBER, warc_size, digest), (
            _INDEX_MEMBER,
            len(index),
            hashlib.sha256(index),
        )
        package.writestr("datapackage.json", _build_datapackage_json(contents))
    return len(index_lines)


def _build_datapackage_json(contents: Iterable[tuple]) -> str:
    resources = [
        {
            "name": posixpath.basename(path),
            "path": path,
            "bytes": size,
            "hash": f"sha256:{digest.hexdigest()}",
        }
        for path, size, digest in contents
    ]
    return json.dumps(
        {"profile": "data-package", "wacz_version": "1.1.1", "resources": resources}
    )


def _get_warc_members(members: list[ZipMember]) -> dict[str, ZipMember]:
    """Return the WARC members, keyed by their path in the package."""
    warc_members = {
        member.name: member
        for member in members
        if member.name.endswith(_WARC_SUFFIXES)
    }
    for member in warc_members.values():
        if member.method != STORED:
            raise ArchiveError(
                f"{member.name} is deflated, so its records cannot be reached"
            )
    return warc_members


def _iter_index_entries(
    file: pa.NativeFile, members: list[ZipMember]
) -> Iterator[dict]:
    """Yield the entries of all indexes, with offsets relative to the start of the package."""
    warc_members = _get_warc_members(members)
    warc_members |= {
        posixpath.basename(name): member for name, member in warc_members.items()
    }
    for index in (
        member for member in members if member.name.endswith(_INDEX_SUFFIXES)
    ):
        entries = map(parse_index_line, read_lines(file, index))
        for entry in filter(None, entries):
            member = warc_members.get(entry["filename"])
            offset = int(entry["offset"])
            length = int(entry["length"])
            if member is None or not 0 <= offset <= offset + length <= member.length:
                raise ArchiveError(
                    f"{index.name} points outside of {entry['filename']}"
                )
            yield entry | {"offset": member.start + offset, "length": length}


def _repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Spread rows that are expensive to process across partitions; AQE would coalesce them."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _flat_map(
    df: DataFrame, expand_row: Callable[[dict], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Flat-map ``expand_row`` over the rows, emitting Arrow batches of bounded size."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in chain.from_iterable(map(expand_row, _iter_rows(batches))):
            buffer.append(row)
            buffer_bytes += 512 + len(row.get("payload", b""))
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))
