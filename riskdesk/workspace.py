"""Utilities for folders and intermediate tables on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskdesk.session import is_local

# Write the ``_SUCCESS`` marker even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Parquet v2 uses delta encoding, which suits ascending ids, offsets and timestamps.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}

# File systems with atomic directory renames; object stores copy each file instead.
_ATOMIC_SCHEMES = ("file", "hdfs", "viewfs")

# Scratch folders created within the innermost ``scratch_scope`` block.
_scoped_scratch_folders: ContextVar[list[Folder]] = ContextVar("short_lived")


@dataclass(frozen=True)
class Folder:
    """A path on any file system that Spark can read."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def _hadoop(self):
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength()

    def state(self) -> tuple[int, int]:
        """Return the size and modification time; adding a file changes at least one of them."""
        fs, path = self._hadoop()
        status = fs.getFileStatus(path)
        return (
            status.getLen() if status.isFile() else self.size()
        ), status.getModificationTime()

    def full_path(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toString()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None on HDFS or an object store."""
        scheme, _, path = self.full_path().partition(":")
        return path if scheme == "file" else None

    def entries(self) -> list[Folder]:
        """Return the folder's entries sorted by name, or an empty list if it does not exist."""
        fs, path = self._hadoop()
        statuses = fs.listStatus(path) if fs.exists(path) else []
        return [
            self / name
            for name in sorted(status.getPath().getName() for status in statuses)
        ]

    def new_entry(self, prefix: str) -> Folder:
        """Return a unique child path named with ``prefix`` and a random suffix."""
        return self / f"{prefix}-{uuid.uuid4().hex[:16]}"

    def create(self) -> Folder:
        fs, path = self._hadoop()
        if not fs.mkdirs(path):
            raise OSError(f"could not create {self.path}")
        return self

    def move_to(self, target: Folder) -> None:
        fs, path = self._hadoop()
        if not fs.rename(path, target._hadoop()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def moves_atomically(self) -> bool:
        return self.full_path().partition(":")[0] in _ATOMIC_SCHEMES

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths the caller created in this run."""
        fs, path = self._hadoop()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    def read_bytes(self) -> bytes:
        fs, path = self._hadoop()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Atomically create a small file at this path by writing and renaming a temporary file."""
        temp_file = Folder(self.spark, self.path.rpartition("/")[0]).new_entry("_draft")
        fs, path = temp_file._hadoop()
        with closing(fs.create(path)) as stream:
            stream.write(bytearray(content))
        temp_file.move_to(self)

    def write_new(
        self, prefix: str, writer: DataFrameWriter, compact: bool = True
    ) -> Folder:
        """Write Parquet to a new subfolder using the compact options or the session defaults."""
        target = self.new_entry(prefix)
        writer.options(
            **SUCCESS_MARKER_OPTIONS, **(COMPACT_PARQUET_OPTIONS if compact else {})
        ).parquet(target.path)
        return target

    def mark_complete(self) -> None:
        (self / "_SUCCESS").write_bytes(b"")

    def is_complete(self) -> bool:
        """Return whether the folder has a ``_SUCCESS`` marker from a completed write."""
        return (self / "_SUCCESS").exists()

    def complete_writes(self) -> list[Folder]:
        return [entry for entry in self.entries() if entry.is_complete()]

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Folder:
        """Create a scratch folder under the shared folder, to be deleted on application exit."""
        folder = get_shared_folder(spark).new_entry(prefix).create()
        fs, path = folder._hadoop()
        fs.deleteOnExit(path)
        _scoped_scratch_folders.get([]).append(folder)
        return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders created within this context and delete them on exit."""
    created_folders: list[Folder] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder configured by ``spark.checkpoint.dir``.

    A checkpoint directory is required except in local mode, which falls back to a temporary one.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskdesk-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def get_job_folder(spark: SparkSession, output: str | None) -> Folder:
    """Return the folder for a job's tables and checkpoints: ``output`` or a new scratch folder."""
    return Folder(spark, output) if output else Folder.scratch(spark, "job")


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, and later scans benefit from column
    pruning. ``compact`` is worthwhile for large tables of ids and timestamps.
    """
    spark = rows.sparkSession
    path = (Folder.scratch(spark, "step") / "rows").path
    rows.write.options(**(COMPACT_PARQUET_OPTIONS if compact else {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, raising any error only after all finish."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def to_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it does not require a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)
