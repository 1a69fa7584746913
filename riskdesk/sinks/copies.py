"""An incrementally refreshed copy of ``needs``, bucketed for lookups by id."""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskdesk import schemas
from riskdesk.operators.records import build_id_range_filter
from riskdesk.operators.skew import (
    sample_range_boundaries,
    find_hot_keys,
    get_salt_bucket_count,
)
from riskdesk.sources.tables import StoredFile, TableReader, total_size
from riskdesk.workspace import (
    COMPACT_PARQUET_OPTIONS,
    SUCCESS_MARKER_OPTIONS,
    Folder,
    create_small_dataframe,
)

_MANIFEST_FILE = "_contents.json"
_PARTS_PER_MERGE = 8


@dataclass(frozen=True)
class _Part:
    """The records from a subset of the source files, with their minimum and maximum id."""

    folder: Folder
    files: frozenset[StoredFile]
    span: tuple[int | None, int | None]
    records: DataFrame


def _select_parts_to_compact(
    parts: list[_Part], files: frozenset[StoredFile]
) -> list[_Part]:
    max_size = 2 * total_size(files)
    return [part for part in parts if total_size(part.files) <= max_size]


class BucketedRecordCopy:
    """Records bucketed and sorted by id, so that a lookup shuffles only the request side.

    The copy consists of parts, each built from a subset of the source files. New files become a new
    part. Parts are compacted only once there are eight of similar size, which keeps write
    amplification low and the part count logarithmic. A part is rebuilt if one of its source files
    is modified or deleted. If ``tables`` is None, the existing copy is read without refreshing.
    """

    def __init__(self, tables: TableReader | None, folder: Folder) -> None:
        # The Spark catalog would resolve a relative path against its warehouse directory.
        self._tables = tables
        self._folder = Folder(folder.spark, folder.full_path())
        self._state = None
        self._own: list[Folder] = []
        listings = [entry for entry in self._folder.entries() if entry.name.isdecimal()]
        self._listing = listings[-1] if listings else None
        part_names = json.loads(self._listing.read_bytes()) if listings else []
        self._parts = [self._open(self._folder / name) for name in part_names]
        self._refresh()

    def read(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Refresh the copy, apply ``transform`` to each part, and return the union.

        Do joins on id in ``transform``: Spark 4.1 fails to sort-merge join a union of buckets.
        """
        self._refresh()
        return reduce(DataFrame.union, map(transform, self._records()))

    def lookup(
        self, requests_df: DataFrame, candidate_ids_df: DataFrame | None = None
    ) -> DataFrame:
        """Inner-join requests to their records, assuming few rows per id; unknown ids are dropped.

        ``requests_df`` is read twice, unless ``candidate_ids_df`` is a cheaper superset of its ids.
        """
        self._refresh()
        bounds = [
            bound for part in self._parts for bound in part.span if bound is not None
        ]
        id_range = min(bounds, default=None), max(bounds, default=None)
        range_filter = build_id_range_filter(
            requests_df if candidate_ids_df is None else candidate_ids_df, id_range
        )
        joined_dfs = [
            requests_df.join(df.filter(range_filter).hint("merge"), "id")
            for df in self._records()
        ]
        return reduce(DataFrame.union, joined_dfs)

    def lookup_skewed(self, requests_df: DataFrame) -> DataFrame:
        """Like ``lookup``, for cached requests that may be heavily skewed by id.

        Records for hot keys, which number fewer than the salt buckets, are broadcast instead.
        """
        boundaries = sample_range_boundaries(
            requests_df.select("id"), get_salt_bucket_count(requests_df.sparkSession)
        )
        hot_keys = list(find_hot_keys(boundary.id for boundary in boundaries))
        if not hot_keys:
            return self.lookup(requests_df)
        is_hot_key = F.col("id").isin(hot_keys)
        hot_joined_df = requests_df.join(
            F.broadcast(self.read().filter(is_hot_key)), "id"
        )
        return self.lookup(requests_df.filter(~is_hot_key)).union(hot_joined_df)

    def _records(self) -> list[DataFrame]:
        part_dfs = [part.records for part in self._parts]
        return part_dfs or [
            create_small_dataframe(self._folder.spark, [], schemas.NEEDS)
        ]

    def _refresh(self) -> None:
        if (
            self._tables is None
            or (state := self._tables.state("needs")) == self._state
        ):
            return
        files = self._tables.files("needs")
        parts = [part for part in self._parts if part.files <= files]
        if pending_files := files.difference(*(part.files for part in parts)):
            while (
                len(parts_to_compact := _select_parts_to_compact(parts, pending_files))
                + 1
                >= _PARTS_PER_MERGE
            ):
                pending_files = pending_files.union(
                    *(part.files for part in parts_to_compact)
                )
                parts = [part for part in parts if not part.files <= pending_files]
            parts.append(self._write(pending_files))
        if [part.folder for part in parts] != [part.folder for part in self._parts]:
            self._switch_to(parts)
        self._state = state

    def _switch_to(self, parts: list[_Part]) -> None:
        """Commit a new listing of active parts and delete obsolete entries written by this run.

        The previous listing and its parts are retained.
        """
        listing = (
            self._folder / f"{int(self._listing.name) + 1 if self._listing else 0:010d}"
        )
        listing.write_bytes(json.dumps([part.folder.name for part in parts]).encode())
        in_use = {self._listing, *(part.folder for part in [*self._parts, *parts])}
        for entry in set(self._own) - in_use:
            entry.remove()
        self._own = [listing, *in_use.intersection(self._own)]
        self._listing, self._parts = listing, parts

    def _write(self, files: frozenset[StoredFile]) -> _Part:
        """Write the records from the given source files as a new bucketed part.

        Spark needs a catalog table for bucketing; dropping the table leaves the files in place.
        """
        spark = self._folder.spark
        table_name = f"riskdesk_{uuid.uuid4().hex}"
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        folder = self._folder.new_entry("part")
        self._own.append(folder)
        source_df = self._tables.read_files("needs", files).repartition(
            num_buckets, "id"
        )
        try:
            writer = (
                source_df.write.options(**COMPACT_PARQUET_OPTIONS)
                .bucketBy(num_buckets, "id")
                .sortBy("id")
            )
            writer.saveAsTable(
                table_name, "parquet", path=folder.path, **SUCCESS_MARKER_OPTIONS
            )
            records_df = spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        id_range = tuple(records_df.agg(F.min("id"), F.max("id")).first())
        manifest = {"buckets": num_buckets, "span": id_range, "files": sorted(files)}
        (folder / _MANIFEST_FILE).write_bytes(json.dumps(manifest).encode())
        return _Part(folder, files, id_range, records_df)

    @staticmethod
    def _open(folder: Folder) -> _Part:
        spark = folder.spark
        table_name = f"riskdesk_{uuid.uuid4().hex}"
        manifest = json.loads((folder / _MANIFEST_FILE).read_bytes())
        try:
            spark.sql(
                f"CREATE TABLE {table_name} ({schemas.NEEDS.toDDL()}) USING parquet CLUSTERED BY (id) "
                f"SORTED BY (id) INTO {manifest['buckets']:d} BUCKETS LOCATION :path",
                {"path": folder.path},
            )
            records_df = spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        files = frozenset(StoredFile(*file) for file in manifest["files"])
        return _Part(folder, files, tuple(manifest["span"]), records_df)
