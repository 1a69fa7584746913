"""Parquet output tables that tolerate failed and retried writes.

Each write goes to its own folder, called a part, and is committed by a ``_SUCCESS`` marker.
Nothing is overwritten: a failed write leaves the table unchanged, and a replayed micro-batch is
skipped because its part already exists. A table supports only one writer at a time.
"""

import io
import math
import re
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby, islice, takewhile

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riskdesk.operators.sieve import split_by_bloom_filter
from riskdesk.session import PARQUET_TIMESTAMP_SETTINGS, session_settings
from riskdesk.workspace import Folder, to_arrow_table

# Minimum number of seconds to retain parts after compaction, so in-flight reads can finish.
RETENTION_SETTING = "spark.riskdesk.output.retentionSeconds"

_KEY_RANGES_PER_PART = 64

_PART_NAME = re.compile(r"(\d+)-(\d+)-[0-9a-f]+")


@dataclass(frozen=True)
class _Part:
    """A folder holding one version or a range of batches, ``first`` to ``last`` inclusive."""

    first: int
    last: int
    folder: Folder
    is_of_this_run: bool


class _MultipartTable:
    def __init__(self, folder: Folder, schema: StructType | str) -> None:
        self._folder = folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._parts = [
            _Part(int(match[1]), int(match[2]), entry, is_of_this_run=False)
            for entry in folder.complete_writes()
            if (match := _PART_NAME.fullmatch(entry.name))
        ]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._parts)

    def _covering(self, before: float = math.inf) -> Iterator[_Part]:
        """Yield the fewest parts that cover all writes numbered below ``before``, newest first."""
        for part in sorted(self._parts, key=lambda part: (-part.last, part.first)):
            if part.last < before:
                yield part
                before = part.first

    def _next_number(self) -> int:
        return max((part.last + 1 for part in self._parts), default=0)

    def _write(self, df: DataFrame, first: int, last: int) -> None:
        writer = df.select(*self._schema.names).write
        part_folder = self._folder.write_new(_format_batch_range(first, last), writer)
        self._parts.append(_Part(first, last, part_folder, is_of_this_run=True))

    def _read(self, parts: Iterable[_Part]) -> DataFrame:
        paths = [part.folder.path for part in parts]
        return self._folder.spark.read.schema(self._schema).parquet(*paths)


def _format_batch_range(first: int, last: int) -> str:
    return f"{first:010d}-{last:010d}"


class VersionedTable(_MultipartTable):
    """A table written as full snapshots; readers see the latest committed version."""

    def publish(self, df: DataFrame) -> DataFrame:
        """Write the next version and read it back."""
        version = self._next_number()
        self._write(df, version, version)
        return self.read()

    def publish_once(self, df: DataFrame) -> DataFrame:
        """Write the first version if none exists, and return the stored table."""
        return self.read() if self.exists() else self.publish(df)

    def read(self) -> DataFrame:
        return self._read(islice(self._covering(), 1))

    def stream(self) -> DataFrame:
        """Read the latest version as a stream that delivers all rows in its first micro-batch."""
        latest_folder = next(self._covering()).folder
        return latest_folder.spark.readStream.schema(self._schema).parquet(
            latest_folder.path
        )


class _BatchTable(_MultipartTable):
    """A table written in micro-batches; empty batches may be skipped.

    Compaction is tiered: every ``merge_every`` batches are merged into one part, then every
    ``merge_every`` such parts, and so on. Part count and write amplification thus grow
    logarithmically with the number of batches. Superseded parts are deleted during a later
    compaction, but only if this run wrote them.
    """

    def __init__(
        self, folder: Folder, schema: StructType | str, merge_every: int = 32
    ) -> None:
        super().__init__(folder, schema)
        self._merge_every = merge_every
        self._merged_at: dict[_Part, float] = {}

    def _combine(self, parts: Sequence[_Part]) -> DataFrame:
        return self._read(parts)

    def _write_batch(self, df: DataFrame, batch_id: int) -> None:
        if batch_id < self._next_number():
            # A replayed batch must still be computed for a stateful query to commit its state.
            df.write.format("noop").mode("append").save()
        else:
            self._write(df, batch_id, batch_id)
            self._merge_before(batch_id + 1)

    def _merge_before(self, end_batch_id: int) -> None:
        start_time = time.monotonic()
        tier_sizes = takewhile(
            lambda size: size <= end_batch_id, (self._merge_every**n for n in count(1))
        )
        for tier_size in sorted(tier_sizes, reverse=True):
            eligible_parts = list(
                self._covering(end_batch_id - end_batch_id % tier_size)
            )
            for group_index, group in groupby(
                eligible_parts, key=lambda part: part.first // tier_size
            ):
                if len(parts := list(group)) > 1:
                    self._write(
                        self._combine(parts),
                        group_index * tier_size,
                        (group_index + 1) * tier_size - 1,
                    )
                    self._remove_merged_before(start_time)
                    current_run_parts = [part for part in parts if part.is_of_this_run]
                    self._merged_at |= dict.fromkeys(
                        current_run_parts, time.monotonic()
                    )

    def _remove_merged_before(self, cutoff: float) -> None:
        cutoff -= float(self._folder.spark.conf.get(RETENTION_SETTING, "0"))
        for part in [
            part for part, merged_at in self._merged_at.items() if merged_at < cutoff
        ]:
            part.folder.remove()
            self._parts.remove(part)
            del self._merged_at[part]


class AppendTable(_BatchTable):
    """An append-only table with exactly-once micro-batch writes."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it has already been committed."""
        self._write_batch(df, batch_id)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read all batches, or only those preceding ``before``, which must be the latest batch."""
        return self._read(self._covering(before))

    def read_newest(self) -> DataFrame:
        """Read the latest batch."""
        return self._read(sorted(self._parts, key=lambda part: part.first)[-1:])


class KeyedTable(_BatchTable):
    """A table with one row per key and last-write-wins semantics across micro-batches.

    An upsert writes only the changed rows.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        key: Sequence[str],
        merge_every: int = 32,
    ) -> None:
        super().__init__(folder, schema, merge_every)
        self._schema = StructType([*self._schema, StructField("_write_no", LongType())])
        self._key = key

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch unless it is already committed. Expects at most one row per key."""
        self._write_batch(
            df.withColumn("_write_no", F.lit(batch_id).cast("long")), batch_id
        )

    def put(self, row: tuple) -> None:
        """Upsert a single row as the next batch without running a Spark job."""
        batch_id = self._next_number()
        buffer = io.BytesIO()
        pq.write_table(to_arrow_table([(*row, batch_id)], self._schema), buffer)
        part_folder = self._folder.new_entry(_format_batch_range(batch_id, batch_id))
        (part_folder / "row.parquet").write_bytes(buffer.getvalue())
        part_folder.mark_complete()
        self._parts.append(_Part(batch_id, batch_id, part_folder, is_of_this_run=True))
        self._merge_before(batch_id + 1)

    def read(
        self,
        before: float = math.inf,
        only: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows, or the state prior to ``before``, which must be the latest batch.

        ``only`` filters the stored rows to a subset of keys before the deduplication shuffle.
        """
        parts = list(self._covering(before))
        df = only(self._read(parts))
        return (self._latest(df) if len(parts) > 1 else df).drop("_write_no")

    def read_in_place(self, range_column: str) -> DataFrame:
        """Return the same rows as ``read``, shuffling only keys that may appear in multiple parts.

        Each range of the numeric key column ``range_column`` has a dominant batch that wrote the
        most rows. A duplicated key must have a row outside that batch, so only the keys of those
        rows are deduplicated. Prefer ``read`` if the result will be joined on its key anyway.
        """
        parts = list(self._covering())
        df = self._read(parts)
        key_value = F.col(range_column).cast("double")
        if len(parts) < 2:
            return df.drop("_write_no")
        bounds = [
            F.lit(bound or 0.0)
            for bound in df.agg(F.min(key_value), F.max(key_value)).first()
        ]
        num_ranges = _KEY_RANGES_PER_PART * len(parts)
        key_range = F.coalesce(F.width_bucket(key_value, *bounds, num_ranges), F.lit(0))
        binned_df = df.withColumn("_range", key_range)
        counts_df = binned_df.groupBy("_range", "_write_no").count()
        max_counts_df = counts_df.groupBy("_range").agg(
            F.max(F.struct("count", "_write_no")).alias("most")
        )
        dominant_batches_df = F.broadcast(
            max_counts_df.select("_range", "most._write_no")
        )
        non_dominant_df = binned_df.join(
            dominant_batches_df, ["_range", "_write_no"], "left_anti"
        )
        possible_duplicates_df, unique_df = split_by_bloom_filter(
            df, non_dominant_df.select(*self._key)
        )
        return unique_df.union(self._latest(possible_duplicates_df)).drop("_write_no")

    def keys_written_since(self, snapshot: "KeyedTable") -> DataFrame:
        """Return the key of each row written since ``snapshot`` was opened on the same folder."""
        first_batch_id = snapshot._next_number()
        parts = takewhile(lambda part: part.last >= first_batch_id, self._covering())
        return (
            self._read(parts)
            .filter(F.col("_write_no") >= first_batch_id)
            .select(*self._key)
        )

    def _combine(self, parts: Sequence[_Part]) -> DataFrame:
        return self._latest(self._read(parts))

    def _latest(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self._key).orderBy(F.desc("_write_no"))
        )
        return df.withColumn("_age", row_number).filter("_age = 1").drop("_age")


class PlainTable:
    """A standard Parquet table at ``<folder>/<name>.parquet``, fully replaced on each publish.

    A new version is staged and then swapped in. The previous version is archived in
    ``<folder>/replaced``. A table that was not published this way is never modified.
    """

    _MARK = "_PUBLISHED"

    def __init__(self, folder: Folder, name: str) -> None:
        self._folder = folder
        self._name = name
        self._current = folder / f"{name}.parquet"
        if self._current.exists() and not (self._current / self._MARK).exists():
            raise FileExistsError(
                f"{self._current.path} was not published by this library"
            )

    def publish(self, df: DataFrame) -> DataFrame:
        """Write the next version and read it back from the published path."""
        return self.swap_in(self.draft(df))

    def draft(self, df: DataFrame) -> Folder:
        """Stage a new version without making it visible to readers."""
        with session_settings(df.sparkSession, PARQUET_TIMESTAMP_SETTINGS):
            staging_folder = (self._folder / "drafts").write_new(
                self._name, df.write, compact=False
            )
        (staging_folder / self._MARK).write_bytes(b"")
        return staging_folder

    def swap_in(self, staging_folder: Folder) -> DataFrame:
        backup_folder = None
        if self._current.exists():
            backup_folder = (self._folder / "replaced").create().new_entry(self._name)
            self._current.move_to(backup_folder)
        try:
            staging_folder.move_to(self._current)
        except Exception:
            if backup_folder is not None:
                backup_folder.move_to(self._current)
            raise
        return self._folder.spark.read.parquet(self._current.path)
