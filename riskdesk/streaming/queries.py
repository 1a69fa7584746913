"""Helpers for building, running and inspecting streaming queries."""

import logging
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskdesk.functions.times import format_interval
from riskdesk.session import (
    SORTED_BUCKET_SETTINGS,
    get_unset_defaults,
    session_settings,
)
from riskdesk.workspace import Folder, scratch_scope, create_small_dataframe

log = logging.getLogger(__name__)

# Most state here never expires, so use RocksDB to keep it off the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted file system, Spark's default checkpoint file manager spawns several processes per
# file. This one avoids them, renames just as atomically, and maintains its own checksums.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# Data cached within a micro-batch is too short-lived to be worth compressing.
_MICRO_BATCH_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    **SORTED_BUCKET_SETTINGS,
}


@dataclass(frozen=True)
class Query:
    """A streaming query that is ready to start and resumes from its checkpoint if one exists."""

    writer: DataStreamWriter
    checkpoint: Folder

    def start(self, every: timedelta) -> StreamingQuery:
        """Start the query and run it indefinitely with the given trigger interval."""
        with self._settings():
            return self._start(processingTime=format_interval(every))

    def run_available(self) -> None:
        """Process all available unread input, then stop."""
        with self._settings():
            query = self._start(availableNow=True)
            try:
                query.awaitTermination()
                _warn_of_late_rows(query, -1)
            finally:
                query.stop()

    @contextmanager
    def running(self) -> Iterator[Callable[[], None]]:
        """Run until context exit, yielding a function that blocks until all input is processed."""
        query, last_batch_id = self.start(every=timedelta()), -1

        def process_available() -> None:
            nonlocal last_batch_id
            query.processAllAvailable()
            last_batch_id = _warn_of_late_rows(query, last_batch_id)

        try:
            yield process_available
        finally:
            query.stop()

    def _start(self, **trigger) -> StreamingQuery:
        return self.writer.trigger(**trigger).start(
            checkpointLocation=self.checkpoint.path
        )

    def _settings(self) -> AbstractContextManager:
        spark = self.checkpoint.spark
        defaults = _STATE_STORE_SETTINGS | (
            _MOUNTED_CHECKPOINT_SETTINGS if self.checkpoint.mounted_path() else {}
        )
        return session_settings(spark, get_unset_defaults(spark, defaults))


def _warn_of_late_rows(query: StreamingQuery, last_batch_id: int) -> int:
    """Log watermark drops in batches after ``last_batch_id``; return the last batch ID checked."""
    for progress in query.recentProgress:
        if progress.batchId > last_batch_id and progress.numInputRows:
            last_batch_id = progress.batchId
            if dropped_count := sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            ):
                log.warning(
                    "batch %d: ignored late messages of %d windows",
                    last_batch_id,
                    dropped_count,
                )
    return last_batch_id


def build_foreach_batch_query(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    checkpoint: Folder,
    mode: str = "update",
    adaptive: bool = True,
) -> Query:
    """Build a query that calls ``handler`` with each micro-batch and its batch ID.

    An error in ``handler`` fails the query, and after a restart the same batch is redelivered
    with the same ID. Spark disables adaptive query execution for stateful queries; ``adaptive``
    re-enables it inside ``handler``, at the cost of one job per shuffle.
    """
    settings = _MICRO_BATCH_SETTINGS | {
        "spark.sql.adaptive.enabled": str(adaptive).lower()
    }

    def handle_with_settings(batch_df: DataFrame, batch_id: int) -> None:
        with session_settings(batch_df.sparkSession, settings), scratch_scope():
            handler(batch_df, batch_id)

    return Query(
        stream_df.writeStream.outputMode(mode).foreachBatch(handle_with_settings),
        checkpoint,
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame that several outputs read, and unpersist it on context exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def apply_watermark(messages_df: DataFrame, lateness: timedelta | None) -> DataFrame:
    """Add a ``sent_at`` watermark with a delay of ``lateness``. If None, windows never close."""
    return (
        messages_df
        if lateness is None
        else messages_df.withWatermark("sent_at", format_interval(lateness))
    )


def read_state(checkpoint: Folder, schema: str, *fields: str) -> DataFrame:
    """Read ``fields`` from a query's committed aggregation state, renamed to match ``schema``."""
    empty_df = create_small_dataframe(checkpoint.spark, [], schema)
    if not (checkpoint / "commits").entries():
        return empty_df
    state_df = checkpoint.spark.read.format("statestore").load(checkpoint.path)
    return state_df.select(*fields).toDF(*empty_df.columns)
