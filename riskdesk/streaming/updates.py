"""Streaming job that applies advisers' risk assessments as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from riskdesk import schemas
from riskdesk.operators.records import get_latest_updates
from riskdesk.sinks.records import ParquetRecords
from riskdesk.sources.tables import TableReader
from riskdesk.streaming.queries import build_foreach_batch_query
from riskdesk.workspace import get_job_folder


def stream_apply_risk_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int | None = None
) -> DataFrame:
    """Merge a stream of updates into a stored copy of ``needs`` and return the updated records.

    The state store holds the latest update per id, and each batch writes that update for every
    id it contains, so a late or replayed update never overwrites a newer one. When restarted
    with the same ``output``, the job reads only new files.
    """
    tables = TableReader(spark, data_dir)
    folder = get_job_folder(spark, output)
    metadata_fields = ("update_id long", "issued_at timestamp")
    records = ParquetRecords(tables, folder / "needs", *metadata_fields)
    latest_updates = get_latest_updates(tables.stream("risk_updates", batches))
    build_foreach_batch_query(
        latest_updates, records.update, folder / "checkpoint"
    ).run_available()
    updated = records.read().filter("updated")
    return updated.select(
        "id", "client_id", *schemas.SCORE_COLUMNS, "update_id", "issued_at"
    )
