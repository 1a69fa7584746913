"""Streaming jobs that run the scoring service on stored tables replayed in arrival order.

Each job stores its tables and checkpoint under ``output`` and resumes from that checkpoint
when restarted with the same folder. Each request is looked up in ``needs`` as of processing time.
``batches`` sets the number of micro-batches and does not affect the results.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk import schemas
from riskdesk.model.registry import CANDIDATE, LIVE
from riskdesk.operators.messages import build_insert_messages
from riskdesk.operators.quota import DEFAULT_QUOTA
from riskdesk.operators.throughput import DEFAULT_REPORT_AFTER, cumulative_throughput
from riskdesk.plans.exports import export_needs
from riskdesk.sinks.records import ParquetRecords
from riskdesk.sources.tables import TableReader
from riskdesk.sources.topics import FolderTopic
from riskdesk.streaming.admission import client_counts
from riskdesk.streaming.queries import Query
from riskdesk.streaming.replay import Replay
from riskdesk.streaming.service import ModelSwitch, ScoringService
from riskdesk.workspace import Folder, run_concurrently, get_job_folder

# Scheduled cutover time from the live model to the candidate model.
RELEASE_TIME = datetime(2025, 3, 17, tzinfo=UTC)


def _open_record_store(
    tables: TableReader, folder: Folder, *metadata_fields: str
) -> ParquetRecords:
    return ParquetRecords(tables, folder / "needs", *metadata_fields)


def _build_scoring_service(
    tables: TableReader, folder: Folder, model: str, **settings
) -> ScoringService:
    network, records, _ = run_concurrently(
        tables.spark,
        lambda: tables.model(model),
        lambda: _open_record_store(tables, folder),
        tables.catalogue,
    )
    return ScoringService(folder, records, network, tables.catalogue, **settings)


def serve_requests_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    source_dir: str | None = None,
    quota: int = DEFAULT_QUOTA,
    model: str = LIVE,
    models_dir: str | None = None,
    report_after: int = DEFAULT_REPORT_AFTER,
    output: str | None = None,
    checkpoint: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Serve the stored notifications and return the prediction and product count per served id.

    Each batch updates a stored copy of ``needs`` and writes to ``advice``, both quarantine tables
    and ``batch_log``. Once ``report_after`` rows are processed, it also logs rows per second.
    Notifications and models are read from ``data_dir`` unless overridden by ``source_dir`` or
    ``models_dir``.
    """
    tables = TableReader(spark, data_dir, models_dir)
    folder = get_job_folder(spark, output)
    source = TableReader(spark, source_dir or data_dir)
    settings = {
        "quota": quota,
        "report_after": report_after,
        "checkpoint": Folder(spark, checkpoint) if checkpoint else None,
    }
    with tables.bounded_tasks("needs"):
        service, messages = run_concurrently(
            spark,
            lambda: _build_scoring_service(tables, folder, model, **settings),
            lambda: Replay(source, "notifications", folder, batches),
        )
        messages.run(service.query(messages.stream()))
    return service.tables.advice.read_in_place("id").drop("product_ids", "client_id")


def serve_requests_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    quota: int = DEFAULT_QUOTA,
    output: str | None = None,
    batches: int | None = None,
    stop_after: int = 1,
) -> DataFrame:
    """Test recovery by restarting the service after ``stop_after`` batches and letting it finish.

    The two runs share only the job folder. Returns the stored records with a ``rescored``
    flag. The result matches that of an uninterrupted run.
    """
    tables = TableReader(spark, data_dir)
    folder = get_job_folder(spark, output)
    batches = max(batches or tables.batch_count("notifications"), stop_after + 1)
    for batch_limit in (stop_after, None):
        model = tables.model()
        records = _open_record_store(tables, folder)
        messages = Replay(tables, "notifications", folder, batches)
        service = ScoringService(folder, records, model, quota=quota)
        messages.run(service.query(messages.stream()), stop_after=batch_limit)
    rescored = F.col("updated").alias("rescored")
    return records.read().select("id", "client_id", *schemas.SCORE_COLUMNS, rescored)


def export_served_needs(
    spark: SparkSession,
    data_dir: str,
    *,
    target_dir: str | None = None,
    export_every: int | None = None,
    quota: int = DEFAULT_QUOTA,
    output: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Serve the stored notifications and periodically export the updated ``needs`` to Parquet.

    ``<target_dir>/needs.parquet`` (under ``output`` by default) is overwritten every
    ``export_every`` batches (once at the halfway point by default) and again at the end.
    Returns the final export as downstream readers see it.
    """
    tables = TableReader(spark, data_dir)
    folder = get_job_folder(spark, output)
    model = tables.model()
    batches = batches or max(tables.batch_count("notifications"), 2)
    export_every = export_every or -(-batches // 2)
    target_dir = target_dir or (folder / "export").path
    with tables.bounded_tasks("needs"):
        service, messages = run_concurrently(
            spark,
            lambda: ScoringService(
                folder, _open_record_store(tables, folder), model, quota=quota
            ),
            lambda: Replay(tables, "notifications", folder, batches),
        )
        while True:
            messages.run(service.query(messages.stream()), stop_after=export_every)
            exported = export_needs(
                spark, service_dir=folder.path, target_dir=target_dir
            )
            if not messages.pending():
                return exported


def serve_inserts_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    quota: int = DEFAULT_QUOTA,
    output: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Publish and serve an insert message per record in id order, and return a per-client summary.

    The producer and the service run as separate streaming queries connected by a topic.
    """
    tables = TableReader(spark, data_dir)
    folder = get_job_folder(spark, output)
    with tables.bounded_tasks("needs"):
        service = _build_scoring_service(tables, folder, LIVE, quota=quota)
        inserts = Replay(tables, "needs", folder, batches)
        topic = FolderTopic(folder / "topic", compact=True)
        producer = Query(
            topic.publisher(build_insert_messages(inserts.stream())),
            folder / "feed_checkpoint",
        )
        inserts.run(producer, service.query(topic.stream()))
    return (
        client_counts(service.checkpoint)
        .unionByName(
            service.tables.advice.read_in_place("id"), allowMissingColumns=True
        )
        .groupBy("client_id")
        .agg(
            F.sum("received").alias("requests"),
            F.least(F.sum("received"), F.lit(quota)).alias("admitted"),
            F.count("id").alias("scored"),
            F.avg("risk_propensity").alias("mean_risk"),
            F.sum("product_count").alias("recommendations"),
        )
        .fillna(0, ["recommendations"])
    )


def stream_model_switch(
    spark: SparkSession,
    data_dir: str,
    *,
    switch_at: datetime = RELEASE_TIME,
    candidate: str = CANDIDATE,
    quota: int = DEFAULT_QUOTA,
    output: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Serve with the live model, then cut over to the candidate at ``switch_at``.

    Both models share one quota and are validated before any message is processed. Returns the
    last served request for each rescored record, with its model and prediction.
    """
    tables = TableReader(spark, data_dir)
    folder = get_job_folder(spark, output)
    models = tables.models(LIVE, candidate)
    switch = ModelSwitch(models[candidate], switch_at)
    records = _open_record_store(tables, folder, "msg_offset long", "model string")
    service = ScoringService(folder, records, models[LIVE], quota=quota, switch=switch)
    messages = Replay(tables, "notifications", folder, batches)
    messages.run(service.query(messages.stream()))
    return records.updates.read().select("id", "msg_offset", "model", "risk_propensity")


def stream_live_throughput(
    spark: SparkSession,
    data_dir: str,
    *,
    quota: int = DEFAULT_QUOTA,
    output: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Serve the stored notifications and report cumulative throughput after each batch.

    A batch's row count is the number of records it looked up. Timings are measured and vary
    between runs. The first batch includes startup overhead, so at least two run by default.
    """
    tables = TableReader(spark, data_dir)
    folder = get_job_folder(spark, output)
    batches = batches or max(tables.batch_count("notifications"), 2)
    service = _build_scoring_service(tables, folder, LIVE, quota=quota)
    messages = Replay(tables, "notifications", folder, batches)
    messages.run(service.query(messages.stream()))
    return cumulative_throughput(service.tables.batch_log.read(), report_after=0)
