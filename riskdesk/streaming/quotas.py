"""Streaming jobs that apply per-client quotas to the stored notifications.

Each job stores its tables and checkpoint under ``output`` and resumes from that checkpoint
when restarted with the same folder.
"""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk import schemas
from riskdesk.functions.times import MICROSECOND, format_interval
from riskdesk.operators.messages import parse_requests
from riskdesk.operators.quota import (
    DEFAULT_QUOTA,
    apply_quota,
    aggregate_client_demand,
    number_admitted_requests,
    filter_admitted,
)
from riskdesk.operators.records import build_id_range_filter, fill_numeric_nulls
from riskdesk.operators.skew import join_by_client
from riskdesk.session import session_settings
from riskdesk.sinks.copies import BucketedRecordCopy
from riskdesk.sinks.tables import AppendTable, KeyedTable
from riskdesk.sources.tables import TableReader
from riskdesk.streaming.admission import (
    Admissions,
    admission_query,
    saved_counts_stream,
)
from riskdesk.streaming.queries import (
    Query,
    cached,
    build_foreach_batch_query,
    read_state,
)
from riskdesk.streaming.replay import Replay, run_on_messages
from riskdesk.workspace import run_concurrently, get_job_folder

# Merge each client's requests into sessions within each partition before the shuffle.
_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

# The watermark starts at the Unix epoch and would drop messages with earlier timestamps,
# so event times are shifted forward by this offset for session windowing.
_EVENT_TIME_OFFSET = datetime(1970, 1, 1, tzinfo=UTC) - datetime(1, 1, 1, tzinfo=UTC)

# Exceeds the full timestamp range, so no message is ever dropped as late.
_UNBOUNDED_LATENESS = timedelta(days=366 * 10_000)


def admit_and_lookup_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    quota: int = DEFAULT_QUOTA,
    output: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Run the admission and lookup stages of the service.

    Returns the records fetched for each ``requester``, with numeric nulls filled with 0.
    """
    tables = TableReader(spark, data_dir)
    folder = get_job_folder(spark, output)
    record_schema = schemas.select_fields(
        schemas.NEEDS, *(n for n in schemas.NEEDS.names if n != "inserted_at")
    )
    schema = f"requester long, {record_schema.toDDL()}"
    fetched_table = KeyedTable(folder / "fetched", schema, ["requester", "id"])

    def fetch_records(batch: Admissions) -> None:
        lookup_keys = batch.admitted.select(
            F.col("client_id").alias("requester"), "id"
        ).distinct()
        with cached(lookup_keys):
            fetched_table.upsert(
                fill_numeric_nulls(records.lookup_skewed(lookup_keys)), batch.batch_id
            )

    with tables.bounded_tasks("needs"):
        records, messages = run_concurrently(
            spark,
            lambda: BucketedRecordCopy(tables, folder / "needs"),
            lambda: Replay(tables, "notifications", folder, batches),
        )
        messages.run(
            admission_query(
                messages.stream(), fetch_records, folder / "checkpoint", quota
            )
        )
    return fetched_table.read_in_place("id")


def stream_client_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    quota: int = DEFAULT_QUOTA,
    output: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Maintain the ``client_counts`` table with each client's quota usage and blocked status."""
    folder = get_job_folder(spark, output)
    counts = (
        parse_requests(TableReader(spark, data_dir).stream("notifications", batches))
        .groupBy("client_id")
        .agg(F.least(F.count("*"), F.lit(quota)).cast("int").alias("cnt"))
        .withColumn("blocked", F.col("cnt") == quota)
    )
    counts_table = KeyedTable(folder / "client_counts", counts.schema, ["client_id"])
    build_foreach_batch_query(
        counts, counts_table.upsert, folder / "checkpoint"
    ).run_available()
    return counts_table.read()


def stream_quota_from_saved_state(
    spark: SparkSession,
    data_dir: str,
    *,
    quota: int = DEFAULT_QUOTA,
    output: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Apply the quota with ``quota_state`` as initial state and return each request's decision.

    ``cnt`` is the client's count after the request. The saved counts are snapshotted on the
    first run, so they are added exactly once regardless of later changes to that table.
    """
    tables = TableReader(spark, data_dir)
    folder = get_job_folder(spark, output)
    saved_counts = saved_counts_stream(tables.read("quota_state"), folder)
    decisions_table = AppendTable(
        folder / "decisions",
        "msg_offset long, id long, client_id long, admitted boolean, cnt int",
    )

    def write_batch(batch: Admissions) -> None:
        admitted = number_admitted_requests(
            batch.requests.filter("admitted"), batch.demand
        )
        # A rejected client's count equals the quota, unless its saved count already exceeded it.
        over_quota = batch.demand.filter(F.col("saved") > quota).select(
            "client_id", "saved"
        )
        rejected = batch.requests.filter(~F.col("admitted"))
        rejected = join_by_client(
            rejected, over_quota, "left", salt_by="msg_offset"
        ).select(
            *rejected.columns,
            F.greatest("saved", F.lit(quota)).cast("int").alias("cnt"),
        )
        decisions = admitted.withColumnRenamed("request_no", "cnt").unionByName(
            rejected
        )
        decisions_table.append(decisions, batch.batch_id)

    messages = Replay(tables, "notifications", folder, batches)
    messages.run(
        admission_query(
            messages.stream(), write_batch, folder / "checkpoint", quota, saved_counts
        )
    )
    return decisions_table.read()


def _deduplicate_requests(requests: DataFrame, admitted: DataFrame) -> DataFrame:
    """Return the earliest request per (client_id, id), excluding pairs already admitted."""
    return (
        requests.unionByName(
            admitted.filter(build_id_range_filter(requests)), allowMissingColumns=True
        )
        .groupBy("client_id", "id")
        .agg(
            F.min("msg_offset").alias("msg_offset"), F.count("request_no").alias("seen")
        )
        .filter(F.col("seen") == 0)
        .drop("seen")
    )


def stream_dedup_before_quota(
    spark: SparkSession,
    data_dir: str,
    *,
    quota: int = DEFAULT_QUOTA,
    output: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Deduplicate by client and record, apply the quota and return numbered admitted requests.

    The ``admitted`` table also serves as the deduplication state. Rejected requests are not
    tracked because their duplicates are rejected as well.
    """
    tables = TableReader(spark, data_dir)
    folder = get_job_folder(spark, output)
    admitted_table = AppendTable(
        folder / "admitted", "msg_offset long, id long, client_id long, request_no int"
    )
    counts_table = KeyedTable(
        folder / "client_counts", "client_id long, used int", ["client_id"]
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch), cached(
            _deduplicate_requests(batch, admitted_table.read(before=batch_id))
        ) as new_requests:
            clients = new_requests.select("client_id").distinct()
            client_filter = partial(
                join_by_client, clients=clients, how="left_semi", salt_by="used"
            )
            with cached(
                aggregate_client_demand(
                    new_requests, counts_table.read(batch_id, only=client_filter)
                )
            ) as demand:
                admitted = number_admitted_requests(
                    filter_admitted(apply_quota(new_requests, quota, demand)), demand
                )
                admitted_table.append(admitted, batch_id)
        quota_usage = (
            admitted_table.read_newest()
            .groupBy("client_id")
            .agg(F.max("request_no").alias("used"))
        )
        counts_table.upsert(quota_usage, batch_id)

    with tables.bounded_tasks("notifications"):
        messages = Replay(tables, "notifications", folder, batches)
        requests = parse_requests(messages.stream()).drop("sent_at")
        messages.run(
            build_foreach_batch_query(requests, write_batch, folder / "checkpoint")
        )
    return admitted_table.read()


def stream_quota_idle_expiry(
    spark: SparkSession,
    data_dir: str,
    *,
    idle: timedelta = timedelta(hours=24),
    lateness: timedelta | None = None,
    quota: int = DEFAULT_QUOTA,
    output: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Apply a quota that resets after a gap longer than ``idle`` and return each client's sessions.

    If ``lateness`` is set, messages are replayed in arrival order, and a session is evicted from
    the state store to the ``closed_spells`` table once event time is ``lateness`` past its expiry.
    By default no message is dropped as late, in this run or a later one, so every session stays
    open to updates. Open sessions are read from the state store.
    """
    tables = TableReader(spark, data_dir)
    folder = get_job_folder(spark, output)
    schema = "client_id long, first_at timestamp, last_at timestamp, requests long"
    closed_sessions_table = AppendTable(folder / "closed_spells", schema)
    checkpoint = folder / "checkpoint"

    def build_session_query(messages: DataFrame) -> Query:
        shifted_event_time = F.timestamp_micros(
            F.unix_micros("sent_at") + _EVENT_TIME_OFFSET // MICROSECOND
        )
        sessions = (
            parse_requests(messages)
            .withColumn("clock", shifted_event_time)
            .withWatermark(
                "clock",
                format_interval(_UNBOUNDED_LATENESS if lateness is None else lateness),
            )
            .groupBy("client_id", F.session_window("clock", format_interval(idle)))
            .agg(
                F.min("sent_at").alias("first_at"),
                F.max("sent_at").alias("last_at"),
                F.count("*").alias("requests"),
            )
        )
        return build_foreach_batch_query(
            sessions, closed_sessions_table.append, checkpoint, "append"
        )

    with session_settings(spark, _LOCAL_SESSION_MERGE_SETTINGS):
        run_on_messages(
            tables,
            folder,
            build_session_query,
            in_order=lateness is not None,
            batches=batches,
        )
    open_sessions = read_state(
        checkpoint, schema, "value.client_id", "value.min", "value.max", "value.count"
    )
    return (
        closed_sessions_table.read()
        .union(open_sessions)
        .withColumn("admitted", F.least("requests", F.lit(quota)))
    )
