"""Health reports for the message feed: validity, completeness and latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk.functions.payloads import (
    MISNAMED_ID_FIELDS,
    encode_payload,
    parse_id_lenient,
    parse_payload_fields,
)
from riskdesk.functions.times import seconds_between, utc_hour
from riskdesk.operators.messages import parse_messages
from riskdesk.operators.running import (
    exact_percentile,
    preceding_max,
    running_sum,
    with_ranks,
    with_running_aggregates,
)
from riskdesk.sources.tables import TableReader
from riskdesk.workspace import materialize


def parse_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's record id and client id, or the reason it is not a valid request."""
    parsed_df = parse_messages(
        TableReader(spark, data_dir).read_spread("notifications")
    )
    return parsed_df.select("msg_offset", "id", "client_id", "problem")


def repair_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recoverable invalid messages, each with a corrected payload for replay.

    A message is recoverable if its record id is quoted or in a misnamed field; ``member`` names
    the source field. Fractional ids and truncated payloads are never repaired.
    """
    parsed_df = parse_messages(
        TableReader(spark, data_dir).read_spread("notifications")
    )
    fields = F.col("members")
    candidate_ids = {
        name: parse_id_lenient(fields[name]) for name in ("id", *MISNAMED_ID_FIELDS)
    }
    id_field = F.coalesce(
        *(F.when(value.isNotNull(), name) for name, value in candidate_ids.items())
    )
    return (
        parsed_df.filter(F.col("id").isNull())
        .withColumn("members", parse_payload_fields(F.col("payload")))
        .select(
            "msg_offset",
            id_field.alias("member"),
            F.coalesce(*candidate_ids.values()).alias("id"),
            parse_id_lenient(fields["client_id"]).alias("client_id"),
        )
        .filter(F.col("id").isNotNull())
        .withColumn(
            "payload", encode_payload(F.col("id"), F.col("client_id")).cast("string")
        )
    )


def _summarize_feed_by_id(tables: TableReader) -> DataFrame:
    """Return one row per id in ``needs`` or the feed, with its record fields and request stats.

    ``inserted_at`` is null for ids with no record. A union and a single aggregation replace a
    full outer join, so hot ids are partially aggregated before the shuffle.
    """
    records_df = tables.read("needs").select("id", "client_id", "inserted_at")
    requests_df = tables.requests().drop("client_id")
    return (
        records_df.unionByName(requests_df, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max("client_id").alias("client_id"),
            F.max("inserted_at").alias("inserted_at"),
            F.count("msg_offset").alias("requests"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min("sent_at").alias("first_sent_at"),
        )
    )


def reconcile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids with discrepancies between ``needs`` and the feed.

    A record is 'missed' if no request references it and 'repeated' if several do; an id that
    is requested but has no record is an 'orphan'.
    """
    status = (
        F.when(F.col("inserted_at").isNull(), "orphan")
        .when(F.col("requests") == 0, "missed")
        .when(F.col("requests") > 1, "repeated")
    )
    return (
        _summarize_feed_by_id(TableReader(spark, data_dir))
        .withColumn("status", status)
        .filter(F.col("status").isNotNull())
        .select(
            "id", "status", "requests", "first_offset", "last_offset", "inserted_at"
        )
    )


def listener_outages(
    spark: SparkSession, data_dir: str, *, min_records: int = 5
) -> DataFrame:
    """Find runs of at least ``min_records`` consecutive inserts that are missing from the feed."""
    records_df = materialize(
        _summarize_feed_by_id(TableReader(spark, data_dir))
        .filter(F.col("inserted_at").isNotNull())
        .select(
            "id", "client_id", "inserted_at", (F.col("requests") > 0).alias("announced")
        )
    )
    # Gaps and islands: the running count of notified records is constant within an outage.
    outage_id = running_sum(F.col("announced").cast("int"))
    sort_key = F.struct("inserted_at", "id")
    return (
        with_running_aggregates(
            records_df, None, ["inserted_at", "id"], stretch=outage_id
        )
        .filter(~F.col("announced"))
        .groupBy("stretch")
        .agg(
            F.min(sort_key)["id"].alias("first_id"),
            F.max(sort_key)["id"].alias("last_id"),
            F.min("inserted_at").alias("first_at"),
            F.max("inserted_at").alias("last_at"),
            F.count("*").alias("records"),
            F.count_distinct("client_id").alias("clients"),
        )
        .filter(F.col("records") >= min_records)
        .drop("stretch")
    )


def notification_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute notified record counts and exact notification lag percentiles by insertion hour."""
    lags_df = materialize(
        _summarize_feed_by_id(TableReader(spark, data_dir))
        .filter(F.col("inserted_at").isNotNull())
        .select(
            "id",
            utc_hour("inserted_at").alias("hour_start"),
            seconds_between("inserted_at", "first_sent_at").alias("value"),
        )
    )
    return (
        with_ranks(lags_df, "hour_start", "id")
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("records"),
            F.count("value").alias("announced"),
            exact_percentile(50).alias("p50_seconds"),
            exact_percentile(95).alias("p95_seconds"),
            F.max("value").alias("max_seconds"),
        )
    )


def late_notifications(
    spark: SparkSession, data_dir: str, *, tolerated_seconds: float = 600.0
) -> DataFrame:
    """Return messages that could be dropped under a watermark delay of ``tolerated_seconds``.

    Lateness is how far a message's ``sent_at`` trails the maximum ``sent_at`` at earlier offsets.
    """
    messages_df = (
        TableReader(spark, data_dir)
        .read("notifications")
        .select("msg_offset", "sent_at")
    )
    return (
        with_running_aggregates(
            messages_df, None, ["msg_offset"], newest_before=preceding_max("sent_at")
        )
        .withColumn("late_seconds", seconds_between("sent_at", "newest_before"))
        .filter(F.col("late_seconds") > tolerated_seconds)
    )
