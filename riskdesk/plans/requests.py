"""Jobs that audit request outcomes from ingestion through scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk.functions.features import is_scorable
from riskdesk.functions.times import seconds_between, utc_day
from riskdesk.functions.values import zero_if_null
from riskdesk.operators.messages import parse_messages
from riskdesk.operators.outcomes import OUTCOMES, admit_messages, classify_outcome
from riskdesk.operators.quota import DEFAULT_QUOTA, apply_quota, filter_admitted
from riskdesk.operators.running import preceding_max, with_running_aggregates
from riskdesk.operators.scoring import prediction, scorable
from riskdesk.operators.skew import salted_join
from riskdesk.sources.tables import TableReader
from riskdesk.workspace import materialize


def _join_admitted(
    tables: TableReader, quota: int, records: DataFrame, how: str
) -> DataFrame:
    """Join admitted requests to records on id, sampling the materialized requests for hot keys."""
    requests = materialize(tables.requests())
    admitted_requests = filter_admitted(apply_quota(requests, quota))
    return salted_join(
        admitted_requests,
        records,
        "id",
        how,
        salt_by="msg_offset",
        sample_from=requests,
    )


def _read_scorable_flags(tables: TableReader) -> DataFrame:
    return tables.read("needs").select("id", is_scorable().alias("scorable"))


def unknown_id_requests(
    spark: SparkSession, data_dir: str, *, quota: int = DEFAULT_QUOTA
) -> DataFrame:
    """Return requests that consumed quota but reference a nonexistent record."""
    tables = TableReader(spark, data_dir)
    known_ids = tables.read("needs").select("id")
    unmatched_requests = _join_admitted(tables, quota, known_ids, "left_anti")
    return unmatched_requests.select("msg_offset", "id", "client_id", "sent_at")


def request_funnel_daily(
    spark: SparkSession, data_dir: str, *, quota: int = DEFAULT_QUOTA
) -> DataFrame:
    """Count messages by outcome and distinct scored ids for each send date."""
    tables = TableReader(spark, data_dir)
    with tables.bounded_tasks("notifications"), tables.bounded_tasks("needs"):
        return materialize(_build_daily_funnel(tables, quota))


def _build_daily_funnel(tables: TableReader, quota: int) -> DataFrame:
    parsed_df = parse_messages(tables.read_spread("notifications"))
    messages = materialize(
        parsed_df.select(
            "msg_offset", "id", "client_id", utc_day("sent_at").alias("day")
        )
    )
    # Pre-aggregate to avoid join skew: even the hottest id is reduced to a few rows per day.
    join_key = F.when(F.col("admitted"), F.col("id")).alias("id")
    message_counts = (
        admit_messages(messages, quota).groupBy("day", "admitted", join_key).count()
    )
    outcome_counts = [
        zero_if_null(F.sum(F.when(F.col("outcome") == name, F.col("count")))).alias(
            name
        )
        for name in OUTCOMES
    ]
    return (
        message_counts.join(_read_scorable_flags(tables), "id", "left")
        .withColumn("outcome", classify_outcome())
        .groupBy("day")
        .agg(
            F.sum("count").alias("messages"),
            *outcome_counts,
            F.count_if(F.col("outcome") == "scored").alias("scored_ids"),
        )
    )


def wasted_quota(
    spark: SparkSession, data_dir: str, *, quota: int = DEFAULT_QUOTA
) -> DataFrame:
    """Count each client's admitted requests by category: repeat, unknown id, unscorable or useful."""
    tables = TableReader(spark, data_dir)
    return (
        _join_admitted(tables, quota, _read_scorable_flags(tables), "left")
        # The quota caps the rows per client, so both aggregations can share one shuffle.
        .repartition("client_id")
        .groupBy("client_id", "id", "scorable")
        .count()
        .groupBy("client_id")
        .agg(
            F.sum("count").alias("admitted"),
            F.sum(F.col("count") - 1).alias("repeats"),
            F.count_if(F.col("scorable").isNull()).alias("unknown_id"),
            F.count_if(~F.col("scorable")).alias("unscorable"),
            F.count_if("scorable").alias("useful"),
        )
    )


def client_mismatch_requests(
    spark: SparkSession, data_dir: str, *, quota: int = DEFAULT_QUOTA
) -> DataFrame:
    """Return requests for a record owned by another client.

    The service looks up records by id only, so it still serves these requests.
    """
    tables = TableReader(spark, data_dir)
    requests = materialize(tables.requests().drop("sent_at"))
    quota_decisions = apply_quota(requests, quota)
    owners = tables.read("needs").select("id", F.col("client_id").alias("owner_id"))
    return (
        salted_join(
            quota_decisions,
            owners,
            "id",
            "inner",
            salt_by="msg_offset",
            sample_from=requests,
        )
        .filter(~F.col("client_id").eqNullSafe(F.col("owner_id")))
        .select(
            "msg_offset",
            "id",
            F.col("client_id").alias("requester"),
            "owner_id",
            "admitted",
        )
    )


def updates_overwritten_by_requests(
    spark: SparkSession, data_dir: str, *, quota: int = DEFAULT_QUOTA
) -> DataFrame:
    """Return served requests whose write-back overwrites an adviser update, with that update.

    This is an as-of join. Updates and requests are unioned into one timeline per id, and each
    request takes the latest preceding update, which avoids a many-to-many join.
    """
    tables = TableReader(spark, data_dir)
    updates = tables.read("risk_updates")
    updated_records = tables.read("needs").join(
        updates.select("id").distinct(), "id", "left_semi"
    )
    scored_df = scorable(updated_records).select(
        "id", prediction(tables.model()).alias("model_risk")
    )
    served_requests = _join_admitted(tables, quota, scored_df, "inner")

    update_events = updates.select(
        "id",
        F.col("issued_at").alias("at"),
        F.lit(False).alias("is_request"),
        F.col("update_id").alias("number"),
        F.struct("issued_at", "update_id", "risk_propensity").alias("update"),
    ).distinct()
    request_events = served_requests.select(
        "id",
        F.col("sent_at").alias("at"),
        F.lit(True).alias("is_request"),
        F.col("msg_offset").alias("number"),
        "model_risk",
    )
    timeline = materialize(
        update_events.unionByName(request_events, allowMissingColumns=True)
    )
    return (
        with_running_aggregates(
            timeline,
            "id",
            ["at", "is_request", "number"],
            replaced=preceding_max("update"),
        )
        .filter(F.col("is_request") & F.col("replaced").isNotNull())
        .select(
            F.col("number").alias("msg_offset"),
            "id",
            "replaced.update_id",
            F.col("replaced.risk_propensity").alias("update_risk"),
            "model_risk",
            seconds_between("replaced.issued_at", "at").alias("age_seconds"),
        )
    )
