"""Jobs that track client quota usage from the stored message history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk.functions.times import utc_day
from riskdesk.functions.values import zero_if_null
from riskdesk.operators.quota import (
    DEFAULT_QUOTA,
    aggregate_client_demand,
    get_nth_request,
    number_requests,
)
from riskdesk.operators.skew import join_by_client
from riskdesk.sinks.tables import VersionedTable
from riskdesk.sources.tables import TableReader
from riskdesk.workspace import get_job_folder, materialize

CANDIDATE_QUOTAS = (10, 50, 100, 500, 1000, 5000, 10000)


def admit_requests(
    spark: SparkSession, data_dir: str, *, quota: int = DEFAULT_QUOTA
) -> DataFrame:
    """Number each client's requests and flag those within the quota as admitted."""
    requests = materialize(TableReader(spark, data_dir).requests().drop("sent_at"))
    return number_requests(requests).withColumn(
        "admitted", F.col("request_no") <= quota
    )


def client_quota_usage(
    spark: SparkSession, data_dir: str, *, quota: int = DEFAULT_QUOTA
) -> DataFrame:
    """Return each client's used and remaining quota, and the request that exhausted it."""
    requests = materialize(TableReader(spark, data_dir).requests().drop("id"))
    demand = aggregate_client_demand(requests)
    exhausted_clients = demand.filter(F.col("requests") >= quota).withColumn(
        "nth", F.lit(quota)
    )
    admitted_count = F.least("requests", F.lit(quota))
    return join_by_client(
        demand, get_nth_request(requests, exhausted_clients), "left", salt_by="first"
    ).select(
        "client_id",
        "requests",
        admitted_count.alias("admitted"),
        (F.col("requests") - admitted_count).alias("refused"),
        (quota - admitted_count).alias("remaining"),
        F.col("msg_offset").alias("exhausted_offset"),
        F.col("sent_at").alias("exhausted_at"),
    )


def quota_exhaustion_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    quota: int = DEFAULT_QUOTA,
    recent_days: int = 7,
    as_of: date | None = None,
) -> DataFrame:
    """Forecast the days until quota exhaustion for each active client with quota remaining.

    Quotas never reset, so this identifies clients to warn before they are permanently refused.
    Requests are counted through ``as_of``, and the request rate uses the trailing ``recent_days``.
    ``as_of`` defaults to the last day with significant traffic, to guard against sender clock skew.
    """
    requests = TableReader(spark, data_dir).requests()
    daily_counts = materialize(
        requests.groupBy("client_id", utc_day("sent_at").alias("day")).count()
    )
    as_of_date = _last_busy_day(daily_counts) if as_of is None else F.lit(as_of)
    age_days = F.datediff(as_of_date, "day")
    remaining = F.col("remaining")
    recent_requests = F.col("recent_requests")
    return (
        daily_counts.withColumn("age", age_days)
        .filter("age >= 0")
        .groupBy("client_id")
        .agg(
            (quota - F.sum("count")).alias("remaining"),
            F.sum(F.when(F.col("age") < recent_days, F.col("count"))).alias(
                "recent_requests"
            ),
        )
        .filter((remaining > 0) & (recent_requests > 0))
        .withColumn("days_left", remaining * recent_days / recent_requests)
    )


def _last_busy_day(daily_counts: DataFrame) -> Column:
    """Return the last day with at least 1% of the median daily request count.

    The day must also have at least two requests, unless no day has that many.
    """
    daily_totals = daily_counts.groupBy("day").agg(F.sum("count").alias("requests"))
    threshold = F.greatest(
        F.median("requests") / 100, F.least(F.max("requests"), F.lit(2))
    )
    busy_days = daily_totals.filter(
        F.col("requests") >= daily_totals.agg(threshold).scalar()
    )
    return F.date_from_unix_date(
        F.lit(busy_days.agg(F.unix_date(F.max("day"))).first()[0])
    )


def quota_limit_sweep(
    spark: SparkSession, data_dir: str, *, quotas: Sequence[int] = CANDIDATE_QUOTAS
) -> DataFrame:
    """Count admitted and refused requests, capped clients and served ids per candidate quota."""
    tables = TableReader(spark, data_dir)
    with tables.bounded_tasks("notifications"):
        return materialize(
            _sweep_quotas(materialize(tables.requests().drop("sent_at")), quotas)
        )


def _sweep_quotas(requests: DataFrame, quotas: Sequence[int]) -> DataFrame:
    requests_per_client = aggregate_client_demand(requests).select("requests")
    min_quota_per_id = (
        number_requests(requests)
        .groupBy("id")
        .agg(F.min("request_no").alias("quota_needed"))
    )
    request_count = zero_if_null("requests")
    quota_metrics = [
        F.struct(
            F.lit(quota).alias("quota"),
            zero_if_null(F.sum(F.least(request_count, F.lit(quota)))).alias("admitted"),
            zero_if_null(F.sum(F.greatest(request_count - quota, F.lit(0)))).alias(
                "refused"
            ),
            F.count_if(request_count > quota).alias("clients_capped"),
            F.count_if(F.col("quota_needed") <= quota).alias("ids_served"),
        )
        for quota in quotas
    ]
    return (
        requests_per_client.unionByName(min_quota_per_id, allowMissingColumns=True)
        .agg(F.array(*quota_metrics).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def merge_quota_state(
    spark: SparkSession,
    data_dir: str,
    *,
    quota: int = DEFAULT_QUOTA,
    output: str | None = None,
) -> DataFrame:
    """Incrementally upsert the stored per-client counts and return each client's changes.

    Writes a new version of ``quota_state`` under ``output``. Each version stores the last
    processed offset as a high-water mark for the next run, so no message is counted twice.
    Requests with a null ``client_id`` have no stored count and are excluded.
    """
    tables = TableReader(spark, data_dir)
    state_table = VersionedTable(
        get_job_folder(spark, output) / "quota_state",
        "client_id long, cnt int, last_offset long",
    )
    requests = tables.requests().filter(F.col("client_id").isNotNull())
    previous_state = tables.read("quota_state").withColumn(
        "last_offset", F.lit(None).cast("long")
    )
    if state_table.exists():
        previous_state = state_table.read()
        last_processed_offset = previous_state.agg(F.max("last_offset")).first()[0]
        if last_processed_offset is not None:
            requests = requests.filter(F.col("msg_offset") > last_processed_offset)

    previous_count = zero_if_null(F.max("cnt"))
    admitted_count = F.greatest(
        F.least(F.count("msg_offset"), quota - previous_count.cast("long")), F.lit(0)
    )
    change_type = (
        F.when(F.count("cnt") == 0, "inserted")
        .when(admitted_count > 0, "updated")
        .otherwise("kept")
    )
    merged_state = materialize(
        previous_state.unionByName(requests, allowMissingColumns=True)
        .groupBy("client_id")
        .agg(
            previous_count.alias("previous_cnt"),
            admitted_count.alias("admitted"),
            (F.count("msg_offset") - admitted_count).alias("refused"),
            (previous_count + admitted_count).cast("int").alias("cnt"),
            change_type.alias("change"),
            F.max(F.coalesce("msg_offset", "last_offset")).alias("last_offset"),
        )
    )
    state_table.publish(merged_state)
    return merged_state.drop("last_offset")
