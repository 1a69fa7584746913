"""Streaming monitors for request rate, client bursts and product demand.

Each updates a table under ``output`` after every micro-batch. By default, messages are counted
no matter how late they arrive. Setting ``lateness`` adds a watermark to bound the state. Messages
are then replayed in arrival order, and one can be dropped only if it was sent at least
``lateness`` before a message that arrived earlier. Drops are logged as warnings.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk.functions.features import FLAG_COLUMNS
from riskdesk.functions.times import format_interval, utc_day
from riskdesk.functions.values import zero_if_null
from riskdesk.operators.advice import Catalogue
from riskdesk.operators.messages import parse_messages, parse_requests
from riskdesk.operators.quota import DEFAULT_QUOTA
from riskdesk.operators.scoring import score
from riskdesk.sinks.copies import BucketedRecordCopy
from riskdesk.sinks.tables import KeyedTable
from riskdesk.sources.tables import TableReader
from riskdesk.streaming.admission import Admissions, admission_query
from riskdesk.streaming.queries import (
    Query,
    apply_watermark,
    cached,
    build_foreach_batch_query,
)
from riskdesk.streaming.replay import Replay, run_on_messages
from riskdesk.workspace import get_job_folder

_RATE_SCHEMA = (
    "window_start timestamp, messages long, requests long, invalid long, payload_bytes long, "
    "requests_per_second double"
)
_BURST_SCHEMA = (
    "client_id long, window_start timestamp, requests long, first_offset long"
)


def stream_request_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    window: timedelta = timedelta(minutes=10),
    lateness: timedelta | None = None,
    output: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Count messages, requests, invalid messages and payload bytes per ``sent_at`` window."""
    tables = TableReader(spark, data_dir)
    folder = get_job_folder(spark, output)
    metrics = {
        "messages": F.count("*"),
        "requests": F.count("id"),
        "invalid": F.count_if(F.col("id").isNull()),
        "payload_bytes": zero_if_null(F.sum(F.length("payload"))),
        "requests_per_second": F.count("id") / window.total_seconds(),
    }
    rate_table = KeyedTable(folder / "request_rate", _RATE_SCHEMA, ["window_start"])

    def build_query(messages_df: DataFrame) -> Query:
        rates_df = (
            apply_watermark(parse_messages(messages_df), lateness)
            .groupBy(F.window("sent_at", format_interval(window)))
            .agg(*(expr.alias(name) for name, expr in metrics.items()))
            .select(F.col("window.start").alias("window_start"), *metrics)
        )
        return build_foreach_batch_query(
            rates_df, rate_table.upsert, folder / "checkpoint"
        )

    run_on_messages(
        tables, folder, build_query, in_order=lateness is not None, batches=batches
    )
    return rate_table.read()


def stream_client_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_requests: int = 8,
    window: timedelta = timedelta(minutes=10),
    slide: timedelta = timedelta(minutes=5),
    lateness: timedelta | None = None,
    output: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Emit an alert for each client and sliding window with at least ``min_requests`` requests."""
    tables = TableReader(spark, data_dir)
    folder = get_job_folder(spark, output)
    burst_table = KeyedTable(
        folder / "bursts", _BURST_SCHEMA, ["client_id", "window_start"]
    )

    def build_query(messages_df: DataFrame) -> Query:
        alerts_df = (
            apply_watermark(parse_requests(messages_df), lateness)
            .groupBy(
                "client_id",
                F.window("sent_at", format_interval(window), format_interval(slide)),
            )
            .agg(
                F.count("*").alias("requests"),
                F.min("msg_offset").alias("first_offset"),
            )
            .filter(F.col("requests") >= min_requests)
            .withColumn("window_start", F.col("window.start"))
        )
        return build_foreach_batch_query(
            alerts_df.drop("window"), burst_table.upsert, folder / "checkpoint"
        )

    run_on_messages(
        tables, folder, build_query, in_order=lateness is not None, batches=batches
    )
    return burst_table.read()


def _aggregate_daily_demand(scored_df: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Compute partial sums per day and product from records with a daily request ``count``.

    Records with the same flags and product count match the same products, so they are
    pre-aggregated before being matched against the catalogue.
    """
    grouped_df = (
        catalogue.with_count(scored_df)
        .groupBy("day", *FLAG_COLUMNS, "product_count")
        .agg(
            F.sum("count").alias("advised"),
            F.sum(F.col("count") * F.col("risk_propensity").cast("double")).alias(
                "risk_sum"
            ),
            F.max("risk_propensity").alias("risk_propensity"),
        )
    )
    return catalogue.matches(grouped_df).select(
        "day", "product.product_id", "advised", "risk_sum"
    )


def stream_product_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    quota: int = DEFAULT_QUOTA,
    output: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Compute recommendation counts and mean risk of served requests per send date and product."""
    tables = TableReader(spark, data_dir)
    folder = get_job_folder(spark, output)
    model = tables.model()
    catalogue = tables.catalogue()
    records = BucketedRecordCopy(tables, folder / "needs")
    key_columns = ["day", "product_id"]
    demand_table = KeyedTable(
        folder / "product_demand",
        "day date, product_id long, advised long, risk_sum double",
        key_columns,
    )

    def update_totals(batch: Admissions) -> None:
        request_counts_df = batch.admitted.groupBy(
            "id", utc_day("sent_at").alias("day")
        ).count()
        with cached(request_counts_df):
            scored_df = score(records.lookup(request_counts_df), model)
            increments_df = _aggregate_daily_demand(scored_df, catalogue).withColumn(
                "changed", F.lit(True)
            )
            # Start from the totals before this batch so that replaying it is idempotent.
            updates_df = (
                demand_table.read(before=batch.batch_id)
                .unionByName(increments_df, allowMissingColumns=True)
                .groupBy(*key_columns)
                .agg(
                    F.sum("advised").alias("advised"),
                    F.sum("risk_sum").alias("risk_sum"),
                    F.bool_or("changed").alias("changed"),
                )
                .filter("changed")
            )
            demand_table.upsert(updates_df, batch.batch_id)

    replay = Replay(tables, "notifications", folder, batches)
    replay.run(
        admission_query(replay.stream(), update_totals, folder / "checkpoint", quota)
    )
    mean_risk = (F.col("risk_sum") / F.col("advised")).alias("mean_risk")
    return demand_table.read().select(*key_columns, "advised", mean_risk)
