"""Performance reports for past service runs, built from the micro-batch attempt log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk.functions.values import zero_if_null, rate_per_second
from riskdesk.operators.running import exact_percentile, with_ranks
from riskdesk.operators.throughput import (
    DEFAULT_REPORT_AFTER,
    cumulative_throughput,
    final_attempt,
    is_complete,
)
from riskdesk.sources.tables import TableReader
from riskdesk.workspace import materialize


def throughput_report(
    spark: SparkSession, data_dir: str, *, report_after: int = DEFAULT_REPORT_AFTER
) -> DataFrame:
    """Report cumulative rows and rows/second per batch once a run reaches ``report_after`` rows."""
    return cumulative_throughput(
        TableReader(spark, data_dir).read("batch_log"), report_after
    )


def run_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's processed and reprocessed rows, crashed attempts and batch durations."""
    attempts = TableReader(spark, data_dir).read("batch_log").distinct()
    last_attempt = final_attempt()
    duration_micros = F.unix_micros(last_attempt["finished_at"]) - F.unix_micros(
        last_attempt["started_at"]
    )
    batches = materialize(
        attempts.groupBy("run_id", "batch_id").agg(
            F.count("*").alias("attempts"),
            F.count_if(~is_complete()).alias("crashed"),
            F.sum(F.when(is_complete(), F.col("row_count"))).alias("rows_handled"),
            last_attempt["row_count"].alias("row_count"),
            duration_micros.alias("value"),
        )
    )
    rows_processed = zero_if_null(F.sum("row_count"))
    return (
        with_ranks(batches, "run_id", "batch_id")
        .groupBy("run_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("crashed").alias("crashed"),
            F.count("row_count").alias("batches"),
            rows_processed.alias("rows_done"),
            (zero_if_null(F.sum("rows_handled")) - rows_processed).alias("rows_redone"),
            (exact_percentile(95) / 1e6).alias("p95_seconds"),
            rate_per_second(rows_processed, F.sum("value") / 1e6).alias(
                "rows_per_second"
            ),
        )
    )
