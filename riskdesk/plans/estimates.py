"""Capacity estimates from mergeable sketches, using one pass and a fixed-size shuffle per task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskdesk.functions.features import column_or_default
from riskdesk.functions.times import utc_day
from riskdesk.sources.tables import TableReader

REPORTED_PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# Theta sketches with 2**14 entries are exact up to that many clients, with about 0.8% error
# above it. The result is unaffected by input order or duplicates.
_SKETCH_LOG_ENTRIES = 14

# KLL sketches of this size have a rank error of about 0.014%; 0.1% is seven standard deviations.
_QUANTILE_SKETCH_SIZE = 8192

# A frequent-items sketch tracking n clients has an error of at most 2.7 / n of all requests.
_TRACKED_PER_HEAVY_CLIENT = 50

# Partial sketches are first merged in this many groups so that no single task receives them all.
_MERGE_GROUPS = 256


def _merge_group_id() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _read_requests_with_client_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        TableReader(spark, data_dir).requests().filter(F.col("client_id").isNotNull())
    )


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct client counts.

    The cumulative count is the size of the quota state.
    """
    merged_sketch = F.theta_union_agg("clients", _SKETCH_LOG_ENTRIES)
    daily_df = (
        _read_requests_with_client_id(spark, data_dir)
        .select("client_id", utc_day("sent_at").alias("day"), _merge_group_id())
        .groupBy("day", "merge_group")
        .agg(
            F.count("*").alias("requests"),
            F.theta_sketch_agg("client_id", _SKETCH_LOG_ENTRIES).alias("clients"),
        )
        .groupBy("day")
        .agg(F.sum("requests").alias("requests"), merged_sketch.alias("clients"))
    )
    # These unpartitioned windows only process one sketch per calendar day.
    date_window = Window.orderBy(F.unix_date("day"))
    frame_starts = {
        "clients_day": 0,
        "clients_week": -6,
        "clients_to_date": Window.unboundedPreceding,
    }
    estimates = [
        F.theta_sketch_estimate(
            merged_sketch.over(date_window.rangeBetween(start, 0))
        ).alias(name)
        for name, start in frame_starts.items()
    ]
    return daily_df.select("day", "requests", *estimates)


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = REPORTED_PERCENTS
) -> DataFrame:
    """Estimate percentiles of raw income, raw wealth and predicted risk over scorable records."""
    measures = ("income", "wealth", "risk_propensity")
    probabilities = F.lit([percent / 100 for percent in percents])
    sketches = [
        F.kll_sketch_agg_float(column_or_default(name), _QUANTILE_SKETCH_SIZE).alias(
            name
        )
        for name in measures
    ]
    merged_sketch = F.kll_merge_agg_float("sketch", _QUANTILE_SKETCH_SIZE)
    return (
        TableReader(spark, data_dir)
        .scored()
        .select(*measures, _merge_group_id())
        .groupBy("merge_group")
        .agg(F.count("*").alias("records"), *sketches)
        .unpivot("records", measures, "measure", "sketch")
        .groupBy("measure")
        .agg(
            F.sum("records").alias("records"),
            F.kll_sketch_get_quantile_float(merged_sketch, probabilities).alias(
                "estimates"
            ),
        )
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .select(
            "measure",
            F.lit(list(percents))[F.col("index")].alias("percent"),
            "records",
            F.col("estimate").cast("double"),
        )
    )


def approx_heavy_clients(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: clients that send at least ``share`` of all requests with a client id.

    The estimation error is below ``share / 10`` of those requests. The threshold is lowered by
    that margin to avoid false negatives, so clients slightly below ``share`` may be included.
    """
    threshold = 0.9 * share
    max_tracked = math.ceil(_TRACKED_PER_HEAVY_CLIENT / share)
    top_k = math.ceil(1 / threshold)
    return (
        _read_requests_with_client_id(spark, data_dir)
        .select("client_id", _merge_group_id())
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("requests"),
            F.expr(f"approx_top_k_accumulate(client_id, {max_tracked})").alias(
                "sketch"
            ),
        )
        # Without a grouping key, an empty partition emits an empty sketch that cannot be merged.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("requests").alias("total_requests"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_requests")
        .toDF("client_id", "estimated_requests", "total_requests")
        .filter(F.col("estimated_requests") >= F.col("total_requests") * threshold)
    )
