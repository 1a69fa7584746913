"""Predicted risk reports by client and client segment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk import schemas
from riskdesk.operators.running import (
    preceding_max,
    running_row_number,
    running_sum,
    with_running_aggregates,
)
from riskdesk.operators.scoring import get_latest_scorable_records, score
from riskdesk.sources.tables import TableReader
from riskdesk.workspace import materialize

RISK_BANDS = ("low", "medium", "high")


def _risk_band(risk: Column) -> Column:
    return F.when(risk < 0.25, "low").when(risk < 0.5, "medium").otherwise("high")


def _age_band(age: Column) -> Column:
    return (
        F.when(age.isNull(), "unknown")
        .when(age < 35, "under_35")
        .when(age < 55, "35_to_54")
        .otherwise("55_plus")
    )


def latest_client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's risk and product count, based on its latest scorable record.

    Deduplication happens before scoring, so inference runs on only one record per client.
    """
    tables = TableReader(spark, data_dir)
    with tables.bounded_tasks("needs"):
        latest_df = materialize(
            get_latest_scorable_records(tables.read_spread("needs"))
        )
    profiles_df = tables.catalogue().with_count(score(latest_df, tables.model()))
    return profiles_df.select(
        "client_id",
        "id",
        "inserted_at",
        *schemas.SCORE_COLUMNS,
        "product_count",
        "records",
    )


def client_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each client's SCD Type 2 risk band history; ``valid_to`` is null for the last period."""
    tables = TableReader(spark, data_dir)
    client_needs_df = tables.read_spread("needs").filter(F.col("client_id").isNotNull())
    band = _risk_band(F.col("risk_propensity")).alias("band")
    scored_df = score(client_needs_df, tables.model())
    records_df = materialize(scored_df.select("client_id", "id", "inserted_at", band))

    # Order newest first so that a running aggregate gives each record its successor's timestamp.
    descending_keys = {
        "back_time": -F.unix_micros("inserted_at"),
        "back_id": F.bitwise_not("id"),
    }
    running_df = with_running_aggregates(
        records_df.withColumns(descending_keys),
        "client_id",
        list(descending_keys),
        step=running_row_number(),
        successor=preceding_max("back_time"),
        **{
            name: running_sum((F.col("band") == name).cast("int"))
            for name in RISK_BANDS
        },
    )
    # Gaps and islands: the running count of records in other bands is constant within a period.
    same_band_count = F.coalesce(
        *(F.when(F.col("band") == name, F.col(name)) for name in RISK_BANDS)
    )
    return (
        running_df.groupBy(
            "client_id", "band", (F.col("step") - same_band_count).alias("period")
        )
        .agg(
            F.max_by("id", "step").alias("first_id"),
            F.min("inserted_at").alias("valid_from"),
            F.timestamp_micros(-F.min_by("successor", "step")).alias("valid_to"),
            F.count("*").alias("records"),
        )
        .select("client_id", "first_id", "band", "valid_from", "valid_to", "records")
    )


def risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk and product counts by age band and gender code; 'all' marks subtotals.

    Records are pre-aggregated by segment and client because the cube quadruples its input rows.
    """
    tables = TableReader(spark, data_dir)
    segments = {
        "age_band": _age_band(F.col("age")),
        "gender_code": F.coalesce(F.col("gender").cast("string"), F.lit("unknown")),
    }
    risk = F.col("risk_propensity").cast("double")
    client_stats_df = (
        tables.catalogue()
        .with_count(tables.scored())
        .withColumns(segments)
        .groupBy(*segments, "client_id")
        .agg(
            F.count("*").alias("records"),
            F.sum(risk).alias("risks"),
            F.sum(risk * risk).alias("squares"),
            F.min(risk).alias("least"),
            F.max(risk).alias("greatest"),
            F.sum("product_count").alias("products"),
        )
    )

    def mean(sum_col: str) -> Column:
        return F.sum(sum_col) / F.sum("records")

    # Guard against floating-point error giving identical risks a tiny, possibly negative variance.
    variance = F.when(
        F.min("least") < F.max("greatest"), mean("squares") - mean("risks") ** 2
    )
    return (
        client_stats_df.cube(*segments)
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("client_id").alias("clients"),
            mean("risks").alias("mean_risk"),
            F.sqrt(F.greatest(variance, F.lit(0))).alias("sd_risk"),
            mean("products").alias("mean_products"),
        )
        .fillna("all", list(segments))
    )
