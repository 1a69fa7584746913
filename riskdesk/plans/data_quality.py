"""Data quality and drift monitoring for model inputs and outputs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskdesk.functions.features import (
    FEATURES,
    INPUT_COLUMNS,
    feature_columns,
    column_or_default,
)
from riskdesk.functions.times import utc_day
from riskdesk.functions.values import finite_or_null, is_finite
from riskdesk.operators.running import exact_percentile, with_ranks
from riskdesk.operators.scoring import (
    prediction,
    build_features,
    scaled_features,
    scorable,
)
from riskdesk.sources.tables import TableReader
from riskdesk.workspace import materialize, create_small_dataframe

_SCORE_BINS = 10


def _build_input_histogram(needs_df: DataFrame) -> DataFrame:
    """Count each distinct value per input column; ``input_no`` indexes ``INPUT_COLUMNS``."""
    values = F.array(*(F.col(name).cast("double") for name in INPUT_COLUMNS))
    unpivoted_df = needs_df.select(F.posexplode(values).alias("input_no", "value"))
    return unpivoted_df.groupBy("input_no", "value").count()


def profile_needs_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw input: null and invalid values masked by scoring, and finite value stats."""
    value = F.col("value")
    count = F.col("count")
    finite_value = finite_or_null(F.col("value"))
    conditions = {
        "null_count": value.isNull(),
        "not_finite": ~is_finite(value),
        "finite": finite_value.isNotNull(),
        "zeros": finite_value == 0,
        "negatives": finite_value < 0,
    }
    counts = {
        name: F.sum(F.when(condition, count)) for name, condition in conditions.items()
    }
    profiles_df = (
        _build_input_histogram(TableReader(spark, data_dir).read("needs"))
        .groupBy("input_no")
        .agg(
            *(total.alias(name) for name, total in counts.items()),
            F.count(finite_value).alias("distinct_values"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            (F.sum(finite_value * count) / counts["finite"]).alias("mean_value"),
        )
    )
    column_names_df = create_small_dataframe(
        spark, list(enumerate(INPUT_COLUMNS)), "input_no int, column_name string"
    )
    named_profiles_df = column_names_df.join(profiles_df, "input_no", "left").drop(
        "input_no"
    )
    return named_profiles_df.fillna(0, [*counts, "distinct_values"])


def duplicate_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate forms: groups of records that are identical except for ``id``.

    Each duplicate triggers a notification that uses client quota, and adds weight in every fit.
    """
    needs_df = TableReader(spark, data_dir).read("needs")
    return (
        needs_df.groupBy(needs_df.drop("id").columns)
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count("*").alias("records"),
        )
        .filter(F.col("records") > 1)
        .select("first_id", "last_id", "client_id", "inserted_at", "records")
    )


def _compute_input_medians(needs_df: DataFrame) -> dict[str, float]:
    """Return the exact lower median of each input's finite values, or 0 if it has none."""
    histogram_df = materialize(
        _build_input_histogram(needs_df).filter(is_finite(F.col("value")))
    )
    ranked_df = with_ranks(histogram_df, "input_no", weight="count")
    medians = dict(ranked_df.groupBy("input_no").agg(exact_percentile(50)).collect())
    return {name: medians.get(i, 0) for i, name in enumerate(INPUT_COLUMNS)}


def null_default_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions under zero and median imputation for records with missing inputs."""
    tables = TableReader(spark, data_dir)
    needs_df = tables.read("needs")
    model = tables.model()
    imputed = {
        name: column_or_default(name, median)
        for name, median in _compute_input_medians(needs_df).items()
    }
    missing_count = sum(F.col(name).isNull().cast("int") for name in INPUT_COLUMNS)
    return needs_df.filter(missing_count > 0).select(
        "id",
        missing_count.alias("missing"),
        prediction(model).alias("risk_with_zero"),
        prediction(model, feature_columns(**imputed)).alias("risk_with_median"),
    )


def feature_drift_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    outlier_threshold: float = 3.0,
    drift_threshold: float = 0.5,
) -> DataFrame:
    """Measure each feature's daily drift from the population the live scaler was fitted on.

    All values are in standardized units: that population has mean 0 and standard deviation 1.
    """
    tables = TableReader(spark, data_dir)
    scaled_df = build_features(scorable(tables.read("needs"))).withColumns(
        scaled_features(tables.scaler())
    )
    summaries = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("records"),
            F.avg(name).alias("mean_scaled"),
            F.stddev_pop(name).alias("sd_scaled"),
            F.count_if(F.abs(name) > outlier_threshold).alias("outliers"),
        )
        for name in FEATURES
    ]
    return (
        scaled_df.groupBy(utc_day("inserted_at").alias("day"))
        .agg(F.array(*summaries).alias("summaries"))
        .select("day", F.inline("summaries"))
        .withColumn("drifted", F.abs("mean_scaled") > drift_threshold)
    )


def score_drift_daily(
    spark: SparkSession, data_dir: str, *, baseline_days: int = 7
) -> DataFrame:
    """Compute the daily population stability index (PSI) of the predictions.

    The baseline is the first ``baseline_days`` days. Add-one smoothing across the ten bins
    gives empty bins a nonzero share.
    """
    risk = F.col("risk_propensity").cast("double")
    bin_index = F.floor(
        F.least(F.greatest(risk * _SCORE_BINS, F.lit(0)), F.lit(_SCORE_BINS - 1))
    )
    bin_columns = [f"bin_{i}" for i in range(_SCORE_BINS)]
    daily_df = (
        TableReader(spark, data_dir)
        .scored()
        .withColumn("bin_no", bin_index)
        .groupBy(utc_day("inserted_at").alias("day"))
        .agg(
            F.count("*").alias("records"),
            F.avg(risk).alias("mean_risk"),
            *(
                F.count_if(F.col("bin_no") == i).alias(name)
                for i, name in enumerate(bin_columns)
            ),
        )
    )

    # With one row per calendar day, the data is small enough for an unpartitioned window.
    global_window = Window.partitionBy()
    daily_df = daily_df.withColumn(
        "day_no", F.datediff("day", F.min("day").over(global_window))
    )

    def baseline_count(name: str):
        return F.sum(F.when(F.col("day_no") < baseline_days, F.col(name))).over(
            global_window
        )

    def psi_term(name: str):
        actual_share = (F.col(name) + 1) / (F.col("records") + _SCORE_BINS)
        expected_share = (baseline_count(name) + 1) / (
            baseline_count("records") + _SCORE_BINS
        )
        return (actual_share - expected_share) * F.log(actual_share / expected_share)

    return daily_df.select(
        "day", "records", "mean_risk", sum(map(psi_term, bin_columns)).alias("psi")
    )
