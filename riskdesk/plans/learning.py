"""Training jobs that refit the feature transforms, scaler and network used by the service."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk.functions.features import (
    BOXCOX_EXPONENTS,
    FEATURES,
    FLAG_COLUMNS,
    risk_label,
)
from riskdesk.model.fitting import (
    estimate_boxcox,
    fit_logistic_regression,
    estimate_ridge,
    estimate_scaler,
)
from riskdesk.model.registry import scalers_to_dataframe
from riskdesk.model.segments import with_segments
from riskdesk.model.training import train_network
from riskdesk.operators.scoring import (
    select_labelled,
    get_latest_scorable_records,
    prediction,
    build_features,
    scaled_features,
    scorable,
)
from riskdesk.sources.tables import TableReader
from riskdesk.workspace import (
    run_concurrently,
    get_job_folder,
    materialize,
    create_small_dataframe,
)


def _is_holdout() -> Column:
    """Flag the 20% holdout set, which is scored but excluded from training."""
    return F.col("id") % 5 == 0


def fit_scaler(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "refit",
    output: str | None = None,
) -> DataFrame:
    """Compute each feature's mean and population standard deviation over all scorable records.

    If there are any scorable records, writes the statistics as the scaler for ``model`` to the
    ``scaler_params`` table in ``output``. The table must not already exist.
    """
    record_count, scaler = estimate_scaler(
        build_features(scorable(TableReader(spark, data_dir).read("needs")))
    )
    mean = scale = [None] * len(FEATURES)
    if scaler is not None:
        mean, scale = scaler.mean.tolist(), scaler.scale.tolist()
        output_tables = TableReader(spark, get_job_folder(spark, output).path)
        output_tables.create(
            "scaler_params", scalers_to_dataframe(spark, {model: scaler})
        )
    return create_small_dataframe(
        spark,
        [
            (i + 1, name, record_count, mean[i], scale[i])
            for i, name in enumerate(FEATURES)
        ],
        "feature_no int, feature string, records long, mean double, scale double",
    )


def fit_boxcox_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the best-fit Box-Cox exponents in [-2, 2] for the current income and wealth data."""
    fits = estimate_boxcox(
        TableReader(spark, data_dir).read("needs"), list(BOXCOX_EXPONENTS)
    )
    return create_small_dataframe(
        spark,
        [(feature, *fit) for feature, fit in fits.items()],
        "feature string, records long, exponent double, log_likelihood double",
    )


def fit_linear_risk_baseline(
    spark: SparkSession, data_dir: str, *, penalty: float = 0.001
) -> DataFrame:
    """Fit a baseline ridge regression of assessed risk on the live model's input features."""
    tables = TableReader(spark, data_dir)
    feature_cols = [
        value.alias(name) for name, value in scaled_features(tables.scaler()).items()
    ]
    train_df = build_features(select_labelled(tables.read("needs"))).select(
        *feature_cols, "label"
    )
    record_count, coefficients = estimate_ridge(train_df, penalty)
    return create_small_dataframe(
        spark,
        [
            (term, value, record_count)
            for term, value in zip(("intercept", *FEATURES), coefficients)
        ],
        "term string, coefficient double, records long",
    )


def train_risk_network(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "retrained",
    hidden_units: int = 16,
    passes: int = 12,
    output: str | None = None,
) -> DataFrame:
    """Train a network on the labelled records, publish it, and score every scorable record.

    Writes ``scaler_params`` and ``model_layers`` to ``output``; neither table may already exist.
    The service can use that folder as its ``models_dir``. Predictions use the model reloaded
    from storage. To evaluate them, compare with ``label`` where ``held_out`` is true.
    """
    needs = TableReader(spark, data_dir).read_spread("needs")
    train_df = build_features(select_labelled(needs.filter(~_is_holdout()))).select(
        *FEATURES, "label"
    )
    trained_model = train_network(materialize(train_df), model, hidden_units, passes)

    output_tables = TableReader(spark, get_job_folder(spark, output).path)
    output_tables.create_model(trained_model)
    return scorable(needs).select(
        "id",
        _is_holdout().alias("held_out"),
        risk_label().alias("label"),
        prediction(output_tables.model(model)).alias("prediction"),
    )


def learn_investment_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each scorable record's two investment need probabilities from its other features."""
    feature_names = [name for name in FEATURES if name not in FLAG_COLUMNS]
    labels = {f"stated_{flag}": F.col(flag) for flag in FLAG_COLUMNS}
    needs = TableReader(spark, data_dir).read_spread("needs")
    features_df = build_features(scorable(needs).withColumns(labels))
    records = materialize(features_df.select("id", *feature_names, *labels))
    train_df = records.filter(~_is_holdout())
    fit_tasks = [
        partial(fit_logistic_regression, train_df, feature_names, label)
        for label in labels
    ]
    p_income, p_accumulation = run_concurrently(spark, *fit_tasks)
    return records.select(
        "id",
        _is_holdout().alias("held_out"),
        p_income.alias("p_income"),
        p_accumulation.alias("p_accumulation"),
    )


def cluster_client_profiles(
    spark: SparkSession, data_dir: str, *, segments: int = 6
) -> DataFrame:
    """Cluster clients by the scaled features of their latest scorable record."""
    tables = TableReader(spark, data_dir)
    latest_df = build_features(get_latest_scorable_records(tables.read_spread("needs")))
    scaled_df = latest_df.withColumns(scaled_features(tables.scaler()))
    with tables.bounded_tasks("needs"):
        points = materialize(scaled_df.select("client_id", "id", *FEATURES))
    return with_segments(points, FEATURES, segments).drop(*FEATURES)
