"""Model evaluation, comparison and explainability jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk.functions.features import (
    BOXCOX_EXPONENTS,
    FEATURES,
    FLAG_COLUMNS,
    feature_columns,
    advice_flag_columns,
)
from riskdesk.model.registry import CANDIDATE, LIVE
from riskdesk.operators.running import (
    group_sum,
    running_row_number,
    with_running_aggregates,
)
from riskdesk.operators.scoring import (
    explain_prediction,
    select_labelled,
    prediction,
    scorable,
)
from riskdesk.sources.tables import TableReader
from riskdesk.workspace import materialize, create_small_dataframe

# Raw income and wealth values, in thousands, at which partial dependence is evaluated.
PARTIAL_DEPENDENCE_GRID = (10, 25, 50, 100, 250, 500)


def _build_error_metrics(model_name: str, predicted_risk: Column) -> Column:
    label = F.col("label").cast("double")
    error = predicted_risk.cast("double") - label
    mse = F.avg(error * error)
    return F.struct(
        F.lit(model_name).alias("model"),
        F.count("*").alias("records"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        F.when(F.min(label) < F.max(label), 1 - mse / F.var_pop(label)).alias("r2"),
    )


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every stored model's error metrics against the questionnaire labels in one pass."""
    tables = TableReader(spark, data_dir)
    models = tables.models()
    predicted_risks = F.array(*(prediction(model) for model in models.values()))
    metrics = [
        _build_error_metrics(name, F.col("risks")[index])
        for index, name in enumerate(models)
    ]
    return (
        select_labelled(tables.read("needs"))
        .select("label", predicted_risks.alias("risks"))
        .agg(F.array(*metrics).alias("measures"))
        .select(F.inline("measures"))
    )


def model_calibration(
    spark: SparkSession, data_dir: str, *, model: str = LIVE
) -> DataFrame:
    """Compare mean predicted and assessed risk within each exact prediction decile."""
    tables = TableReader(spark, data_dir)
    predicted_risk = prediction(tables.model(model)).alias("risk")
    scored_df = materialize(
        select_labelled(tables.read("needs")).select("id", "label", predicted_risk)
    )
    ranked_df = with_running_aggregates(
        scored_df,
        None,
        ["risk", "id"],
        rank=running_row_number(),
        total=group_sum(F.lit(1)),
    )
    decile = F.expr("10 * (rank - 1) DIV total + 1").cast("int")
    return ranked_df.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("records"),
        F.min("risk").alias("min_prediction"),
        F.max("risk").alias("max_prediction"),
        F.avg("risk").alias("mean_prediction"),
        F.avg("label").alias("mean_label"),
    )


def compare_candidate_model(
    spark: SparkSession, data_dir: str, *, candidate: str = CANDIDATE
) -> DataFrame:
    """Compare live and candidate predictions per record, counting products kept, gained and lost.

    Both models use the same flags, so the products suitable at the lower prediction are a subset
    of those at the higher one. Comparing the two product counts is therefore sufficient.
    """
    tables = TableReader(spark, data_dir)
    models = tables.models(LIVE, candidate)
    catalogue = tables.catalogue()
    records = scorable(tables.read_spread("needs")).withColumns(advice_flag_columns())
    scored_df = records.select(
        "id",
        *FLAG_COLUMNS,
        prediction(models[LIVE]).alias("live_risk"),
        prediction(models[candidate]).alias("candidate_risk"),
    )
    product_counts = catalogue.with_count(scored_df, "live_risk", "before")
    product_counts = catalogue.with_count(product_counts, "candidate_risk", "after")
    kept_count = F.least("before", "after")
    return product_counts.select(
        "id",
        "live_risk",
        "candidate_risk",
        kept_count.alias("kept"),
        (F.col("after") - kept_count).alias("gained"),
        (F.col("before") - kept_count).alias("lost"),
    )


def explain_predictions(
    spark: SparkSession, data_dir: str, *, model: str = LIVE
) -> DataFrame:
    """Return the feature whose deviation from the mean most affects each record's prediction."""
    tables = TableReader(spark, data_dir)
    records = scorable(tables.read_spread("needs"))
    return records.select(
        "id", explain_prediction(tables.model(model)).alias("why")
    ).select(
        "id",
        "why.risk_propensity",
        F.lit(list(FEATURES))[F.col("why.feature_index")].alias("top_feature"),
        F.col("why.effect").alias("top_effect"),
    )


def partial_dependence(
    spark: SparkSession,
    data_dir: str,
    *,
    amounts: Sequence[int] = PARTIAL_DEPENDENCE_GRID
) -> DataFrame:
    """Compute the mean prediction and product count with income or wealth fixed at each amount."""
    tables = TableReader(spark, data_dir)
    model = tables.model()
    grid = [(feature, amount) for feature in BOXCOX_EXPONENTS for amount in amounts]
    predicted_risks = [
        prediction(model, feature_columns(**{feature: F.lit(amount).cast("float")}))
        for feature, amount in grid
    ]
    scored_df = (
        scorable(tables.read_spread("needs"))
        .withColumns(advice_flag_columns())
        .select(*FLAG_COLUMNS, F.array(*predicted_risks).alias("risks"))
        .select(
            *FLAG_COLUMNS, F.posexplode("risks").alias("case_no", "risk_propensity")
        )
        .filter(F.col("risk_propensity").isNotNull())
    )
    means = (
        tables.catalogue()
        .with_count(scored_df)
        .groupBy("case_no")
        .agg(
            F.count("*").alias("records"),
            F.avg("risk_propensity").alias("mean_risk"),
            F.avg("product_count").alias("mean_products"),
        )
    )
    grid_rows = [(index, *point) for index, point in enumerate(grid)]
    grid_df = create_small_dataframe(
        spark, grid_rows, "case_no int, feature string, amount int"
    )
    return grid_df.join(means, "case_no", "left").fillna(0, ["records"]).drop("case_no")
