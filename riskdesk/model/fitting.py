"""Fit preprocessing steps and linear models, collecting only aggregates to the driver."""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskdesk.functions.features import FEATURES
from riskdesk.functions.values import is_finite, literal_array
from riskdesk.model.network import Scaler
from riskdesk.operators.scoring import to_matrix
from riskdesk.workspace import materialize

# Box-Cox grid search: each pass evaluates a grid and narrows the range by a factor of 16.
_EXPONENT_RANGE = (-2.0, 2.0)
_GRID_POINTS = 33
_GRID_PASSES = 4


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of ``batch_fn`` over all batches; empty if there are no rows.

    ``batch_fn`` receives each Arrow batch as a matrix with one row per DataFrame column and
    returns a fixed-size array. Each task computes a partial sum, and the partial sums are
    combined in a shuffle keyed by array index.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(batch_fn(to_matrix(batch.columns)).ravel() for batch in batches)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"slot": np.arange(total.size), "term": total})

    partial_sums_df = df.mapInArrow(sum_partition, "slot long, term double")
    totals = partial_sums_df.groupBy("slot").agg(F.sum("term").alias("total")).toArrow()
    return totals.sort_by("slot")["total"].to_numpy()


def estimate_scaler(features_df: DataFrame) -> tuple[int, Scaler | None]:
    """Return the row count and a standard scaler for the prepared features (None if empty)."""
    stddevs = [
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(1.0)
        for name in FEATURES
    ]
    means = [F.avg(name) for name in FEATURES]
    count, mean, scale = features_df.agg(
        F.count("*"), F.array(means), F.array(stddevs)
    ).first()
    return count, Scaler(np.array(mean), np.array(scale)) if count else None


class BoxCoxFit(NamedTuple):
    """Box-Cox fit result for one column.

    The exponent and log-likelihood are None if the column has fewer than two distinct values.
    """

    records: int
    exponent: float | None = None
    log_likelihood: float | None = None


def estimate_boxcox(df: DataFrame, columns: Sequence[str]) -> dict[str, BoxCoxFit]:
    """Estimate each column's maximum-likelihood Box-Cox exponent from its finite positive values.

    The input is scanned once to build a histogram. The log-likelihood is concave in the
    exponent, so the maximum is always within one step of the best grid point.
    """
    amounts_df = df.unpivot([], list(columns), "feature", "amount")
    histogram_df = materialize(
        amounts_df.filter(is_finite(F.col("amount")) & (F.col("amount") > 0))
        .groupBy("feature", "amount")
        .count()
        .select("feature", F.log("amount").alias("log"), "count")
    )
    totals_df = histogram_df.groupBy("feature").agg(
        F.sum("count"), F.sum(F.col("log") * F.col("count")), F.count("*")
    )
    fits = dict.fromkeys(columns, BoxCoxFit(0))
    log_means = {}
    for feature, count, log_sum, distinct_count in totals_df.collect():
        fits[feature] = BoxCoxFit(count)
        if distinct_count > 1:
            log_means[feature] = log_sum / count

    ranges = dict.fromkeys(log_means, _EXPONENT_RANGE)
    for _ in range(_GRID_PASSES):
        grids = {
            name: np.linspace(*bounds, _GRID_POINTS).tolist()
            for name, bounds in ranges.items()
        }
        variances = _boxcox_variances(histogram_df, log_means, grids)
        for name, grid in grids.items():
            best_index = min(
                range(len(grid)), key=lambda index: variances[name, grid[index]]
            )
            ranges[name] = (
                grid[max(best_index - 1, 0)],
                grid[min(best_index + 1, len(grid) - 1)],
            )
            count = fits[name].records
            log_likelihood = -count * (
                log_means[name] + math.log(variances[name, grid[best_index]]) / 2
            )
            fits[name] = BoxCoxFit(count, grid[best_index], log_likelihood)
    return fits


def _boxcox_variances(
    histogram_df: DataFrame, log_means: dict[str, float], grids: dict[str, list[float]]
) -> dict[tuple[str, float], float]:
    """Return the variance of the transformed amounts per (feature, exponent); inf on overflow.

    Amounts are first divided by their geometric mean. This keeps the sums well scaled and
    makes the maximum-likelihood exponent the one with the lowest variance.
    """
    schema = StructType.fromDDL("exponent double, centre double")
    candidates = literal_array([], schema)
    for name, grid in grids.items():
        grid_rows = [
            {"exponent": exponent, "centre": log_means[name]} for exponent in grid
        ]
        candidates = F.when(
            F.col("feature") == name, literal_array(grid_rows, schema)
        ).otherwise(candidates)
    exponent = F.col("exponent")
    centered_log = F.col("log") - F.col("centre")
    transformed = F.when(exponent == 0, centered_log).otherwise(
        F.expm1(exponent * centered_log) / exponent
    )

    def weighted_mean(column: Column) -> Column:
        return F.sum(column * F.col("count")) / F.sum("count")

    variance = weighted_mean(F.col("value") ** 2) - weighted_mean(F.col("value")) ** 2
    variances_df = (
        histogram_df.select("*", F.inline(candidates))
        .withColumn("value", transformed)
        .groupBy("feature", "exponent")
        .agg(F.nanvl(variance, F.lit(math.inf)))
    )
    return {
        (name, exponent): variance
        for name, exponent, variance in variances_df.collect()
    }


def estimate_ridge(rows: DataFrame, penalty: float) -> tuple[int, list[float]]:
    """Fit a ridge regression of the last column on the others.

    Minimizes the mean squared error plus ``penalty`` times the sum of the squared weights by
    solving the normal equations, which are built in a single pass. Returns the row count and
    the coefficients, intercept first.
    """
    num_columns = len(rows.columns) + 1
    augmented_df = rows.select(F.lit(1.0).alias("constant"), "*")
    cross_products = sum_over_batches(augmented_df, lambda batch: batch @ batch.T)
    if not cross_products.size:
        return 0, []
    count = cross_products[0]
    moments = cross_products.reshape(num_columns, num_columns) / count
    penalty_matrix = np.diag([0.0] + [penalty] * (num_columns - 2))
    return (
        int(count),
        np.linalg.solve(moments[:-1, :-1] + penalty_matrix, moments[:-1, -1]).tolist(),
    )


def fit_logistic_regression(
    rows: DataFrame, feature_cols: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression on the rows labeled 0 or 1.

    Returns the probability of class 1 as a plain column expression, or a constant 0.5 if there
    are no labeled rows.
    """
    labeled_df = rows.filter(F.col(label).isin(0, 1))
    if labeled_df.isEmpty():
        return F.lit(0.5)
    train_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(labeled_df)
    model = LogisticRegression(labelCol=label, family="binomial", regParam=1e-4).fit(
        train_df
    )
    terms = (
        F.col(name) * weight
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
