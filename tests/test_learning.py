"""Test fitted models against reference computations and for accuracy on held-out records."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskdesk.functions.features import FEATURES
from riskdesk.plans import learning
from riskdesk.plans.shared_sql import scaled_vectors_sql, with_shared_ctes
from riskdesk.sources.tables import TableReader
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.datasets import make_record, write_tables

EXAMPLES_QUERY = with_shared_ctes(f"""
    SELECT f.*, scaled, client_id, inserted_at,
           CASE WHEN risk_propensity BETWEEN 0 AND 1 THEN risk_propensity END AS assessed,
           n.income_investment AS stated_income, n.accumulation_investment AS stated_accumulation
    FROM prepared f JOIN needs n USING (id)
    JOIN ({scaled_vectors_sql("prepared", "model = 'live'")}) USING (id)
""")


def load_examples(data_dir):
    return run_sql(EXAMPLES_QUERY, data_dir).to_pandas()


def build_design_matrix(examples):
    return np.column_stack([np.ones(len(examples)), np.stack(examples.scaled)])


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_stored_scaler_standardises_features(spark, awkward_dir, output):
    learning.fit_scaler(spark, awkward_dir, model="refit", output=output)
    features = load_examples(awkward_dir)[list(FEATURES)].to_numpy(float).T
    scaled = TableReader(spark, output).scaler("refit").transform(features)
    assert scaled.mean(axis=1) == pytest.approx(0, abs=1e-9)
    assert scaled.std(axis=1) == pytest.approx(1)


def log_likelihood(amounts, exponent):
    logs = np.log(amounts)
    transformed = np.expm1(exponent * logs) / exponent if exponent else logs
    return (exponent - 1) * logs.sum() - len(logs) / 2 * np.log(transformed.var())


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_boxcox_exponents_match_grid_search(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    needs = pq.read_table(f"{data_dir}/needs.parquet")
    for fit in learning.fit_boxcox_lambdas(spark, data_dir).collect():
        amounts = needs[fit.feature].to_numpy().astype(float)
        amounts = amounts[np.isfinite(amounts) & (amounts > 0)]
        best_exponent = max(
            np.linspace(-2, 2, 8001),
            key=lambda exponent: log_likelihood(amounts, exponent),
        )
        assert fit.records == len(amounts)
        assert fit.exponent == pytest.approx(best_exponent, abs=0.0005)
        assert fit.log_likelihood == pytest.approx(
            log_likelihood(amounts, fit.exponent), rel=1e-9
        )


def test_boxcox_exponent_is_null_for_constant_feature(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, needs=[make_record(n, income=0.0, wealth=5.0) for n in range(3)]
    )
    fits = learning.fit_boxcox_lambdas(spark, data_dir)
    assert collect_sorted_rows(fits) == [
        ("income", 0, None, None),
        ("wealth", 3, None, None),
    ]


def test_linear_baseline_matches_ridge_solution(spark, awkward_dir):
    examples = load_examples(awkward_dir).dropna(subset="assessed")
    penalties = np.sqrt(0.001 * len(examples)) * np.eye(10)[1:]
    inputs = np.vstack([build_design_matrix(examples), penalties])
    labels = [*examples.assessed, *[0] * 9]
    expected = dict(zip(("intercept", *FEATURES), np.linalg.lstsq(inputs, labels)[0]))
    fit = learning.fit_linear_risk_baseline(spark, awkward_dir).collect()
    assert {row.term: row.coefficient for row in fit} == pytest.approx(expected)
    assert {row.records for row in fit} == {len(examples)}


def test_network_outperforms_mean_and_linear_baselines_on_held_out_records(
    spark, larger_sample_dir
):
    examples = load_examples(larger_sample_dir)
    predictions = (
        learning.train_risk_network(spark, larger_sample_dir).toArrow().to_pandas()
    )
    assert sorted(predictions.id) == sorted(examples.id)
    assert predictions.prediction.between(0, 1).all()

    labelled = predictions.merge(examples, on="id").dropna(subset="assessed")
    assert labelled.label.equals(labelled.assessed)
    test = labelled[labelled.held_out]
    train = labelled[~labelled.held_out]
    linear_predictions = (
        build_design_matrix(test)
        @ np.linalg.lstsq(build_design_matrix(train), train.label)[0]
    )
    network_rmse = rmse(test.prediction - test.label)
    assert network_rmse <= 0.8 * rmse(train.label.mean() - test.label)
    assert network_rmse <= 0.9 * rmse(linear_predictions - test.label)


def test_need_estimates_meet_held_out_auc_and_calibration_thresholds(
    spark, larger_sample_dir
):
    estimates = (
        learning.learn_investment_needs(spark, larger_sample_dir).toArrow().to_pandas()
    )
    held_out = estimates[estimates.held_out].merge(
        load_examples(larger_sample_dir), on="id"
    )
    for need in ("income", "accumulation"):
        labels = held_out[f"stated_{need}"]
        scores = held_out[f"p_{need}"]
        negative_scores = np.sort(scores[labels == 0])
        auc = np.searchsorted(negative_scores, scores[labels == 1]).mean() / len(
            negative_scores
        )
        assert auc >= 0.72
        has_label = labels.isin([0, 1])
        assert scores[has_label].mean() == pytest.approx(
            labels[has_label].mean(), abs=0.06
        )


@pytest.mark.parametrize(
    "job", [learning.train_risk_network, learning.learn_investment_needs]
)
def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path, job):
    target = (
        "risk_propensity" if job is learning.train_risk_network else "income_investment"
    )

    def fit_and_predict(held_out_label):
        needs = [
            make_record(n, **{target: n % 2 if n % 5 else held_out_label})
            for n in range(60)
        ]
        data_dir = write_tables(tmp_path / str(held_out_label), needs=needs)
        return job(spark, data_dir).drop("label").toArrow()

    assert_same_rows(fit_and_predict(0), fit_and_predict(1))


def test_predictions_default_to_one_half_without_labels(spark, tmp_path):
    needs = [make_record(1, income_investment=None, accumulation_investment=7)]
    data_dir = write_tables(tmp_path, needs=needs)
    assert collect_sorted_rows(learning.train_risk_network(spark, data_dir)) == [
        (1, False, None, 0.5)
    ]
    assert collect_sorted_rows(learning.learn_investment_needs(spark, data_dir)) == [
        (1, False, 0.5, 0.5)
    ]
    assert collect_sorted_rows(learning.fit_linear_risk_baseline(spark, data_dir)) == []


@pytest.mark.parametrize("tables", ["awkward_dir", "larger_sample_dir"])
def test_segments_are_compact_and_clients_are_assigned_to_nearest_centroid(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    latest = (
        load_examples(data_dir)
        .sort_values(["inserted_at", "id"])
        .groupby("client_id")
        .tail(1)
    )
    segments = learning.cluster_client_profiles(spark, data_dir).toArrow().to_pandas()
    assert sorted(segments.id) == sorted(latest.id)
    assert set(segments.segment) == set(range(6))

    points = np.stack(segments.merge(latest, on="id").scaled)
    centroids = np.array(
        [points[segments.segment == segment_id].mean(axis=0) for segment_id in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), segments.segment]
    assert segments.distance.to_numpy() == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == segments.segment) >= 0.98
    assert np.sum(assigned_distances**2) <= 0.7 * np.sum(
        (points - points.mean(axis=0)) ** 2
    )


@pytest.mark.parametrize("distinct", [0, 2, 6])
def test_up_to_k_distinct_profiles_get_separate_segments(spark, tmp_path, distinct):
    needs = [
        make_record(n, n, gender=0, age=20 + n % distinct) for n in range(5 * distinct)
    ]
    rows = learning.cluster_client_profiles(
        spark, write_tables(tmp_path, needs=needs)
    ).collect()
    assert len({row.segment for row in rows}) == distinct
    assert [row.distance for row in rows] == pytest.approx([0] * len(needs))
