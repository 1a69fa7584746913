"""Tests for sketch error bounds against exact counts."""

import numpy as np
import pytest

from riskdesk.plans.estimates import (
    REPORTED_PERCENTS,
    approx_active_clients,
    approx_feature_quantiles,
    approx_heavy_clients,
)
from riskdesk.plans.shared_sql import day, with_shared_ctes
from tests.comparison import run_sql
from tests.datasets import make_timestamp, make_message, write_tables

IDENTIFIED_REQUESTS_QUERY = with_shared_ctes(
    f"SELECT client_id, {day('sent_at')} AS day FROM decided WHERE client_id IS NOT NULL"
)
MEASURES_QUERY = with_shared_ctes("""
    SELECT coalesce(income, 0) AS income, wealth, s.risk_propensity
    FROM predicted s JOIN needs USING (id)
""")


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write more clients than a sketch holds. Client -1 sends 0.5% of requests, client -2 under 0.3%."""

    def get_client_id(offset):
        return -1 if offset % 200 == 0 else -2 if offset % 350 == 1 else offset % 45_000

    messages = [
        make_message(n, 1, get_client_id(n), make_timestamp(days=n % 13 * 2))
        for n in range(60_000)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), notifications=messages)


@pytest.mark.parametrize("tables", ["awkward_dir", "crowded_dir"])
def test_distinct_client_estimates_are_within_five_percent(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    requests = run_sql(IDENTIFIED_REQUESTS_QUERY, data_dir)
    client_ids, days = (column.to_numpy() for column in requests.columns)
    estimates = approx_active_clients(spark, data_dir).collect()
    assert len(estimates) == len(set(days))
    for row in estimates:
        age_days = (np.datetime64(row.day) - days).astype(int)
        assert row.requests == np.sum(age_days == 0)
        for name, window_days in {
            "clients_day": 1,
            "clients_week": 7,
            "clients_to_date": np.inf,
        }.items():
            exact_count = len(
                np.unique(client_ids[(age_days >= 0) & (age_days < window_days)])
            )
            assert row[name] == pytest.approx(exact_count, rel=0.05)


@pytest.mark.parametrize("tables", ["awkward_dir", "crowded_dir"])
def test_heavy_hitters_include_frequent_and_exclude_infrequent_clients(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    counts = (
        run_sql(IDENTIFIED_REQUESTS_QUERY, data_dir)["client_id"]
        .to_pandas()
        .value_counts()
    )
    total = counts.sum()
    heavy_hitters = approx_heavy_clients(spark, data_dir).collect()
    required_ids, allowed_ids = (
        set(counts.index[counts * 1000 >= total * per_mille]) for per_mille in (5, 3)
    )
    assert (
        required_ids
        and required_ids <= {row.client_id for row in heavy_hitters} <= allowed_ids
    )
    for row in heavy_hitters:
        assert row.total_requests == total
        assert row.estimated_requests == pytest.approx(
            counts[row.client_id], abs=total / 1000
        )


@pytest.mark.parametrize("tables", ["awkward_dir", "larger_sample_dir"])
def test_percentiles_are_within_rank_error_bound(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    measures = run_sql(MEASURES_QUERY, data_dir)
    estimates = approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == measures.num_columns * len(REPORTED_PERCENTS)
    for row in estimates:
        values = measures[row.measure].to_numpy()
        quantile = row.percent / 100
        assert row.records == len(values)
        assert np.mean(values < row.estimate) <= quantile + 0.001
        assert np.mean(values <= row.estimate) >= quantile - 0.001


@pytest.mark.parametrize(
    "job", [approx_active_clients, approx_feature_quantiles, approx_heavy_clients]
)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
