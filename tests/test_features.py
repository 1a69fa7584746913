import itertools
import math
from math import inf, nan

import pytest

from riskdesk.functions.features import (
    BOXCOX_EXPONENTS,
    FEATURES,
    INPUT_COLUMNS,
    is_scorable,
)
from riskdesk.operators.scoring import build_features, select_unscorable
from tests.comparison import collect_sorted_rows
from tests.datasets import make_dataframe, make_record


def compute_features(spark, **overrides):
    return build_features(
        make_dataframe(spark, "needs", [make_record(1, **overrides)])
    ).first()


def test_amounts_are_boxcox_transformed_and_status_uses_raw_wealth(spark):
    row = compute_features(
        spark, income=40.0, wealth=100.0, financial_education=1.5, financial_status=9
    )
    assert row.income == pytest.approx(6.786467)
    assert row.wealth == pytest.approx(6.364364)
    assert row.financial_status == pytest.approx(1.5 * math.log(100))


def test_nulls_are_imputed_with_zero(spark):
    row = compute_features(spark, **dict.fromkeys(INPUT_COLUMNS))
    for name in INPUT_COLUMNS:
        expected = -1 / BOXCOX_EXPONENTS[name] if name in BOXCOX_EXPONENTS else 0
        assert row[name] == pytest.approx(expected)
    assert row.financial_status is None


def test_negative_amounts_produce_nan(spark):
    row = compute_features(spark, income=-2.0, wealth=-2.0)
    assert math.isnan(row.income) and math.isnan(row.wealth)
    assert row.financial_status is None


def test_record_is_scorable_iff_all_features_are_finite(spark):
    edge_values = [None, 0.0, -0.0, 1e-45, 1.0, 3e38, -1.0, nan, inf, -inf]
    records = [
        make_record(
            record_id, income=income, wealth=wealth, financial_education=education
        )
        for record_id, (income, wealth, education) in enumerate(
            itertools.product(edge_values, repeat=3)
        )
    ]
    flagged_df = make_dataframe(spark, "needs", records).withColumn(
        "scorable", is_scorable()
    )
    for row in build_features(flagged_df).collect():
        all_finite = all(
            row[name] is not None and math.isfinite(row[name]) for name in FEATURES
        )
        assert row.scorable is all_finite, records[row.id]


def test_unscorable_record_gets_first_matching_reason(spark):
    records = [
        make_record(1, wealth=None, income=-1.0),
        make_record(2, wealth=0.0, income=-1.0),
        make_record(3, wealth=nan, income=-1.0),
        make_record(4, wealth=nan),
        make_record(5, financial_education=inf),
        make_record(6, income=None, age=-4, gender=9),
    ]
    assert collect_sorted_rows(
        select_unscorable(make_dataframe(spark, "needs", records)), "id", "reason"
    ) == [
        (1, "wealth_missing"),
        (2, "wealth_not_positive"),
        (3, "income_negative"),
        (4, "not_finite"),
        (5, "not_finite"),
    ]
