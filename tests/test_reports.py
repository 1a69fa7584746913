"""Test reports on a small dataset against hand-computed results.

The live model outputs a record's financial_education value; the candidate outputs half that value.
"""

from math import log

import pytest
from riskdesk.functions.features import BOXCOX_EXPONENTS, FEATURES
from riskdesk.plans.quotas import quota_exhaustion_forecast
from tests.comparison import collect_sorted_rows
from tests.datasets import (
    START_TIME,
    append_file,
    make_timestamp,
    make_message,
    make_product,
    make_record,
    update,
    write_tables,
)

UNSCORABLE_RECORD = make_record(5, 2, wealth=None, inserted_at=make_timestamp(days=1))
TABLES = {
    "scaler_params": [
        {"model": name, "mean": [0.0] * 9, "scale": [scale] * 9}
        for name, scale in (("live", 1.0), ("candidate", 2.0))
    ],
    "model_layers": [
        {"model": name, "layer": 0, "bias": [0.0], "activation": "linear"}
        | {
            "weights": [
                [float(feature == "financial_education")] for feature in FEATURES
            ]
        }
        for name in ("live", "candidate")
    ],
    "products": [
        make_product(1, 1, 1, 0.25),
        make_product(2, 1, 0, 0.5),
        make_product(3, 0, 1, 0.1),
    ],
    "needs": [
        make_record(1, financial_education=0.125, risk_propensity=0.25),
        make_record(
            2,
            financial_education=0.25,
            risk_propensity=0.25,
            inserted_at=make_timestamp(hours=1),
        ),
        make_record(3, financial_education=0.375, inserted_at=make_timestamp(hours=2)),
        make_record(
            4,
            2,
            financial_education=0.75,
            risk_propensity=0.5,
            inserted_at=make_timestamp(days=1),
        ),
        UNSCORABLE_RECORD,
        UNSCORABLE_RECORD | {"id": 6},
    ],
    "notifications": [
        make_message(0, 1, 1, make_timestamp(seconds=10)),
        make_message(1, 1, 1, make_timestamp(hours=3)),
        make_message(2, 99, 1, make_timestamp(hours=3)),
        make_message(3, 4, 1, make_timestamp(days=1, seconds=30)),
        make_message(4, 5, 2, make_timestamp(days=1, seconds=20)),
        make_message(5, None, 2, make_timestamp(days=1)),
    ],
    "risk_updates": [update(1, 1, 0.75, make_timestamp(hours=1)), update(2, 99, 0.5)],
    "batch_log": [
        {"run_id": 1, "batch_id": batch_id, "row_count": row_count}
        | {
            "started_at": make_timestamp(seconds=10 * batch_id),
            "finished_at": make_timestamp(seconds=10 * batch_id + 10),
        }
        for batch_id, row_count in enumerate([4000, 6000])
    ],
}

INCOME_EXPONENT = BOXCOX_EXPONENTS["income"]
BIN_SHARES = [(1 / 11, 2 / 13)] * 3 + [(2 / 11, 1 / 13)] + [(1 / 11, 1 / 13)] * 6
QUOTA_PARAMS = {"quota": 3}

# Job name -> (job parameters, query over the result, expected rows).
CASES = {
    "client_quota_usage": (
        QUOTA_PARAMS,
        "* EXCEPT (exhausted_at) FROM {rows}",
        [(1, 4, 3, 1, 0, 2), (2, 1, 1, 0, 2, None)],
    ),
    "unknown_id_requests": (QUOTA_PARAMS, "msg_offset, id FROM {rows}", [(2, 99)]),
    "request_funnel_daily": (
        QUOTA_PARAMS,
        "* EXCEPT (day) FROM {rows}",
        [(3, 0, 0, 1, 0, 2, 1), (3, 1, 1, 0, 1, 0, 0)],
    ),
    "wasted_quota": (
        QUOTA_PARAMS,
        "* FROM {rows}",
        [(1, 3, 1, 1, 0, 1), (2, 1, 0, 0, 1, 0)],
    ),
    "client_mismatch_requests": (QUOTA_PARAMS, "* FROM {rows}", [(3, 4, 1, 2, False)]),
    "updates_overwritten_by_requests": (
        QUOTA_PARAMS,
        "* FROM {rows}",
        [(1, 1, 1, 0.75, 0.125, 7200)],
    ),
    "reconcile_feed": (
        {},
        "id, status FROM {rows}",
        [(1, "repeated"), (2, "missed"), (3, "missed"), (6, "missed"), (99, "orphan")],
    ),
    "listener_outages": (
        {"min_records": 2},
        "first_id, last_id, records, clients FROM {rows}",
        [(2, 3, 2, 1)],
    ),
    "notification_lag_hourly": (
        {},
        "records, announced, p50_seconds, max_seconds FROM {rows}",
        [(1, 0, None, None), (1, 0, None, None), (1, 1, 10, 10), (3, 2, 20, 30)],
    ),
    "latest_client_profile": (
        {},
        "client_id, id, risk_propensity, product_count, records FROM {rows}",
        [(1, 3, 0.375, 1, 3), (2, 4, 0.75, 2, 3)],
    ),
    "client_risk_history": (
        {},
        "client_id, first_id, band, records, timestampdiff(HOUR, valid_from, valid_to) FROM {rows}",
        [(1, 1, "low", 1, 1), (1, 2, "medium", 2, None), (2, 4, "high", 1, None)],
    ),
    "risk_by_segment": (
        {},
        "gender_code, records, clients, mean_risk FROM {rows} WHERE age_band = 'under_35'",
        [("0", 2, 2, 0.5), ("1", 2, 1, 0.25), ("all", 4, 2, 0.375)],
    ),
    "recommend_products": (
        {},
        "id, product_id FROM {rows}",
        [(2, 1), (3, 1), (4, 1), (4, 2)],
    ),
    "count_recommendations": (
        {},
        "product_count FROM {rows}",
        [(0,), (1,), (1,), (2,)],
    ),
    "top_products_per_need": (
        {},
        "id, place, product_id, flags_matched FROM {rows}",
        [(2, 1, 1, 1), (3, 1, 1, 1), (4, 1, 2, 2), (4, 2, 1, 1)],
    ),
    "product_reach": (
        {},
        "* EXCEPT (product_name) FROM {rows}",
        [(1, 3, 2, 2, 0.75), (2, 1, 1, 0, 0.25), (3, 0, 0, 0, 0)],
    ),
    "advice_gaps": ({}, "* FROM {rows}", [(1, 0, 4, 1, 1, 0.125, 0.25)]),
    "advice_changes_after_update": (
        {},
        "* FROM {rows}",
        [(1, n, "gained", 1) for n in (1, 2, 3)],
    ),
    "evaluate_models": (
        {},
        "model, records, 3 * mean_error, 3 * mae FROM {rows}",
        [("candidate", 3, -0.4375, 0.4375), ("live", 3, 0.125, 0.375)],
    ),
    "model_calibration": (
        {},
        "decile, mean_prediction, mean_label FROM {rows}",
        [(1, 0.125, 0.25), (4, 0.25, 0.25), (7, 0.75, 0.5)],
    ),
    "compare_candidate_model": (
        {},
        "id, kept, gained, lost FROM {rows}",
        [(1, 0, 0, 0), (2, 0, 0, 1), (3, 0, 0, 1), (4, 1, 0, 1)],
    ),
    "explain_predictions": (
        {},
        "top_feature, top_effect FROM {rows} WHERE id = 4",
        [("financial_education", 0.75)],
    ),
    "partial_dependence": (
        {"amounts": [10]},
        "* FROM {rows}",
        [("income", 10, 4, 0.375, 1), ("wealth", 10, 4, 0.375, 1)],
    ),
    "feature_drift_daily": (
        {},
        "records, mean_scaled, drifted FROM {rows} WHERE feature = 'financial_education'",
        [(1, 0.75, True), (3, 0.25, False)],
    ),
    "score_drift_daily": (
        {"baseline_days": 1},
        "records, mean_risk, psi FROM {rows}",
        [
            (
                1,
                0.75,
                sum(
                    (current - baseline) * log(current / baseline)
                    for current, baseline in BIN_SHARES
                ),
            ),
            (3, 0.25, 0),
        ],
    ),
    "null_default_impact": (
        {},
        "* FROM {rows}",
        [(5, 1, None, 0.5), (6, 1, None, 0.5)],
    ),
    "profile_needs_columns": (
        {},
        "null_count, finite, distinct_values, mean_value FROM {rows} WHERE column_name = 'wealth'",
        [(2, 4, 1, 100)],
    ),
    "duplicate_forms": ({}, "first_id, last_id, records FROM {rows}", [(5, 6, 2)]),
    "prepare_features": (
        {},
        "income, financial_status FROM {rows} WHERE id = 1",
        [((40**INCOME_EXPONENT - 1) / INCOME_EXPONENT, 0.125 * log(100))],
    ),
    "scale_feature_vectors": (
        {},
        "model, scaled[0], scaled[3] FROM {rows} WHERE id >= 4",
        [("candidate", 17, 0.375), ("live", 34, 0.75)],
    ),
    "score_needs": (
        {},
        "id, risk_propensity FROM {rows} WHERE id >= 3",
        [(3, 0.375), (4, 0.75)],
    ),
    "quarantine_unscorable_needs": ({}, "id FROM {rows}", [(5,), (6,)]),
    "apply_risk_updates": (
        {},
        "id, risk_propensity, update_id FROM {rows} WHERE risk_propensity IS NOT NULL",
        [(1, 0.75, 1), (2, 0.25, None), (4, 0.5, None)],
    ),
    "throughput_report": ({}, "* FROM {rows}", [(1, 1, 6000, 10_000, 20, 500)]),
}


def test_forecast_ignores_future_dated_messages(spark, tmp_path):
    def run_forecast(**kwargs):
        return collect_sorted_rows(
            quota_exhaustion_forecast(spark, data_dir, quota=10, **kwargs)
        )

    data_dir = write_tables(tmp_path, **TABLES)
    assert run_forecast() == [(1, 6, 4, 10.5), (2, 9, 1, 63)]
    future_messages = [
        make_message(6, None, 1, make_timestamp(weeks=5)),
        make_message(7, 1, 1, make_timestamp(weeks=6)),
    ]
    append_file(data_dir, "notifications", future_messages)
    assert run_forecast() == [(1, 6, 4, 10.5), (2, 9, 1, 63)]
    assert run_forecast(as_of=START_TIME.date(), recent_days=3) == [(1, 7, 3, 7)]
