"""SQL equivalents of the jobs in ``model_review``."""

from riskdesk.functions.features import FEATURES
from riskdesk.plans.shared_sql import (
    live_risk_sql,
    model_outputs_sql,
    product_count,
    scaled_vectors_sql,
    with_shared_ctes,
    suitability_sql,
)

MODEL_ERRORS = with_shared_ctes("""
    WITH errors AS (
        SELECT model, risk_propensity::DOUBLE AS label, output::FLOAT - label AS error
        FROM model_outputs JOIN needs USING (id) WHERE risk_propensity BETWEEN 0 AND 1
    )
    SELECT model, count(error) AS records, avg(error) AS mean_error, avg(abs(error)) AS mae,
           sqrt(avg(error * error)) AS rmse,
           if(count(DISTINCT label) > 1, 1 - avg(error * error) / var_pop(label), NULL) AS r2
    FROM scaler_params LEFT JOIN errors USING (model) GROUP BY model
""")

CALIBRATION_DECILES = with_shared_ctes("""
    WITH ranked AS (
        SELECT s.risk_propensity AS risk, n.risk_propensity AS label,
               10 * (row_number() OVER (ORDER BY s.risk_propensity, id) - 1) // count(*) OVER ()
                   AS tenth
        FROM predicted s JOIN needs n USING (id) WHERE n.risk_propensity BETWEEN 0 AND 1
    )
    SELECT (tenth + 1)::INT AS decile, count(*) AS records, min(risk) AS min_prediction,
           max(risk) AS max_prediction, avg(risk) AS mean_prediction, avg(label) AS mean_label
    FROM ranked GROUP BY tenth
""")

CANDIDATE_COMPARISON = with_shared_ctes(f"""
    WITH risks AS (
        SELECT s.*, risk_propensity AS live_risk, output::FLOAT AS candidate_risk
        FROM predicted s JOIN model_outputs o ON o.id = s.id AND model = 'candidate'
    ), offers AS (
        SELECT id, live_risk, candidate_risk,
               coalesce({suitability_sql("p", "r", "live_risk")}, false) AS by_live,
               coalesce({suitability_sql("p", "r", "candidate_risk")}, false) AS by_candidate
        FROM risks r LEFT JOIN products p ON p.risk IS NOT NULL
    )
    SELECT id, live_risk, candidate_risk, count(*) FILTER (by_live AND by_candidate) AS kept,
           count(*) FILTER (by_candidate AND NOT by_live) AS gained,
           count(*) FILTER (by_live AND NOT by_candidate) AS lost
    FROM offers GROUP BY ALL
""")

TOP_FEATURES = with_shared_ctes(f"""
    WITH muted AS (
        SELECT {{'record': id, 'feature_no': feature_no}} AS id, model,
               list_transform(scaled, lambda x, i: if(i = feature_no, 0, x)) AS scaled
        FROM (SELECT *, unnest(range({len(FEATURES) + 1})) AS feature_no
              FROM ({scaled_vectors_sql("prepared", "model = 'live'")}))
    ), results AS MATERIALIZED (
        SELECT unnest(id), output FROM ({model_outputs_sql("muted")})
    )
    SELECT record AS id, whole.output::FLOAT AS risk_propensity,
           {list(FEATURES)}[part.feature_no] AS top_feature,
           whole.output - part.output AS top_effect
    FROM results whole JOIN results part USING (record)
    WHERE whole.feature_no = 0 AND part.feature_no > 0
    QUALIFY row_number() OVER (
        PARTITION BY record ORDER BY abs(top_effect) DESC, part.feature_no) = 1
""")

MEAN_RESPONSES = with_shared_ctes(f"""
    WITH cases AS (
        SELECT feature, unnest([10, 25, 50, 100, 250, 500]) AS amount
        FROM unnest(['income', 'wealth']) AS probed(feature)
    ), changed AS (
        SELECT * REPLACE ({{'record': id, 'feature': feature, 'amount': amount}} AS id,
                          if(feature = 'income', amount::FLOAT, income) AS income,
                          if(feature = 'wealth', amount::FLOAT, wealth) AS wealth)
        FROM needs JOIN cases ON id IN (SELECT id FROM prepared WHERE scorable)
    ), responses AS (
        SELECT unnest(r.id), risk AS risk_propensity, income_investment, accumulation_investment
        FROM ({live_risk_sql("changed")}) r JOIN prepared f ON f.id = r.id.record
    )
    SELECT feature, amount, count(record) AS records, avg(risk_propensity) AS mean_risk,
           avg(choices) AS mean_products
    FROM cases LEFT JOIN (SELECT *, {product_count("r")} AS choices FROM responses r)
        USING (feature, amount)
    GROUP BY ALL
""")
