"""SQL equivalents of the jobs in ``data_quality``."""

from riskdesk.functions.features import FEATURES, INPUT_COLUMNS
from riskdesk.plans.shared_sql import (
    day,
    live_risk_sql,
    scaled_vectors_sql,
    with_shared_ctes,
)

INPUT_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) - count(raw) AS null_count,
           count(raw) - count(x) AS not_finite, count(x) AS finite,
           count(*) FILTER (x = 0) AS zeros, count(*) FILTER (x < 0) AS negatives,
           count(DISTINCT x) AS distinct_values,
           min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
    FROM (SELECT {name}::DOUBLE AS raw, if(isfinite(raw), raw, NULL) AS x FROM needs)"""
    for name in INPUT_COLUMNS
)

_MISSING_COUNT = " + ".join(f"({name} IS NULL)::INT" for name in INPUT_COLUMNS)
_MEDIAN_IMPUTED_INPUTS = ", ".join(
    f"""coalesce({name}, (SELECT list({name} ORDER BY {name})[(count(*) + 1) // 2]
                          FROM needs WHERE isfinite({name}::DOUBLE))) AS {name}"""
    for name in INPUT_COLUMNS
)

PREDICTIONS_BY_IMPUTATION = f"""
    WITH incomplete AS (SELECT *, {_MISSING_COUNT} AS missing FROM needs WHERE missing > 0),
         filled AS (SELECT id, {_MEDIAN_IMPUTED_INPUTS} FROM incomplete)
    SELECT id, missing, zeros.risk AS risk_with_zero, medians.risk AS risk_with_median
    FROM incomplete LEFT JOIN ({live_risk_sql("incomplete")}) zeros USING (id)
    LEFT JOIN ({live_risk_sql("filled")}) medians USING (id)
"""

DUPLICATE_FORMS = """
    SELECT first_id, last_id, client_id, inserted_at, records
    FROM (SELECT * EXCLUDE (id), min(id) AS first_id, max(id) AS last_id, count(*) AS records
          FROM needs GROUP BY ALL)
    WHERE records > 1
"""

FEATURE_DRIFT = with_shared_ctes(f"""
    SELECT day, feature, count(*) AS records, avg(x) AS mean_scaled, stddev_pop(x) AS sd_scaled,
           count(*) FILTER (abs(x) > 3) AS outliers, abs(avg(x)) > 0.5 AS drifted
    FROM (SELECT {day("inserted_at")} AS day, unnest({list(FEATURES)}) AS feature,
                 unnest(scaled) AS x
          FROM ({scaled_vectors_sql("prepared", "model = 'live'")}) JOIN needs USING (id))
    GROUP BY day, feature
""")

SCORE_DRIFT = with_shared_ctes(f"""
    WITH binned AS (
        SELECT {day("inserted_at")} AS day, risk_propensity::DOUBLE AS risk,
               least(greatest(floor(10 * risk), 0), 9) AS bin
        FROM predicted
    ), baseline AS (
        SELECT * FROM binned WHERE day < (SELECT min(day) + 7 FROM binned)
    ), cells AS (
        SELECT day, count(*) AS records, avg(risk) AS mean_risk, unnest(range(10)) AS bin
        FROM binned GROUP BY day
    ), shares AS (
        SELECT *, (SELECT count(*) + 1 FROM binned b WHERE b.day = c.day AND b.bin = c.bin)
                  / (records + 10) AS today,
               (SELECT count(*) + 1 FROM baseline b WHERE b.bin = c.bin)
                  / (SELECT count(*) + 10 FROM baseline) AS usual
        FROM cells c
    )
    SELECT day, records, mean_risk, sum((today - usual) * ln(today / usual)) AS psi
    FROM shares GROUP BY ALL
""")
