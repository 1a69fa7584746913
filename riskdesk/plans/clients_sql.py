"""SQL equivalents of the jobs in ``clients``."""

from riskdesk.plans.shared_sql import with_shared_ctes

CLIENT_PROFILES = with_shared_ctes("""
    SELECT client_id, id, inserted_at, risk_propensity, financial_status, product_count, records
    FROM counted JOIN (SELECT client_id, count(*) AS records FROM needs GROUP BY ALL)
        USING (client_id)
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY inserted_at DESC, id DESC) = 1
""")

RISK_PERIODS = with_shared_ctes("""
    WITH banded AS (
        SELECT *, CASE WHEN risk_propensity < 0.25 THEN 'low'
                       WHEN risk_propensity < 0.5 THEN 'medium' ELSE 'high' END AS band,
               row_number() OVER (PARTITION BY client_id ORDER BY inserted_at, id) AS place,
               count(*) OVER (PARTITION BY client_id) AS total
        FROM predicted WHERE client_id IS NOT NULL
    ), starts AS (
        SELECT * FROM banded
        QUALIFY band IS DISTINCT FROM lag(band) OVER (PARTITION BY client_id ORDER BY place)
    )
    SELECT client_id, id AS first_id, band, inserted_at AS valid_from,
           lead(inserted_at) OVER history AS valid_to,
           coalesce(lead(place) OVER history, total + 1) - place AS records
    FROM starts WINDOW history AS (PARTITION BY client_id ORDER BY place)
""")

SEGMENT_RISKS = with_shared_ctes("""
    WITH segmented AS (
        SELECT s.*, coalesce(gender::VARCHAR, 'unknown') AS code,
               CASE WHEN age < 35 THEN 'under_35' WHEN age < 55 THEN '35_to_54'
                    WHEN age >= 55 THEN '55_plus' ELSE 'unknown' END AS band
        FROM counted s JOIN needs n ON n.id = s.id
    )
    SELECT coalesce(band, 'all') AS age_band, coalesce(code, 'all') AS gender_code,
           count(*) AS records, count(DISTINCT client_id) AS clients,
           avg(risk_propensity) AS mean_risk, stddev_pop(risk_propensity) AS sd_risk,
           avg(product_count) AS mean_products
    FROM segmented GROUP BY CUBE (band, code) HAVING records > 0
""")
