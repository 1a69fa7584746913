"""SQL equivalents of the jobs in ``advice``."""

from riskdesk.plans.shared_sql import with_shared_ctes, suitability_sql

RECOMMENDATIONS = with_shared_ctes("""
    SELECT id, product_id, risk AS product_risk, risk_propensity FROM pairs
""")

RECOMMENDATION_COUNTS = with_shared_ctes(
    "SELECT id, risk_propensity, product_count FROM counted"
)

SHORTLISTS = with_shared_ctes("""
    SELECT id,
           row_number() OVER (PARTITION BY id ORDER BY flags_matched DESC, risk DESC, product_id)
               ::INT AS place,
           product_id, flags_matched, risk AS product_risk
    FROM (SELECT *, if(income = income_investment AND accumulation = accumulation_investment, 2, 1)
                        AS flags_matched
          FROM pairs)
    QUALIFY place <= 3
""")

PRODUCT_AUDIENCES = with_shared_ctes("""
    SELECT product_id, p.product_name, count(id) AS records, count(DISTINCT client_id) AS clients,
           count(*) FILTER (choices = 1) AS only_option,
           count(id) / nullif((SELECT count(*) FROM predicted), 0) AS share
    FROM products p
    LEFT JOIN (SELECT id, client_id, product_id, count(*) OVER (PARTITION BY id) AS choices
               FROM pairs) USING (product_id)
    GROUP BY product_id, p.product_name
""")

CATALOGUE_GAPS = with_shared_ctes("""
    SELECT *, (SELECT min(risk) FROM products
               WHERE (income = income_investment OR accumulation = accumulation_investment)
                 AND NOT isnan(risk)) AS safest_risk
    FROM (SELECT income_investment, accumulation_investment, count(*) AS records,
                 count(*) FILTER (product_count = 0) AS unserved,
                 count(DISTINCT client_id) FILTER (product_count = 0) AS unserved_clients,
                 avg(risk_propensity) FILTER (product_count = 0) AS mean_unserved_risk
          FROM counted GROUP BY ALL)
""")

ADVICE_CHANGES = with_shared_ctes(f"""
    WITH by_model AS (
        SELECT id, product_id, update_id FROM pairs JOIN winners USING (id)
    ), by_adviser AS (
        SELECT id, product_id, update_id FROM winners u JOIN products p ON {suitability_sql("p", "u")}
        WHERE id IN (SELECT id FROM predicted)
    )
    SELECT id, product_id, 'gained' AS change, update_id FROM (FROM by_adviser EXCEPT FROM by_model)
    UNION ALL
    SELECT id, product_id, 'lost' AS change, update_id FROM (FROM by_model EXCEPT FROM by_adviser)
""")
