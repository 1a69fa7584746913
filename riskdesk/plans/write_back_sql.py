"""SQL equivalents of the jobs in ``write_back``."""

from riskdesk.plans.shared_sql import product_count, with_shared_ctes

UPDATED_RECORDS = with_shared_ctes("""
    SELECT id, client_id,
           if(update_id IS NULL, n.risk_propensity, u.risk_propensity) AS risk_propensity,
           if(update_id IS NULL, n.financial_status, u.financial_status) AS financial_status,
           update_id
    FROM needs n LEFT JOIN winners u USING (id)
""")

ADVISED_UPDATES = with_shared_ctes(f"""
    SELECT id, update_id, risk_propensity, financial_status,
           (id IN (SELECT id FROM needs))::INT AS rows_updated,
           {product_count("u")} AS product_count
    FROM winners u
""")

DATABASE_SCORES = f"""
    SELECT id, if(isfinite(risk_propensity), risk_propensity, NULL) AS risk_propensity,
           if(isfinite(financial_status), financial_status, NULL) AS financial_status
    FROM ({UPDATED_RECORDS})
"""
