"""Reference SQL for the final results of the jobs in ``serving``."""

from riskdesk.operators.quota import DEFAULT_QUOTA
from riskdesk.plans.shared_sql import with_shared_ctes

SERVED_ADVICE = with_shared_ctes("""
    SELECT * EXCLUDE (client_id, inserted_at) FROM counted
    WHERE id IN (SELECT id FROM decided WHERE admitted)
""")

SERVED_RECORDS = with_shared_ctes("""
    SELECT id, n.client_id, coalesce(s.risk_propensity, n.risk_propensity) AS risk_propensity,
           coalesce(s.financial_status, n.financial_status) AS financial_status,
           s.id IS NOT NULL AS rescored
    FROM needs n
    LEFT JOIN (SELECT * FROM predicted WHERE id IN (SELECT id FROM decided WHERE admitted)) s
        USING (id)
""")

EXPORTED_RECORDS = with_shared_ctes("""
    SELECT n.* REPLACE (coalesce(s.risk_propensity, n.risk_propensity) AS risk_propensity,
                        coalesce(s.financial_status, n.financial_status) AS financial_status)
    FROM needs n
    LEFT JOIN (SELECT * FROM predicted WHERE id IN (SELECT id FROM decided WHERE admitted)) s
        ON s.id = n.id
""")

SERVED_INSERTS_PER_CLIENT = with_shared_ctes(f"""
    WITH inserts AS (
        SELECT id, client_id,
               row_number() OVER (PARTITION BY client_id ORDER BY id) <= {DEFAULT_QUOTA} AS served
        FROM needs
    )
    SELECT i.client_id, count(*) AS requests, count(*) FILTER (served) AS admitted,
           count(s.id) AS scored, avg(risk_propensity) AS mean_risk,
           coalesce(sum(product_count), 0)::BIGINT AS recommendations
    FROM inserts i LEFT JOIN counted s ON s.id = CASE WHEN served THEN i.id END
    GROUP BY ALL
""")

LAST_WRITES_BY_MODEL = with_shared_ctes("""
    WITH last_requests AS (
        SELECT id, msg_offset,
               if(epoch_us(sent_at) < epoch_us(TIMESTAMP '2025-03-17'), 'live', 'candidate')
                   AS model
        FROM decided WHERE admitted QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY id)
    )
    SELECT id, msg_offset, model, output::FLOAT AS risk_propensity
    FROM last_requests JOIN model_outputs USING (id, model)
""")
