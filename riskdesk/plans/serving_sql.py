"""Reference SQL queries for the jobs in ``serving``."""

from riskdesk.operators.quota import DEFAULT_QUOTA
from riskdesk.plans.shared_sql import with_shared_ctes

MESSAGE_OUTCOMES = with_shared_ctes("""
    SELECT msg_offset, m.id, m.client_id,
           CASE WHEN m.id IS NULL THEN 'invalid'
                WHEN NOT admitted THEN 'refused'
                WHEN m.id NOT IN (SELECT id FROM needs) THEN 'unknown_id'
                WHEN s.id IS NULL THEN 'unscorable' ELSE 'scored' END AS outcome,
           risk_propensity, financial_status, product_count
    FROM parsed m LEFT JOIN decided USING (msg_offset)
    LEFT JOIN counted s ON s.id = CASE WHEN admitted THEN m.id END
""")

RESCORED_RECORDS = with_shared_ctes("""
    SELECT n.* REPLACE (coalesce(s.risk_propensity, n.risk_propensity) AS risk_propensity,
                        coalesce(s.financial_status, n.financial_status) AS financial_status)
    FROM needs n LEFT JOIN predicted s ON s.id = n.id
""")

MISSED_RECORD_OUTCOMES = with_shared_ctes(f"""
    WITH missed AS (
        SELECT id, client_id,
               row_number() OVER (PARTITION BY client_id ORDER BY id)
               + (SELECT count(*) FROM decided d WHERE d.client_id IS NOT DISTINCT FROM n.client_id)
               <= {DEFAULT_QUOTA} AS admitted
        FROM needs n WHERE id NOT IN (SELECT id FROM decided)
    )
    SELECT m.id, m.client_id,
           CASE WHEN NOT admitted THEN 'refused'
                WHEN s.id IS NULL THEN 'unscorable' ELSE 'scored' END AS outcome,
           risk_propensity, financial_status
    FROM missed m LEFT JOIN predicted s ON s.id = CASE WHEN admitted THEN m.id END
""")
