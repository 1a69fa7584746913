"""Reference SQL for the final result of the job in ``updates``."""

from riskdesk.plans.shared_sql import with_shared_ctes

APPLIED_UPDATES = with_shared_ctes("""
    SELECT id, client_id, u.risk_propensity, u.financial_status, update_id, issued_at
    FROM needs JOIN winners u USING (id)
""")
