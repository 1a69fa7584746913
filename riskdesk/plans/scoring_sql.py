"""Reference SQL queries for the jobs in ``scoring``."""

from riskdesk.plans.shared_sql import scaled_vectors_sql, with_shared_ctes

PREPARED_FEATURES = with_shared_ctes("SELECT * EXCLUDE (scorable) FROM prepared")

SCALED_VECTORS = with_shared_ctes(scaled_vectors_sql("prepared"))

PREDICTIONS = with_shared_ctes(
    "SELECT * EXCLUDE (client_id, inserted_at) FROM predicted"
)

UNSCORABLE_RECORDS = with_shared_ctes("""
    SELECT id, client_id, income, wealth,
           CASE WHEN wealth IS NULL THEN 'wealth_missing'
                WHEN wealth <= 0 THEN 'wealth_not_positive'
                WHEN income < 0 THEN 'income_negative' ELSE 'not_finite' END AS reason
    FROM needs WHERE id IN (SELECT id FROM prepared WHERE NOT scorable)
""")
