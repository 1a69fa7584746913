"""SQL equivalents of the final results of the jobs in ``feed``."""

from riskdesk.plans.shared_sql import seconds_between_sql, with_shared_ctes

PUBLISHED_MESSAGES = """
    SELECT id, client_id, json_object('id', id, 'client_id', client_id)::VARCHAR AS payload
    FROM needs
"""

STORED_REQUESTS = with_shared_ctes(
    "SELECT msg_offset, id, client_id, sent_at FROM decided"
)

INSERT_MATCHES = with_shared_ctes(f"""
    WITH timely AS (
        SELECT id, msg_offset, {seconds_between_sql("inserted_at", "sent_at")} AS lag_seconds
        FROM needs JOIN decided USING (id) WHERE lag_seconds BETWEEN -60 AND 600
    )
    SELECT id, msg_offset, inserted_at, lag_seconds FROM needs LEFT JOIN timely USING (id)
""")
