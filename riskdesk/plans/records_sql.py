"""SQL equivalents of the jobs in ``records``."""

from riskdesk.plans.shared_sql import with_shared_ctes

WRITE_HISTORY = with_shared_ctes("""
    WITH writes AS (
        SELECT id, 1 AS writer, NULL::BIGINT AS source_id, risk_propensity, financial_status,
               inserted_at AS written_at
        FROM needs
        UNION ALL
        SELECT DISTINCT id, 2, update_id, risk_propensity, financial_status, issued_at
        FROM risk_updates
        UNION ALL
        SELECT id, 3, msg_offset, risk_propensity, financial_status, sent_at
        FROM decided JOIN predicted USING (id) WHERE admitted
    ), timed AS (
        SELECT w.*, greatest(written_at, inserted_at) AS valid_from
        FROM writes w JOIN needs USING (id)
    )
    SELECT id, row_number() OVER in_order AS version,
           ['insert', 'adviser', 'model'][writer] AS source, source_id, risk_propensity,
           financial_status, valid_from, lead(valid_from) OVER in_order AS valid_to
    FROM timed WINDOW in_order AS (PARTITION BY id ORDER BY valid_from, writer, source_id)
""")

ERASED_CLIENTS = with_shared_ctes("""
    WITH held AS (
        SELECT client_id, inserted_at AS active_at, 'record' AS kind FROM needs
        UNION ALL SELECT client_id, sent_at, 'message' FROM parsed
        UNION ALL SELECT client_id, NULL, 'update' FROM risk_updates JOIN needs USING (id)
    )
    SELECT client_id, max(active_at) AS last_active_at,
           count(*) FILTER (kind = 'record') AS records,
           count(*) FILTER (kind = 'message') AS messages,
           count(*) FILTER (kind = 'update') AS updates
    FROM held WHERE client_id IS NOT NULL
    GROUP BY client_id HAVING epoch_us(last_active_at) < epoch_us(TIMESTAMP '2025-03-17')
""")
