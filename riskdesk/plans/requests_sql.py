"""SQL equivalents of the jobs in ``requests``."""

from riskdesk.plans.shared_sql import day, seconds_between_sql, with_shared_ctes

UNKNOWN_IDS = with_shared_ctes("""
    SELECT msg_offset, id, client_id, sent_at FROM decided
    WHERE admitted AND id NOT IN (SELECT id FROM needs)
""")

DAILY_FUNNEL = with_shared_ctes(f"""
    SELECT {day("m.sent_at")} AS day, count(*) AS messages,
           count(*) FILTER (m.id IS NULL) AS invalid,
           count(*) FILTER (NOT admitted) AS refused,
           count(*) FILTER (admitted AND scorable IS NULL) AS unknown_id,
           count(*) FILTER (admitted AND NOT scorable) AS unscorable,
           count(*) FILTER (admitted AND scorable) AS scored,
           count(DISTINCT m.id) FILTER (admitted AND scorable) AS scored_ids
    FROM parsed m LEFT JOIN decided USING (msg_offset) LEFT JOIN prepared f ON f.id = m.id
    GROUP BY ALL
""")

QUOTA_WASTE = with_shared_ctes("""
    WITH served AS (
        SELECT *, msg_offset > min(msg_offset) OVER (PARTITION BY client_id, id) AS again
        FROM decided LEFT JOIN prepared USING (id) WHERE admitted
    )
    SELECT client_id, count(*) AS admitted, count(*) FILTER (again) AS repeats,
           count(*) FILTER (NOT again AND scorable IS NULL) AS unknown_id,
           count(*) FILTER (NOT again AND NOT scorable) AS unscorable,
           count(*) FILTER (NOT again AND scorable) AS useful
    FROM served GROUP BY client_id
""")

CLIENT_MISMATCHES = with_shared_ctes("""
    SELECT msg_offset, id, d.client_id AS requester, n.client_id AS owner_id, admitted
    FROM decided d JOIN needs n USING (id) WHERE d.client_id IS DISTINCT FROM n.client_id
""")

OVERWRITTEN_UPDATES = with_shared_ctes(f"""
    SELECT msg_offset, id, update_id, u.risk_propensity AS update_risk,
           s.risk_propensity AS model_risk, {seconds_between_sql("issued_at", "sent_at")} AS age_seconds
    FROM decided JOIN predicted s USING (id) JOIN risk_updates u USING (id)
    WHERE admitted AND issued_at <= sent_at
    QUALIFY row_number() OVER (PARTITION BY msg_offset ORDER BY issued_at DESC, update_id DESC) = 1
""")
