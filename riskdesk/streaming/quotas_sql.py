"""Reference SQL for the final results of the jobs in ``quotas``."""

from riskdesk.operators.quota import DEFAULT_QUOTA
from riskdesk.plans.shared_sql import seconds_between_sql, with_shared_ctes

FETCHED_RECORDS = with_shared_ctes("""
    SELECT requester, n.*
    FROM (SELECT DISTINCT client_id AS requester, id FROM decided WHERE admitted) wanted
    JOIN (SELECT coalesce(COLUMNS(* EXCLUDE (inserted_at)), 0) FROM needs) n ON n.id = wanted.id
""")

CLIENT_COUNTS = with_shared_ctes(f"""
    SELECT client_id, count(*)::INT AS cnt, cnt = {DEFAULT_QUOTA} AS blocked
    FROM decided WHERE admitted GROUP BY client_id
""")

DECISIONS_FROM_SAVED_COUNTS = with_shared_ctes(f"""
    SELECT msg_offset, id, client_id, saved + request_no <= {DEFAULT_QUOTA} AS admitted,
           greatest(saved, least(saved + request_no, {DEFAULT_QUOTA}))::INT AS cnt
    FROM (SELECT *, coalesce(cnt, 0) AS saved FROM decided LEFT JOIN quota_state USING (client_id))
""")

DEDUPLICATED_REQUESTS = with_shared_ctes(f"""
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY msg_offset)::INT AS request_no
    FROM (SELECT min(msg_offset) AS msg_offset, id, client_id FROM decided GROUP BY ALL)
    QUALIFY request_no <= {DEFAULT_QUOTA}
""")

CLIENT_SESSIONS = with_shared_ctes(f"""
    WITH gaps AS (
        SELECT *, lag(sent_at) OVER (PARTITION BY client_id ORDER BY sent_at) AS previous_at,
               {seconds_between_sql("previous_at", "sent_at")} AS silence
        FROM decided
    ), spells AS (
        SELECT *, count(*) FILTER (silence > 24 * 3600)
                      OVER (PARTITION BY client_id ORDER BY sent_at) AS spell
        FROM gaps
    )
    SELECT client_id, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS requests,
           least(requests, {DEFAULT_QUOTA}) AS admitted
    FROM spells GROUP BY client_id, spell
""")
