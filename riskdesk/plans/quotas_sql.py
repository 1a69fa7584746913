"""SQL equivalents of the jobs in ``quotas``."""

from riskdesk.operators.quota import DEFAULT_QUOTA
from riskdesk.plans.shared_sql import day, with_shared_ctes

NUMBERED_REQUESTS = with_shared_ctes("SELECT * EXCLUDE (sent_at) FROM decided")

QUOTA_USAGE = with_shared_ctes(f"""
    SELECT client_id, count(*) AS requests, count(*) FILTER (d.admitted) AS admitted,
           count(*) FILTER (NOT d.admitted) AS refused,
           {DEFAULT_QUOTA} - count(*) FILTER (d.admitted) AS remaining,
           max(msg_offset) FILTER (request_no = {DEFAULT_QUOTA}) AS exhausted_offset,
           max(sent_at) FILTER (request_no = {DEFAULT_QUOTA}) AS exhausted_at
    FROM decided d GROUP BY client_id
""")

DAYS_OF_QUOTA_LEFT = with_shared_ctes(f"""
    WITH dated AS (
        SELECT client_id, {day("sent_at")} AS day FROM decided
    ), busy_days AS (
        SELECT day FROM dated GROUP BY day
        QUALIFY count(*) >= median(count(*)) OVER () / 100
            AND count(*) >= least(max(count(*)) OVER (), 2)
    )
    SELECT client_id, {DEFAULT_QUOTA} - count(*) AS remaining,
           count(*) FILTER (day > today - 7) AS recent_requests,
           remaining * 7 / recent_requests AS days_left
    FROM (SELECT *, (SELECT max(day) FROM busy_days) AS today FROM dated) WHERE day <= today
    GROUP BY client_id HAVING remaining > 0 AND recent_requests > 0
""")

QUOTA_SWEEP = with_shared_ctes("""
    SELECT quota, count(*) FILTER (request_no <= quota) AS admitted,
           count(*) FILTER (request_no > quota) AS refused,
           count(*) FILTER (request_no = quota + 1) AS clients_capped,
           count(DISTINCT id) FILTER (request_no <= quota) AS ids_served
    FROM unnest([10, 50, 100, 500, 1000, 5000, 10000]) AS quotas(quota) LEFT JOIN decided ON true
    GROUP BY quota
""")

MERGED_COUNTS = with_shared_ctes(f"""
    SELECT client_id, coalesce(s.cnt, 0) AS previous_cnt,
           greatest(least(coalesce(asked, 0), {DEFAULT_QUOTA} - previous_cnt::BIGINT), 0)
               AS admitted,
           coalesce(asked, 0) - admitted AS refused, (previous_cnt + admitted)::INT AS cnt,
           CASE WHEN s.cnt IS NULL THEN 'inserted'
                WHEN admitted > 0 THEN 'updated' ELSE 'kept' END AS change
    FROM quota_state s FULL JOIN (
        SELECT client_id, count(*) AS asked FROM decided WHERE client_id IS NOT NULL GROUP BY ALL
    ) USING (client_id)
""")
