"""SQL equivalents of the final results of the jobs in ``monitors``."""

from riskdesk.plans.shared_sql import day, floor_timestamp_sql, with_shared_ctes

WINDOW_LOAD = with_shared_ctes(f"""
    SELECT {floor_timestamp_sql("sent_at", 600)} AS window_start, count(*) AS messages, count(id) AS requests,
           count(problem) AS invalid,
           coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
           count(id) / 600 AS requests_per_second
    FROM parsed GROUP BY window_start
""")

BURSTS = with_shared_ctes(f"""
    SELECT client_id, window_start, count(*) AS requests, min(msg_offset) AS first_offset
    FROM (SELECT *, {floor_timestamp_sql("sent_at", 300)} - to_minutes(unnest([0, 5])) AS window_start
          FROM decided)
    GROUP BY ALL HAVING requests >= 8
""")

DAILY_PRODUCT_DEMAND = with_shared_ctes(f"""
    SELECT {day("sent_at")} AS day, product_id, count(*) AS advised,
           avg(risk_propensity) AS mean_risk
    FROM decided JOIN pairs USING (id) WHERE admitted GROUP BY ALL
""")
