"""SQL equivalents of the jobs in ``feed``."""

from riskdesk.plans.shared_sql import (
    floor_timestamp_sql,
    seconds_between_sql,
    with_shared_ctes,
)

PARSED_MESSAGES = with_shared_ctes(
    "SELECT msg_offset, id, client_id, problem FROM parsed"
)

REPAIRED_MESSAGES = with_shared_ctes("""
    WITH members AS (
        SELECT msg_offset,
               list_transform(
                   json_extract_string(try(decode(payload)), ['id', 'row_id', 'ID', 'client_id']),
                   lambda text: try_cast(regexp_extract(text, '^-?[0-9]+$') AS BIGINT)) AS ids
        FROM parsed WHERE problem = 'no_id'
    )
    SELECT msg_offset,
           CASE WHEN ids[1] IS NOT NULL THEN 'id'
                WHEN ids[2] IS NOT NULL THEN 'row_id' ELSE 'ID' END AS member,
           coalesce(ids[1], ids[2], ids[3]) AS id, ids[4] AS client_id,
           json_object('id', id, 'client_id', client_id)::VARCHAR AS payload
    FROM members WHERE id IS NOT NULL
""")

FEED_DIFFERENCES = with_shared_ctes("""
    SELECT id,
           CASE WHEN inserted_at IS NULL THEN 'orphan'
                WHEN count(msg_offset) = 0 THEN 'missed' ELSE 'repeated' END AS status,
           count(msg_offset) AS requests, min(msg_offset) AS first_offset,
           max(msg_offset) AS last_offset, inserted_at
    FROM needs FULL JOIN decided USING (id)
    GROUP BY id, inserted_at HAVING inserted_at IS NULL OR requests <> 1
""")

OUTAGES = with_shared_ctes("""
    WITH marked AS (
        SELECT *, id NOT IN (SELECT id FROM decided) AS missed FROM needs
    ), stretches AS (
        SELECT *, row_number() OVER (ORDER BY inserted_at, id)
                  - row_number() OVER (PARTITION BY missed ORDER BY inserted_at, id) AS stretch
        FROM marked
    )
    SELECT first(id ORDER BY inserted_at, id) AS first_id,
           last(id ORDER BY inserted_at, id) AS last_id,
           min(inserted_at) AS first_at, max(inserted_at) AS last_at,
           count(*) AS records, count(DISTINCT client_id) AS clients
    FROM stretches WHERE missed GROUP BY stretch HAVING records >= 5
""")

HOURLY_LAG = with_shared_ctes(f"""
    WITH lags AS (
        SELECT inserted_at, {seconds_between_sql("inserted_at", "min(sent_at)")} AS wait
        FROM needs LEFT JOIN decided USING (id) GROUP BY id, inserted_at
    ), hours AS (
        SELECT {floor_timestamp_sql("inserted_at", 3600)} AS hour_start, count(*) AS records,
               count(wait) AS announced, list(wait ORDER BY wait NULLS LAST) AS waits
        FROM lags GROUP BY ALL
    )
    SELECT hour_start, records, announced, waits[(announced + 1) // 2] AS p50_seconds,
           waits[(19 * announced + 19) // 20] AS p95_seconds, waits[announced] AS max_seconds
    FROM hours
""")

LATE_MESSAGES = f"""
    SELECT *, {seconds_between_sql("sent_at", "newest_before")} AS late_seconds
    FROM (SELECT msg_offset, sent_at, max(sent_at) OVER earlier AS newest_before
          FROM notifications
          WINDOW earlier AS (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    WHERE late_seconds > 600
"""
