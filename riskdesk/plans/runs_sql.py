"""Reference SQL queries for the jobs in ``runs``."""

from riskdesk.operators.throughput import DEFAULT_REPORT_AFTER
from riskdesk.plans.shared_sql import seconds_between_sql

_ATTEMPTS = """
    SELECT *, finished_at IS NOT NULL AND row_count IS NOT NULL AS complete,
           complete AND started_at = max(started_at) FILTER (complete)
                                     OVER (PARTITION BY run_id, batch_id) AS final
    FROM (SELECT DISTINCT * FROM batch_log)
"""

CUMULATIVE_THROUGHPUT = f"""
    WITH progress AS (
        SELECT *, sum(row_count) OVER (PARTITION BY run_id ORDER BY batch_id)::BIGINT AS rows_done,
               min(started_at) FILTER (row_count > 0) OVER (PARTITION BY run_id) AS clock_start
        FROM ({_ATTEMPTS}) WHERE final
    )
    SELECT run_id, batch_id, row_count, rows_done,
           {seconds_between_sql("clock_start", "finished_at")} AS elapsed_seconds,
           if(elapsed_seconds > 0, rows_done / elapsed_seconds, NULL) AS rows_per_second
    FROM progress WHERE rows_done >= {DEFAULT_REPORT_AFTER}
"""

RUN_SUMMARIES = f"""
    WITH runs AS (
        SELECT run_id, count(*) AS attempts, count(*) FILTER (NOT complete) AS crashed,
               count(*) FILTER (final) AS batches,
               sum(if(final, row_count, 0))::BIGINT AS rows_done,
               sum(if(complete AND NOT final, row_count, 0))::BIGINT AS rows_redone,
               list_sort(list(epoch_us(finished_at) - epoch_us(started_at)) FILTER (final))
                   AS micros
        FROM ({_ATTEMPTS}) GROUP BY run_id
    )
    SELECT * EXCLUDE (micros), micros[(19 * batches + 19) // 20] / 1e6 AS p95_seconds,
           if(list_sum(micros) > 0, rows_done / (list_sum(micros) / 1e6), NULL) AS rows_per_second
    FROM runs
"""
