"""SQL statements (DuckDB dialect) of what the jobs in :mod:`rasflow.plans.activity` return."""

from __future__ import annotations

from rasflow.plans.history_sql import EVENTS_OF_LOG_LINES, over

ALERT_FLAG_FREQUENCY = over(
    EVENTS_OF_LOG_LINES,
    'SELECT flag, count(*) AS "count" FROM events GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST',
)

NODE_BURSTS = over(
    EVENTS_OF_LOG_LINES,
    """SELECT node, window_start, window_start + INTERVAL 30 MINUTE AS window_end, n FROM (
  SELECT node, time_bucket(INTERVAL 30 MINUTE, "datetime", TIMESTAMP '1970-01-01') AS window_start,
         count(*) AS n
  FROM events WHERE "datetime" IS NOT NULL GROUP BY 1, 2
) WHERE n >= 10""",
)
