"""SQL statements (DuckDB dialect) of what the jobs in :mod:`rasflow.plans.live_tables` return."""

from __future__ import annotations

from rasflow.plans.live_sql import DECODED_RECORDS, events_of

LIVE_EVENTS = f"""{DECODED_RECORDS},
sent AS (SELECT line, r."timestamp" AS sent_at FROM decoded JOIN stream_records r USING ("partition", "offset")),
{events_of("sent", "line, sent_at,")}"""

CLEAN_LIVE_EVENTS = f"""
WITH {LIVE_EVENTS}
SELECT flag, "timestamp", "date", node, "datetime", message_type, system_component, level, message_content
FROM (SELECT DISTINCT * EXCLUDE (sent_at) FROM events)
WHERE NOT starts_with(line, '"') AND "timestamp" IS NOT NULL AND "date" IS NOT NULL AND node IS NOT NULL
  AND "datetime" IS NOT NULL AND message_type IS NOT NULL AND system_component IS NOT NULL AND level IS NOT NULL
"""

LIVE_HOURLY_LEVELS = f"""
WITH {LIVE_EVENTS}
SELECT date_trunc('hour', "datetime") AS "hour", level, count(*) AS "count"
FROM events WHERE "datetime" >= sent_at - INTERVAL 48 HOURS
GROUP BY ALL
"""
