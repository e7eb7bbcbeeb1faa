"""SQL statements (DuckDB dialect) of what the jobs in :mod:`rasflow.plans.live` return."""

from __future__ import annotations

# Payload text, with one whole JSON string literal replaced by its decoded value.
DECODED_RECORDS = r"""
decoded AS (
  SELECT "partition", "offset",
         CASE WHEN regexp_full_match(t, '"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4}))*"')
              THEN json_extract_string(t, '$') ELSE t END AS line
  FROM (SELECT "partition", "offset", decode(value) AS t FROM stream_records)
)"""


def events_of(source: str, keep: str = "") -> str:
    """Nine event columns from the ``line`` column of ``source``."""
    return rf"""
events AS (
  SELECT {keep}
         p[1] AS flag,
         CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS "timestamp",
         p[3] AS "date",
         p[4] AS node,
         CASE WHEN regexp_full_match(p[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}\.[0-9]{{2}}\.[0-9]{{2}}\.[0-9]{{6}}')
              THEN date_trunc('second', try_strptime(p[5], '%Y-%m-%d-%H.%M.%S.%f')) END AS "datetime",
         p[7] AS message_type,
         p[8] AS system_component,
         p[9] AS level,
         coalesce(array_to_string(p[10:], ' '), '') AS message_content
  FROM (SELECT *, string_split(line, ' ') AS p FROM {source})
)"""


# Speed-layer events: payload text parsed without JSON decoding.
RAW_LIVE_EVENTS = (
    """raw AS (SELECT "partition", "offset", decode(value) AS line FROM stream_records),"""
    + events_of("raw", 'partition, "offset",')
)

DECODE_STREAM_RECORDS = f"WITH {DECODED_RECORDS}\nSELECT * FROM decoded"

PARSE_STREAM_RECORDS = (
    f"WITH {DECODED_RECORDS}, {events_of('decoded', 'partition, \"offset\",')}\nSELECT * FROM events"
)

STREAM_DUPLICATE_RECORDS = """
SELECT value, count(*) AS copies,
       first("partition" ORDER BY "timestamp", "partition", "offset") AS first_partition,
       first("offset" ORDER BY "timestamp", "partition", "offset") AS first_offset
FROM stream_records WHERE value IS NOT NULL
GROUP BY value HAVING count(*) >= 2
"""

EVENT_LATENESS_PROFILE = f"""
WITH {RAW_LIVE_EVENTS}
SELECT CAST(floor(("timestamp" - epoch("datetime")) / 3600) AS BIGINT) AS lateness_hours,
       count(*) AS n
FROM events WHERE "timestamp" IS NOT NULL AND "datetime" IS NOT NULL
GROUP BY 1
"""

FOLD_LIVE_INTO_HISTORY = f"""
WITH {RAW_LIVE_EVENTS}
SELECT flag, "timestamp", "date", node, "datetime", message_type, system_component, level, message_content
FROM events
"""
