"""SQL statements (DuckDB dialect) of what the jobs in :mod:`rasflow.plans.upkeep` return."""

from __future__ import annotations

from rasflow.plans.history_sql import EVENTS_OF_ALL_HISTORY, EVENTS_OF_ARCHIVE, EVENTS_OF_LOG_LINES, over

ARCHIVE_HISTORY = over(EVENTS_OF_ALL_HISTORY, "SELECT * FROM events")

# One line per archive row with a complete header; the datetime in the
# log's own microsecond format.
ARCHIVE_LINES = over(
    EVENTS_OF_ARCHIVE,
    """SELECT concat_ws(' ', flag, CAST("timestamp" AS VARCHAR), "date", node,
                 strftime("datetime", '%Y-%m-%d-%H.%M.%S.%f'), node, message_type,
                 system_component, level, message_content) AS value
FROM events
WHERE flag IS NOT NULL AND "timestamp" IS NOT NULL AND "date" IS NOT NULL AND node IS NOT NULL
  AND "datetime" IS NOT NULL AND message_type IS NOT NULL AND system_component IS NOT NULL
  AND level IS NOT NULL""",
)

EXPORT_LOG_TEXT = ARCHIVE_LINES

MALFORMED_LINES = over(
    EVENTS_OF_LOG_LINES.replace("SELECT p[1] AS flag", "SELECT value, p[1] AS flag").replace(
        "SELECT string_split(value, ' ') AS p", "SELECT value, string_split(value, ' ') AS p"
    ),
    """SELECT value, bad_fields FROM (
  SELECT value, list_filter([
    CASE WHEN "timestamp" IS NULL THEN 'timestamp' END,
    CASE WHEN "date" IS NULL THEN 'date' END,
    CASE WHEN node IS NULL THEN 'node' END,
    CASE WHEN "datetime" IS NULL THEN 'datetime' END,
    CASE WHEN message_type IS NULL THEN 'message_type' END,
    CASE WHEN system_component IS NULL THEN 'system_component' END,
    CASE WHEN level IS NULL THEN 'level' END], lambda x: x IS NOT NULL) AS bad_fields
  FROM events) WHERE len(bad_fields) > 0""",
)

PARSE_NULL_PROFILE = over(
    EVENTS_OF_LOG_LINES,
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
        "count(*) AS total FROM events"
        for c in (
            "flag",
            "timestamp",
            "date",
            "node",
            "datetime",
            "message_type",
            "system_component",
            "level",
            "message_content",
        )
    )
    + ")",
)

DATE_DATETIME_MISMATCH = over(
    EVENTS_OF_LOG_LINES,
    r"""SELECT "date", CAST("datetime" AS DATE) AS datetime_day, count(*) AS n
FROM (SELECT *, CASE WHEN regexp_full_match("date", '[0-9]{4}\.[0-9]{2}\.[0-9]{2}')
                       OR regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(replace("date", '.', '-'), '%Y-%m-%d') AS DATE) END AS day
      FROM events)
WHERE "datetime" IS NOT NULL AND day IS NOT NULL AND day <> CAST("datetime" AS DATE)
GROUP BY 1, 2""",
)

DUPLICATE_LINES = "SELECT value, count(*) AS copies FROM log_lines GROUP BY value HAVING count(*) >= 2"
