"""SQL statements (DuckDB dialect) of what the batch jobs in :mod:`rasflow.plans.history` return.

Each constant states, independently of the Spark plan, what one job
returns, over tables registered as views under their own names. The tests
run both and compare.
"""

from __future__ import annotations

# Log lines split at single spaces into the nine event columns.
EVENTS_OF_LOG_LINES = r"""
events AS (
  SELECT p[1] AS flag,
         CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS "timestamp",
         p[3] AS "date",
         p[4] AS node,
         CASE WHEN regexp_full_match(p[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{6}')
              THEN date_trunc('second', try_strptime(p[5], '%Y-%m-%d-%H.%M.%S.%f')) END AS "datetime",
         p[7] AS message_type,
         p[8] AS system_component,
         p[9] AS level,
         coalesce(array_to_string(p[10:], ' '), '') AS message_content
  FROM (SELECT string_split(value, ' ') AS p FROM log_lines)
)"""

# The typed archive as stored, times as UTC wall-clock.
EVENTS_OF_ARCHIVE = r"""
events AS (
  SELECT flag, "timestamp", "date", node, timezone('UTC', "datetime") AS "datetime",
         message_type, system_component, level, message_content
  FROM ras_events
)"""

# Archive rows and parsed log lines together, repeats kept.
EVENTS_OF_ALL_HISTORY = (
    "line_events AS ("
    + EVENTS_OF_LOG_LINES.split("AS (", 1)[1]
    + ", archive_events AS ("
    + EVENTS_OF_ARCHIVE.split("AS (", 1)[1]
    + """,
events AS (SELECT * FROM archive_events UNION ALL SELECT * FROM line_events)"""
)


def over(events_cte: str, body: str) -> str:
    return f"WITH {events_cte}\n{body}"


PARSE_LOG_LINES = over(EVENTS_OF_LOG_LINES, "SELECT * FROM events")

FATAL_ERROR_COUNT = over(
    EVENTS_OF_LOG_LINES,
    """SELECT count(*) AS errors_count FROM events
WHERE level = 'FATAL' AND month("datetime") IN (10, 11)
  AND contains(message_content, 'major internal error')""",
)

RESYNCH_BY_MONTH = over(
    EVENTS_OF_LOG_LINES,
    """SELECT concat_ws('-', year("datetime"), month("datetime")) AS year_month,
       CAST(count_if(contains(message_content, 're-synch state')) AS BIGINT) AS total_resynch_counts
FROM events GROUP BY 1 ORDER BY 1""",
)

TOP_DATES = over(
    EVENTS_OF_LOG_LINES,
    """SELECT "date", count(*) AS "count" FROM events GROUP BY 1
ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 5""",
)

LEAST_BUSY_NODE = over(
    EVENTS_OF_LOG_LINES,
    """SELECT node, count(*) AS app_busy_num FROM events
WHERE system_component = 'APP' AND contains(message_content, 'busy')
GROUP BY 1 ORDER BY 2 ASC, 1 ASC NULLS FIRST LIMIT 1""",
)

EARLIEST_OCCURRENCE = over(
    EVENTS_OF_LOG_LINES,
    """SELECT "datetime" FROM events WHERE contains(message_content, 'Lustre mount FAILED')
ORDER BY 1 ASC NULLS FIRST LIMIT 1""",
)

LEVEL_FREQUENCY = over(
    EVENTS_OF_LOG_LINES,
    """SELECT level, count(*) AS "count" FROM events GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST""",
)

TOP_FATAL_NODES = over(
    EVENTS_OF_LOG_LINES,
    """SELECT node, count(*) AS "count" FROM events WHERE level = 'FATAL'
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 20""",
)

TOP_MESSAGES = over(
    EVENTS_OF_LOG_LINES,
    """SELECT message_content, count(*) AS "count" FROM events
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 20""",
)

FATAL_ERROR_COUNT_BY_DATE = over(
    EVENTS_OF_LOG_LINES,
    """SELECT * FROM (
  SELECT count(*) AS errors_count FROM events
  WHERE level = 'FATAL' AND substring("date", 6, 2) IN ('10', '11')
    AND contains(message_content, 'major internal error')
) WHERE errors_count > 0""",
)

RESYNCH_BY_DATE_MONTH = over(
    EVENTS_OF_LOG_LINES,
    """SELECT substring("date", 1, 4) || '-' || substring("date", 6, 2) AS year_month,
       count(*) AS total_resynch_counts
FROM events WHERE contains(message_content, 're-synch state') GROUP BY 1 ORDER BY 1""",
)

# The eight views stacked as view, position, item, n, at.
STACKED_VIEWS_BODY = """
SELECT 'fatal_error_counts_10_11' AS view, CAST(1 AS INTEGER) AS position, CAST(NULL AS VARCHAR) AS item,
       count(*) FILTER (WHERE level = 'FATAL' AND month("datetime") IN (10, 11)
                          AND contains(message_content, 'major internal error')) AS n,
       CAST(NULL AS TIMESTAMP) AS "at"
FROM events
UNION ALL
SELECT 'total_resynch_counts', CAST(row_number() OVER (ORDER BY k) AS INTEGER), k, n, NULL
FROM (SELECT concat_ws('-', year("datetime"), month("datetime")) AS k,
             CAST(count_if(contains(message_content, 're-synch state')) AS BIGINT) AS n
      FROM events GROUP BY 1)
UNION ALL
SELECT 'top5_dates', CAST(row_number() OVER (ORDER BY n DESC, k ASC NULLS FIRST) AS INTEGER), k, n, NULL
FROM (SELECT "date" AS k, count(*) AS n FROM events GROUP BY 1 ORDER BY n DESC, k ASC NULLS FIRST LIMIT 5)
UNION ALL
SELECT 'smallest_appbusy_node', 1, k, n, NULL
FROM (SELECT node AS k, count(*) AS n FROM events
      WHERE system_component = 'APP' AND contains(message_content, 'busy')
      GROUP BY 1 ORDER BY n ASC, k ASC NULLS FIRST LIMIT 1)
UNION ALL
SELECT 'earliest_fatal_kernel_date', 1, NULL, NULL, "datetime"
FROM (SELECT "datetime" FROM events WHERE contains(message_content, 'Lustre mount FAILED')
      ORDER BY 1 ASC NULLS FIRST LIMIT 1)
UNION ALL
SELECT 'level_frequency', CAST(row_number() OVER (ORDER BY n DESC, k ASC NULLS FIRST) AS INTEGER), k, n, NULL
FROM (SELECT level AS k, count(*) AS n FROM events GROUP BY 1)
UNION ALL
SELECT 'fatal_node_frequency', CAST(row_number() OVER (ORDER BY n DESC, k ASC NULLS FIRST) AS INTEGER), k, n, NULL
FROM (SELECT node AS k, count(*) AS n FROM events WHERE level = 'FATAL'
      GROUP BY 1 ORDER BY n DESC, k ASC NULLS FIRST LIMIT 20)
UNION ALL
SELECT 'message_content_frequency', CAST(row_number() OVER (ORDER BY n DESC, k ASC NULLS FIRST) AS INTEGER), k, n, NULL
FROM (SELECT message_content AS k, count(*) AS n FROM events
      GROUP BY 1 ORDER BY n DESC, k ASC NULLS FIRST LIMIT 20)
"""

BATCH_VIEWS = over(EVENTS_OF_LOG_LINES, STACKED_VIEWS_BODY)
ARCHIVE_VIEWS = over(EVENTS_OF_ARCHIVE, STACKED_VIEWS_BODY)
FULL_HISTORY_VIEWS = over(EVENTS_OF_ALL_HISTORY, STACKED_VIEWS_BODY)

# Uncut counts of the four live metrics.
METRIC_COUNTS_BODY = """
SELECT 'errors_count' AS metric, CAST(NULL AS VARCHAR) AS "key",
       count(*) FILTER (WHERE level = 'FATAL' AND month("datetime") IN (10, 11)
                          AND contains(message_content, 'major internal error')) AS n
FROM events
UNION ALL
SELECT 'total_resynch_counts', concat_ws('-', year("datetime"), month("datetime")),
       CAST(count_if(contains(message_content, 're-synch state')) AS BIGINT)
FROM events GROUP BY 2
UNION ALL
SELECT 'date_count', "date", count(*) FROM events GROUP BY 2
UNION ALL
SELECT 'app_busy_num', node, count(*) FROM events
WHERE system_component = 'APP' AND contains(message_content, 'busy') GROUP BY 2
"""

BATCH_COUNTS = over(EVENTS_OF_LOG_LINES, METRIC_COUNTS_BODY)
