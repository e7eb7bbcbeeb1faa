"""SQL statements (DuckDB dialect) of what the jobs in :mod:`rasflow.plans.serving` return."""

from __future__ import annotations

from rasflow.plans.history_sql import EVENTS_OF_LOG_LINES, METRIC_COUNTS_BODY
from rasflow.plans.speed_sql import SNAPSHOTS

SNAPSHOT_ERROR_SUM = f"""WITH {SNAPSHOTS}
SELECT CAST(coalesce(sum(errors_count), 0) AS BIGINT) AS errors_count FROM fatal_snaps"""

SNAPSHOT_RESYNCH_AVG = f"""WITH {SNAPSHOTS}
SELECT year_month, avg(total_resynch_counts) AS average_resynch_count FROM resynch_snaps GROUP BY 1"""

SNAPSHOT_TOP_DATES_BODY = """SELECT "date", max("count") AS "count" FROM date_snaps GROUP BY 1
ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 5"""

SNAPSHOT_TOP_DATES = f"WITH {SNAPSHOTS}\n{SNAPSHOT_TOP_DATES_BODY}"

SNAPSHOT_LEAST_BUSY_NODE_BODY = """SELECT node, app_busy_num FROM busy_snaps
ORDER BY app_busy_num ASC, node ASC NULLS FIRST LIMIT 1"""

SNAPSHOT_LEAST_BUSY_NODE = f"WITH {SNAPSHOTS}\n{SNAPSHOT_LEAST_BUSY_NODE_BODY}"

# History events (log lines) next to the live snapshots.
BOTH_LAYERS = SNAPSHOTS + "," + EVENTS_OF_LOG_LINES.replace("events AS (", "history AS (", 1)

_HISTORY_TOP5 = """SELECT "date", count(*) AS "count" FROM history GROUP BY 1
ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 5"""
_HISTORY_BUSY = """SELECT node, count(*) AS app_busy_num FROM history
WHERE system_component = 'APP' AND contains(message_content, 'busy')
GROUP BY 1 ORDER BY 2 ASC, 1 ASC NULLS FIRST LIMIT 1"""

MERGED = f"""{BOTH_LAYERS},
merged_errors AS (
  SELECT (SELECT count(*) FROM history WHERE level = 'FATAL' AND month("datetime") IN (10, 11)
                                         AND contains(message_content, 'major internal error'))
       + (SELECT coalesce(sum(errors_count), 0) FROM fatal_snaps) AS errors_count
),
b_busy AS ({_HISTORY_BUSY}),
s_busy AS ({SNAPSHOT_LEAST_BUSY_NODE_BODY}),
merged_busy AS (
  SELECT node, app_busy_num FROM (
    SELECT node, app_busy_num, 0 AS priority FROM b_busy
    UNION ALL SELECT node, app_busy_num, 1 FROM s_busy
  ) ORDER BY app_busy_num, priority LIMIT 1
),
b_dates AS ({_HISTORY_TOP5}),
s_dates AS ({SNAPSHOT_TOP_DATES_BODY}),
merged_dates AS (
  SELECT "date", "count", row_number() OVER (ORDER BY "count" DESC, priority, "date" ASC NULLS FIRST) AS position
  FROM (SELECT "date", "count", 0 AS priority FROM s_dates UNION ALL SELECT "date", "count", 1 FROM b_dates)
  ORDER BY position LIMIT 5
)"""

MERGE_ERROR_COUNTS = f"WITH {MERGED}\nSELECT CAST(errors_count AS BIGINT) AS errors_count FROM merged_errors"
MERGE_LEAST_BUSY_NODE = f"WITH {MERGED}\nSELECT * FROM merged_busy"
MERGE_TOP_DATES = f'WITH {MERGED}\nSELECT "date", "count" FROM merged_dates'

# History-only report fields.
_HISTORY_FIELDS = """
coalesce((SELECT list({'year_month': k, 'total_resynch_counts': n} ORDER BY k)
   FROM (SELECT concat_ws('-', year("datetime"), month("datetime")) AS k,
                CAST(count_if(contains(message_content, 're-synch state')) AS BIGINT) AS n
         FROM history GROUP BY 1)), []) AS resynch,
(SELECT "datetime" FROM history WHERE contains(message_content, 'Lustre mount FAILED')
   ORDER BY 1 ASC NULLS FIRST LIMIT 1) AS earliest_fatal_kernel_date,
coalesce((SELECT list({'node': k, 'count': n} ORDER BY n DESC, k ASC NULLS FIRST)
   FROM (SELECT node AS k, count(*) AS n FROM history WHERE level = 'FATAL'
         GROUP BY 1 ORDER BY n DESC, k ASC NULLS FIRST LIMIT 5)), []) AS fatal_node_frequency,
coalesce((SELECT list({'message_content': k, 'count': n} ORDER BY n DESC, k ASC NULLS FIRST)
   FROM (SELECT message_content AS k, count(*) AS n FROM history
         GROUP BY 1 ORDER BY n DESC, k ASC NULLS FIRST LIMIT 5)), []) AS message_frequency
"""

BATCH_REPORT = f"""WITH {EVENTS_OF_LOG_LINES.replace("events AS (", "history AS (", 1)}
SELECT (SELECT count(*) FROM history WHERE level = 'FATAL' AND month("datetime") IN (10, 11)
                                      AND contains(message_content, 'major internal error')) AS errors_count,
       resynch AS average_resynch_counts,
       coalesce((SELECT list({{'date': "date", 'count': "count"}} ORDER BY "count" DESC, "date" ASC NULLS FIRST)
                 FROM ({_HISTORY_TOP5})), []) AS top5_dates,
       coalesce((SELECT list({{'node': node, 'app_busy_num': app_busy_num}}) FROM ({_HISTORY_BUSY})), [])
         AS smallest_appbusy_node,
       earliest_fatal_kernel_date, fatal_node_frequency, message_frequency
FROM (SELECT {_HISTORY_FIELDS})"""

REALTIME_REPORT = f"""WITH {MERGED}
SELECT CAST((SELECT errors_count FROM merged_errors) AS BIGINT) AS errors_count,
       resynch AS total_resynch_counts,
       coalesce((SELECT list({{'date': "date", 'count': "count"}} ORDER BY position) FROM merged_dates), [])
         AS top5_dates,
       coalesce((SELECT list({{'node': node, 'app_busy_num': app_busy_num}}) FROM merged_busy), [])
         AS smallest_appbusy_node,
       earliest_fatal_kernel_date, fatal_node_frequency, message_frequency
FROM (SELECT {_HISTORY_FIELDS})"""

# Exact merge: uncut counts of both layers added per key, dates unified.
MERGED_COUNTS = f"""{BOTH_LAYERS},
batch_counts AS ({METRIC_COUNTS_BODY.replace("FROM events", "FROM history")}),
live_counts AS ({METRIC_COUNTS_BODY}),
both_counts AS (
  SELECT metric, CASE WHEN metric = 'date_count' THEN replace("key", '.', '-') ELSE "key" END AS "key", n
  FROM (SELECT * FROM batch_counts UNION ALL SELECT * FROM live_counts)
),
merged AS (SELECT metric, "key", CAST(sum(n) AS BIGINT) AS n FROM both_counts GROUP BY 1, 2)"""

MERGE_COUNTS = f"WITH {MERGED_COUNTS}\nSELECT * FROM merged"

REALTIME_REPORT_EXACT = f"""WITH {MERGED_COUNTS}
SELECT (SELECT n FROM merged WHERE metric = 'errors_count') AS errors_count,
       coalesce((SELECT list({{'year_month': "key", 'total_resynch_counts': n}} ORDER BY "key")
                 FROM merged WHERE metric = 'total_resynch_counts'), []) AS total_resynch_counts,
       coalesce((SELECT list({{'date': "key", 'count': n}} ORDER BY n DESC, "key" ASC NULLS FIRST)
                 FROM (SELECT * FROM merged WHERE metric = 'date_count'
                       ORDER BY n DESC, "key" ASC NULLS FIRST LIMIT 5)), []) AS top5_dates,
       coalesce((SELECT list({{'node': "key", 'app_busy_num': n}})
                 FROM (SELECT * FROM merged WHERE metric = 'app_busy_num'
                       ORDER BY n ASC, "key" ASC NULLS FIRST LIMIT 1)), []) AS smallest_appbusy_node,
       earliest_fatal_kernel_date, fatal_node_frequency, message_frequency
FROM (SELECT {_HISTORY_FIELDS})"""
