"""SQL statements (DuckDB dialect) of what the jobs in :mod:`rasflow.plans.speed` return.

The snapshot history is stated by brute force: every minute is joined to
all records up to it and the four views are computed per minute.
"""

from __future__ import annotations

from rasflow.plans.history_sql import METRIC_COUNTS_BODY, STACKED_VIEWS_BODY
from rasflow.plans.live_sql import events_of

# Speed-layer events: payload text parsed as is (JSON quoting kept),
# tagged with the minute of their record time since the first record's minute.
LIVE_EVENTS = (
    """raw AS (
  SELECT decode(value) AS line,
         CAST((epoch(date_trunc('minute', "timestamp"))
               - min(epoch(date_trunc('minute', "timestamp"))) OVER ()) / 60 AS BIGINT) AS epoch_id
  FROM stream_records
),"""
    + events_of("raw", "epoch_id,")
)

# The four speed views of the stacked batch layout, without the time column.
SPEED_VIEWS_BODY = f"""
SELECT view, position, item, n FROM ({STACKED_VIEWS_BODY})
WHERE view IN ('fatal_error_counts_10_11', 'total_resynch_counts', 'top5_dates', 'smallest_appbusy_node')
"""

SPEED_VIEWS = f"WITH {LIVE_EVENTS}\n{SPEED_VIEWS_BODY}"
SPEED_VIEWS_OVERWRITE = SPEED_VIEWS

STREAM_FATAL_ERROR_COUNT = f"""WITH {LIVE_EVENTS}
SELECT count(*) AS errors_count FROM events
WHERE level = 'FATAL' AND month("datetime") IN (10, 11) AND contains(message_content, 'major internal error')"""

STREAM_RESYNCH_BY_MONTH = f"""WITH {LIVE_EVENTS}
SELECT concat_ws('-', year("datetime"), month("datetime")) AS year_month,
       CAST(count_if(contains(message_content, 're-synch state')) AS BIGINT) AS total_resynch_counts
FROM events GROUP BY 1 ORDER BY 1"""

STREAM_TOP_DATES = f"""WITH {LIVE_EVENTS}
SELECT "date", count(*) AS "count" FROM events GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 5"""

STREAM_LEAST_BUSY_NODE = f"""WITH {LIVE_EVENTS}
SELECT node, count(*) AS app_busy_num FROM events
WHERE system_component = 'APP' AND contains(message_content, 'busy')
GROUP BY 1 ORDER BY 2 ASC, 1 ASC NULLS FIRST LIMIT 1"""

STREAM_COUNTS = f"WITH {LIVE_EVENTS}\n{METRIC_COUNTS_BODY}"
LATEST_COUNTS = STREAM_COUNTS

# Snapshot e of each view: the view over the records of minutes up to e.
SNAPSHOTS = f"""{LIVE_EVENTS},
snap AS (
  SELECT m.e, ev.* FROM (SELECT DISTINCT epoch_id AS e FROM events) m JOIN events ev ON ev.epoch_id <= m.e
),
fatal_snaps AS (
  SELECT e AS epoch_id, count(*) FILTER (WHERE level = 'FATAL' AND month("datetime") IN (10, 11)
                                           AND contains(message_content, 'major internal error')) AS errors_count
  FROM snap GROUP BY e
),
resynch_snaps AS (
  SELECT e AS epoch_id, concat_ws('-', year("datetime"), month("datetime")) AS year_month,
         CAST(count_if(contains(message_content, 're-synch state')) AS BIGINT) AS total_resynch_counts
  FROM snap GROUP BY 1, 2
),
date_snaps AS (
  SELECT * FROM (
    SELECT epoch_id, "date", "count",
           row_number() OVER (PARTITION BY epoch_id ORDER BY "count" DESC, "date" ASC NULLS FIRST) AS position
    FROM (SELECT e AS epoch_id, "date", count(*) AS "count" FROM snap GROUP BY 1, 2)
  ) WHERE position <= 5
),
busy_snaps AS (
  SELECT * FROM (
    SELECT epoch_id, node, app_busy_num,
           row_number() OVER (PARTITION BY epoch_id ORDER BY app_busy_num ASC, node ASC NULLS FIRST) AS position
    FROM (SELECT e AS epoch_id, node, count(*) AS app_busy_num FROM snap
          WHERE system_component = 'APP' AND contains(message_content, 'busy') GROUP BY 1, 2)
  ) WHERE position <= 1
)"""

SPEED_SNAPSHOT_HISTORY = f"""WITH {SNAPSHOTS}
SELECT 'fatal_error_counts_10_11' AS view, epoch_id, CAST(1 AS INTEGER) AS position,
       CAST(NULL AS VARCHAR) AS item, errors_count AS n FROM fatal_snaps
UNION ALL
SELECT 'total_resynch_counts', epoch_id,
       CAST(row_number() OVER (PARTITION BY epoch_id ORDER BY year_month) AS INTEGER), year_month, total_resynch_counts
FROM resynch_snaps
UNION ALL
SELECT 'top5_dates', epoch_id, CAST(position AS INTEGER), "date", "count" FROM date_snaps
UNION ALL
SELECT 'smallest_appbusy_node', epoch_id, 1, node, app_busy_num FROM busy_snaps"""
