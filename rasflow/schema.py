"""Schemas and names shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# Event table: the nine columns a log line parses into, in line order.
EVENT_COLUMNS = (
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

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("flag", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("node", T.StringType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("message_type", T.StringType()),
        T.StructField("system_component", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("message_content", T.StringType()),
    ]
)

# Header fields: every event column except the free-text message.
HEADER_COLUMNS = EVENT_COLUMNS[:-1]

# Live records as a message-bus source delivers them.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

# Names of the stored views. The speed layer keeps the first four.
FATAL_ERROR_COUNTS = "fatal_error_counts_10_11"
TOTAL_RESYNCH_COUNTS = "total_resynch_counts"
TOP5_DATES = "top5_dates"
SMALLEST_APPBUSY_NODE = "smallest_appbusy_node"
EARLIEST_FATAL_KERNEL_DATE = "earliest_fatal_kernel_date"
LEVEL_FREQUENCY = "level_frequency"
FATAL_NODE_FREQUENCY = "fatal_node_frequency"
MESSAGE_CONTENT_FREQUENCY = "message_content_frequency"

BATCH_VIEWS = (
    FATAL_ERROR_COUNTS,
    TOTAL_RESYNCH_COUNTS,
    TOP5_DATES,
    SMALLEST_APPBUSY_NODE,
    EARLIEST_FATAL_KERNEL_DATE,
    LEVEL_FREQUENCY,
    FATAL_NODE_FREQUENCY,
    MESSAGE_CONTENT_FREQUENCY,
)
SPEED_VIEWS = BATCH_VIEWS[:4]

# All views of one layer stacked into one frame.
STACKED_VIEW_SCHEMA = T.StructType(
    [
        T.StructField("view", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("item", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("at", T.TimestampType()),
    ]
)

# Uncut per-key counts that let the two layers be added exactly.
METRIC_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)

# Metric names of the count tables.
ERRORS_COUNT = "errors_count"
RESYNCH_COUNT = "total_resynch_counts"
DATE_COUNT = "date_count"
APP_BUSY_NUM = "app_busy_num"
LIVE_METRICS = (ERRORS_COUNT, RESYNCH_COUNT, DATE_COUNT, APP_BUSY_NUM)
