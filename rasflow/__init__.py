"""rasflow: Spark-native analytics for supercomputer RAS event logs.

Raw log lines (from files or a message bus) become a typed nine-column
event table; a batch layer answers fixed operational questions over
history, a speed layer keeps four of them current over the live stream,
and a serving layer merges both into report records.
"""

__all__ = ["schema", "session"]
