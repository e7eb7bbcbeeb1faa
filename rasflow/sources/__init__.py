"""Readers and writers: tables, text logs, bus records and the view store."""
