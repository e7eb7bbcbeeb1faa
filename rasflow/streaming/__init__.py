"""The speed layer: running views over the live log with Structured Streaming."""
