"""Structured Streaming versions of the report: a stream-static report feed and running counts."""
