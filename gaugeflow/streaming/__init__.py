"""Structured Streaming jobs: the parse and table jobs, table sinks and streaming summaries."""
