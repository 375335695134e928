"""Incremental (Structured Streaming) versions of panel summaries."""
