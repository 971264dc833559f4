"""Structured Streaming versions of the running totals, upserted into stored result tables."""
