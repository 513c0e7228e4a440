"""Structured Streaming jobs that keep targets and monitors up to date.

Late data is always accepted, so there are no watermarks. Progress is tracked in the query's
checkpoint, and every sink is idempotent, so Spark can safely replay a batch after a restart.
"""
