"""Structured Streaming jobs: feed ingestion, as-of customer state, scoring and monitoring.

Every job writes below a caller-given folder, keeps its progress in a
checkpoint folder, and can be stopped and restarted: output written per
micro-batch is keyed by batch id and written once, so a batch that runs
again after a failure adds nothing.
"""
