"""Scheduled jobs: pipelines of operators and writes that are safe to interrupt and rerun."""
