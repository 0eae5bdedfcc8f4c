"""Batch jobs: ingestion, the three workflow steps, incremental refreshes and table maintenance."""
