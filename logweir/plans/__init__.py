"""Batch jobs grouped by domain. The ``.sql`` file next to a job is its test reference query."""
