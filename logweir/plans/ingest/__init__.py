"""Batch ingestion of log lines into topics and tables: publishing, loading and recovery."""
