"""Ingestion health checks for rejected, lost, duplicate and late messages, and their causes."""
