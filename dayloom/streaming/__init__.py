"""Structured Streaming versions of the landing, silver and replication jobs."""
