"""Batch jobs: landing, bronze, silver, quarantine, the current catalogue,
replication, and one day end to end; ``python -m dayloom.jobs`` runs them."""
