"""Batch jobs. Each is a DataFrame transformation with a named query that runs it on stored tables."""
