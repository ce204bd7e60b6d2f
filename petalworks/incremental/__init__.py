"""Idempotent incremental updates to stored tables."""
