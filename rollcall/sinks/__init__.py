"""File-based sinks: append-only topics, snapshot tables and upsert tables.

Every write is an atomic batch and is idempotent for a given batch id. No sink overwrites or
deletes existing files.
"""
