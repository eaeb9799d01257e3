"""Readers and writers: declared-schema scans, appends, idempotent inserts."""
