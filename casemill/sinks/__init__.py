"""Retry-safe writers for snapshots, workbooks, file copies and stored tables."""
