"""Bulk state changes: validate queued commands and convert the successful ones into table patches."""
