"""Readers: text files as lines, typed records, feed snapshots and tables."""
