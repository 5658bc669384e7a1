"""Structured Streaming jobs for incoming capture files and feed snapshots."""
