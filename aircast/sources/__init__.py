"""Scans, payload parsing and table sinks."""
