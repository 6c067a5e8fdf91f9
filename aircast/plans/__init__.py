"""Composite pipelines: ingest, training and serving."""
