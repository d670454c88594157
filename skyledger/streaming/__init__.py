"""Structured Streaming jobs: continuous ingest, quarantine and fact upkeep."""
