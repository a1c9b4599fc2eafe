"""Readers for the raw logs (batch and stream) and the typed ingest jobs."""
