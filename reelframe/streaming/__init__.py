"""Incremental, restartable ingestion."""
