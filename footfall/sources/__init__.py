"""Ingestion sources: HTTP JSON batches, Kafka messages and CSV objects."""
