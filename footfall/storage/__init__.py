"""Warehouse tables and idempotent writes."""
