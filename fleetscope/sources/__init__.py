"""Readers of the telemetry and ledger tables, loaders and writers."""
