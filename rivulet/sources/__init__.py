"""Readers: parquet tables, broker-record envelopes and payload parsers."""
