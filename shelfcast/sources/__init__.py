"""Readers and writers for extracts, CSV files, forecast files and incrementally updated tables."""
