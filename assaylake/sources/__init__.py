"""Readers and writers for input tables, incoming CSV files, run logs and persisted tables."""
