"""Readers and writers for input tables, ledger JSON, CSV files and tables written in batches."""
