"""Readers and writers for Parquet inputs, the shop database, CSV exports and the exchange rate feed."""
