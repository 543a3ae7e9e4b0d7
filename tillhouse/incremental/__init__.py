"""Incremental table updates from new loads and change feeds, avoiding full rebuilds."""
