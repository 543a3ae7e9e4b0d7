"""Staging, intermediate and star schema warehouse models, implemented as DataFrame transformations."""
