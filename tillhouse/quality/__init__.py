"""Data quality: violation queries, check suites, freshness checks, audits and profiling."""
