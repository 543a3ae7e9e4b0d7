"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null placeholder and field separator for the hash input. Changing either changes published keys.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hash of the natural key columns. Fact tables compute it directly, avoiding a dimension lookup."""
    parts = [
        F.coalesce(F.col(column).cast("string"), F.lit(NULL_PLACEHOLDER))
        for column in columns
    ]
    return F.md5(F.concat_ws(SEPARATOR, *parts))
