"""Text normalization and URL parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word starts after ASCII whitespace or a hyphen, but not after an apostrophe.
WORD_SEPARATOR_PATTERN = r"[\s-]"


def title_case(text: Column, breaks: str = WORD_SEPARATOR_PATTERN) -> Column:
    """Convert text to title case, splitting words on the `breaks` regex. Spark's `initcap` splits only on spaces."""

    def capitalize(word: Column) -> Column:
        return F.concat(
            F.upper(F.substring(word, 1, 1)), F.lower(F.substr(word, F.lit(2)))
        )

    return F.array_join(F.transform(F.split(text, f"(?<={breaks})"), capitalize), "")


def url_product_id(url: Column) -> Column:
    """Extract the product ID from a `/p/<id>` URL, returning null for any other page."""
    return F.nullif(
        F.regexp_extract(url, r"\A/p/(\d{1,18})(?:[?#]|\z)", 1), F.lit("")
    ).cast("bigint")


def url_channel(url: Column) -> Column:
    """Extract a URL's first `utm_source` value in lowercase, returning null if it is missing or empty."""
    source = F.regexp_extract(url, r"[?&]utm_source=([^&#]*)", 1)
    return F.when(url.contains("utm_source="), F.lower(F.nullif(source, F.lit(""))))
