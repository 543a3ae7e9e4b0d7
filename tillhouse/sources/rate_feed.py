"""Parse saved JSON responses from the exchange rate API.

A response is either a time series, `{"base", "rates": {date: {currency: rate}}}`, or a single-day snapshot,
`{"base", "date", "rates": {currency: rate}}`. Failed requests can return arbitrary text, which yields no quotes.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import BASE_CURRENCY

# Static rates (local currency per USD) and their rate date, used when no endpoint returns a usable response.
FALLBACK_RATES = {"EUR": 0.92, "GBP": 0.79, "JPY": 157.0, "CAD": 1.44}
FALLBACK_DATE = "2025-01-01"

QUOTE_COLUMNS = ("rate_date", "base_currency", "currency", "rate_to_usd")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Objects are parsed one level at a time, with every value read as a string. To distinguish the string "1" from the
# number 1, every JSON string in the body is first prefixed with a marker.
_JSON_OBJECT_SCHEMA = "map<string, string>"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+")'
_STRING_MARKER = "'"


def read_payloads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of JSON files into the `fx_payloads` schema.

    A file name like `rates.2026-01-05.2.json` encodes the pull date and endpoint priority. The date defaults to the
    file's modification date. The priority defaults to 1 for a time series and 2 otherwise.
    """
    file_name = F.col("_metadata.file_name")
    body = F.col("value")
    modified_at = F.convert_timezone(
        None,
        F.lit("UTC"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz"),
    )
    date_from_name = F.regexp_extract(file_name, r"\d{4}-\d\d-\d\d", 0).try_cast("date")
    priority_from_name = F.regexp_extract(
        file_name, r"\.(\d{1,3})\.json\z", 1
    ).try_cast("int")
    is_series = body.rlike(r'"rates"\s*:\s*\{\s*"[^"]*"\s*:\s*\{')
    return spark.read.text(f"{input_dir}/*.json", wholetext=True).select(
        F.xxhash64(file_name).alias("payload_id"),
        F.coalesce(date_from_name, modified_at.cast("date")).alias("pull_date"),
        F.coalesce(priority_from_name, F.when(is_series, 1).otherwise(2)).alias(
            "priority"
        ),
        body.alias("body"),
    )


def flatten(payloads_df: DataFrame) -> DataFrame:
    """Return one row per payload, date and currency. Dates and codes are not normalised, and null rates are kept."""
    return _explode_quotes(with_quotes(payloads_df), "payload_id")


def find_unusable_payloads(payloads_df: DataFrame) -> DataFrame:
    """Return the payloads that contain no quotes."""
    return (
        with_quotes(payloads_df).where(~_has_quotes()).drop("base_currency", "quotes")
    )


def select_best_quotes(payloads_df: DataFrame) -> DataFrame:
    """Return quotes from each pull's top-priority usable payload, or the fallback rates. Payloads are never mixed."""
    payload = F.struct("payload_id", "priority", "base_currency", "quotes")
    sort_key = F.when(_has_quotes(), F.struct("priority", "payload_id"))
    best_df = (
        with_quotes(payloads_df)
        .groupBy("pull_date")
        .agg(F.min_by(payload, sort_key).alias("best"))
    )
    fallback = F.array(
        *[
            _build_quote(F.lit(FALLBACK_DATE), F.lit(code), F.lit(rate))
            for code, rate in FALLBACK_RATES.items()
        ]
    )
    quotes_df = best_df.select("pull_date", "best.*").withColumns(
        {
            "base_currency": F.coalesce("base_currency", F.lit(BASE_CURRENCY)),
            "quotes": F.coalesce("quotes", fallback),
        }
    )
    return _explode_quotes(quotes_df, "pull_date", "payload_id", "priority")


def get_latest_quotes(payloads_df: DataFrame) -> DataFrame:
    """Return the best available quotes from the most recent pull."""
    latest_pull_date = payloads_df.agg(F.max("pull_date")).scalar()
    return select_best_quotes(
        payloads_df.where(F.col("pull_date") == latest_pull_date)
    ).select(*QUOTE_COLUMNS)


def with_quotes(payloads_df: DataFrame) -> DataFrame:
    """Add `base_currency` and a `quotes` array, which is null unless the body is a valid time series or snapshot.

    Already parsed input is returned unchanged, so the functions above can share one materialized result.
    """
    if "quotes" in payloads_df.columns:
        return payloads_df
    marked_body = F.regexp_replace("body", _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1')
    # `from_json` ignores anything after the first value. Wrap the body in an array so trailing text is a parse error.
    values = F.from_json(
        F.concat(F.lit("["), marked_body, F.lit(", {}]")),
        f"array<{_JSON_OBJECT_SCHEMA}>",
        _STRICT_JSON_OPTIONS,
    )
    document = F.map_from_entries(
        _deduplicate_entries(F.when(F.size(values) == 2, values[0]))
    )

    base, rate_date, rates = (
        F.col("document")[name] for name in ("base", "date", "rates")
    )
    snapshot_quotes = F.when(
        _extract_string(rate_date).isNotNull(),
        _parse_daily_quotes(_extract_string(rate_date), rates),
    )
    series_quotes = F.flatten(
        F.transform(
            _deduplicate_entries(F.from_json(rates, _JSON_OBJECT_SCHEMA)),
            lambda entry: _parse_daily_quotes(entry.key, entry.value),
        )
    )
    base_currency = F.when(base.isNull(), BASE_CURRENCY).otherwise(
        _extract_string(base)
    )
    return payloads_df.withColumn("document", document).select(
        *payloads_df.columns,
        base_currency.alias("base_currency"),
        F.when(
            base_currency.isNotNull(), F.coalesce(snapshot_quotes, series_quotes)
        ).alias("quotes"),
    )


def _deduplicate_entries(json_object: Column) -> Column:
    """Return a parsed object's entries as `key`/`value` structs, keeping the last occurrence of each key."""

    def keep_last_per_key(sorted_entries: Column) -> Column:
        deduplicated = F.filter(
            sorted_entries,
            lambda entry, i: ~entry.key.eqNullSafe(F.get(sorted_entries, i + 1).key),
        )
        return F.transform(
            deduplicated,
            lambda entry: F.struct(
                _extract_string(entry.key).alias("key"), entry.value.alias("value")
            ),
        )

    def add_position(entry: Column, position: Column) -> Column:
        return F.struct(
            entry.key.alias("key"),
            position.alias("position"),
            entry.value.alias("value"),
        )

    return _evaluate_once(
        F.sort_array(F.transform(F.map_entries(json_object), add_position)),
        keep_last_per_key,
    )


def _parse_daily_quotes(rate_date: Column, rates_json: Column) -> Column:
    """Parse a JSON object of rates into quotes. Return null unless every value is numeric or null."""

    def build_quotes(entries: Column) -> Column:
        all_rates_valid = F.forall(
            entries,
            lambda rate: rate.value.isNull()
            | rate.value.try_cast("double").isNotNull(),
        )
        return F.when(
            all_rates_valid,
            F.transform(
                entries,
                lambda rate: _build_quote(
                    rate_date, rate.key, rate.value.try_cast("double")
                ),
            ),
        )

    return _evaluate_once(
        _deduplicate_entries(F.from_json(rates_json, _JSON_OBJECT_SCHEMA)), build_quotes
    )


def _evaluate_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return `function(value)`, evaluating `value` once. In a lambda, Spark would recompute it at every reference."""
    return F.transform(F.array(value), function)[0]


def _build_quote(rate_date: Column, currency: Column, rate: Column) -> Column:
    return F.struct(
        rate_date.alias("rate_date"),
        currency.alias("currency"),
        rate.alias("rate_to_usd"),
    )


def _extract_string(value: Column) -> Column:
    return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))


def _has_quotes() -> Column:
    return F.coalesce(F.array_size("quotes"), F.lit(0)) > 0


def _explode_quotes(quotes_df: DataFrame, *id_columns: str) -> DataFrame:
    return quotes_df.select(*id_columns, "base_currency", F.inline("quotes")).select(
        *id_columns, *QUOTE_COLUMNS
    )
