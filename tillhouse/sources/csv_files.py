"""Read CSV exports with strict parsing and write them with lossless quoting.

Spark's CSV reader silently repairs stray quotes and short rows, and does not expose line numbers. Incoming exports
are therefore processed as numbered lines and validated against RFC 4180, so malformed lines can be traced.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas

# Accepted format for each numeric type. Exports write integers as `12.0` when the column has missing values.
_NUMBER_FORMATS = {
    "bigint": r"\d{1,18}(?:\.0)?",
    "decimal(12,2)": r"-?\d{1,9}(?:\.\d+)?",
}

# Possessive quantifiers keep matching linear in the length of the line.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT_PATTERN = r'[^",\r\n]*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|{_UNQUOTED_TEXT_PATTERN})'
_FIELD_CONTENT_PATTERN = (
    rf'"?+((?<="){QUOTED_TEXT_PATTERN}|{_UNQUOTED_TEXT_PATTERN})"?,'
)

# An explicit `lineSep` stops the reader from normalising carriage returns inside quoted fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}


@dataclass(frozen=True)
class Export:
    """A CSV export whose files are stored in the `table` directory and follow that table's schema."""

    table: str

    @property
    def columns(self) -> Mapping[str, str]:
        """Column names and types, in file order."""
        return schemas.LOADED_TABLES[self.table]

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse each record into `line_id`, typed columns and `reject_reason`. Rejected records have null fields."""
        return self._typed(self._judged(lines_df))

    def accepted(self, lines_df: DataFrame) -> DataFrame:
        """Return the valid records as typed columns."""
        return (
            self.parse(lines_df)
            .where(F.col("reject_reason").isNull())
            .select(*self.columns)
        )

    def rejected(self, lines_df: DataFrame) -> DataFrame:
        """Return the raw invalid lines with a reject reason: `shape` for bad quoting or field count, else `type`."""
        return self._judged(lines_df).where(F.col("reject_reason").isNotNull())

    def _judged(self, lines_df: DataFrame) -> DataFrame:
        text = F.col("line_text")
        type_pattern = ",".join(
            _build_field_pattern(data_type) for data_type in self.columns.values()
        )
        shape_pattern = ",".join([FIELD_PATTERN] * len(self.columns))
        reason = F.when(
            ~text.rlike(rf"\A{type_pattern}\z"),
            F.when(text.rlike(rf"\A{shape_pattern}\z"), "type").otherwise("shape"),
        )
        records_df = lines_df.where(
            F.col("file_name").startswith(f"{self.table}/")
            & (F.col("line_no") != 1)
            & (text != "")
        )
        return records_df.withColumn("reject_reason", reason)

    def _typed(self, validated_df: DataFrame) -> DataFrame:
        fields_df = validated_df.withColumn(
            "fields",
            F.when(F.col("reject_reason").isNull(), split_fields(F.col("line_text"))),
        )
        typed_columns = [
            parse_field(F.col("fields")[index], data_type).alias(name)
            for index, (name, data_type) in enumerate(self.columns.items())
        ]
        return fields_df.select("line_id", *typed_columns, "reject_reason")


WEB_EVENTS = Export("web_events")
MARKETING_SPEND = Export("marketing_spend")


def _build_field_pattern(data_type: str) -> str:
    if data_type == "string":
        return FIELD_PATTERN
    number_pattern = f"(?:{_NUMBER_FORMATS[data_type]})?"
    return f'(?:"{number_pattern}"|{number_pattern})'


def split_fields(record: Column) -> Column:
    """Split a well-formed record into fields, stripping the enclosing quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_CONTENT_PATTERN)
    )


def parse_field(raw_value: Column, data_type: str) -> Column:
    """Parse a field as `data_type`. Return null if the field is empty or the number overflows."""
    text = F.nullif(raw_value, F.lit(""))
    if data_type == "string":
        return F.replace(text, F.lit('""'), F.lit('"'))
    return (
        F.substring_index(text, ".", 1) if data_type == "bigint" else text
    ).try_cast(data_type)


def write_csv(df: DataFrame, path: str) -> bool:
    """Overwrite the export at `path`. Skip the write if `df` is empty, to avoid wiping a valid export.

    Nulls and empty strings are both written as empty fields. Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    df.write.options(**_CSV_OPTIONS).csv(
        path,
        mode="overwrite",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return True


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read trusted multiline CSV files, such as `write_csv` output. A malformed record fails the job."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
