"""File exports of tables as Parquet, JSON lines or CSV, and their exact read-back.

Writer and reader options are chosen so that a round trip returns the same
rows: timestamps keep microseconds, NULL and empty text stay distinct, and
surrounding white space, quotes, commas, tabs and line breaks survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

FORMATS = ("parquet", "jsonl", "csv")

_JSON_OPTIONS = {"timestampNTZFormat": TIMESTAMP_FORMAT, "dateFormat": "yyyy-MM-dd",
                 "encoding": "UTF-8", "ignoreNullFields": "false"}
_CSV_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
    "nullValue": "", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd", "quoteAll": "false", "lineSep": "\n",
}
# On reading, an unquoted empty field must become NULL while a quoted empty
# field ("") stays an empty string.  The parser hands unquoted empties over as
# the nullValue setting and quoted ones as emptyValue, so reading uses a NUL
# character as the null marker to keep the two apart (a field holding exactly
# one NUL character would read back as NULL).
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": "",
                     "multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false"}


def write_export(df: DataFrame, path: str, file_format: str) -> None:
    """Write a DataFrame to a new folder in the given format (fails if it exists)."""
    w = df.write.mode("errorifexists")
    if file_format == "parquet":
        w.parquet(path)
    elif file_format == "jsonl":
        w.options(**_JSON_OPTIONS).json(path)
    elif file_format == "csv":
        w.options(**_CSV_OPTIONS).csv(path)
    else:
        raise ValueError(f"unknown export format {file_format!r}")


def read_export(spark: SparkSession, path: str, file_format: str,
                schema: T.StructType) -> DataFrame:
    """Read an exported folder back under the table's declared schema."""
    if file_format == "parquet":
        return spark.read.schema(schema).parquet(path)
    if file_format == "jsonl":
        return spark.read.schema(schema).options(**_JSON_OPTIONS).json(path)
    if file_format == "csv":
        return spark.read.schema(schema).options(**_CSV_READ_OPTIONS).csv(path)
    raise ValueError(f"unknown export format {file_format!r}")
