"""Headered CSV folders that read back to the same values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cirrus.sinks.versions import VersionedFolder

# Writer and reader options: a header line, missing values as empty fields, ISO dates
# and times, quotes escaped by doubling as CSV readers expect, and surrounding spaces
# kept (Spark's writer trims them by default, which would change text values).
CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def csv_export(spark: SparkSession, folder: str) -> VersionedFolder:
    """A CSV export folder; each write replaces what readers of the folder see."""
    return VersionedFolder(spark, folder, "csv", CSV_OPTIONS)


def write_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a headered CSV version of ``folder``, replacing the earlier export.

    Doubles are written by Spark's shortest round-trip formatting, so they read back equal.
    """
    return csv_export(df.sparkSession, folder).replace(df)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """The current export of ``folder`` read with ``schema``."""
    s = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    df = csv_export(spark, folder).read(s)
    if df is None:
        raise FileNotFoundError(f"no committed export at {folder}")
    return df
