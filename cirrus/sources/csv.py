"""Headered CSV files read without declared types.

Fields are read as text, the usual missing-value tokens become null, and each column's
type is inferred from one aggregate over the whole input: a column whose values all
cast to integers is ``bigint``, else one whose values all cast to numbers is
``double``, else ``string``.  Reading by header name, then casting, avoids binding
columns by position and silently nulling bad numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.operators.cleaning import rename_columns
from cirrus.schema import CSV_COLUMNS, CSV_HEADER, CSV_NUMERIC, NULL_TOKENS

READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    """All fields of the headered CSV files at ``path`` as text.

    A file whose fields may hold line breaks has to be read by one task. Such a field leaves a
    line with an odd number of quotes; without any, large files are read by many tasks. Lines
    of spaces alone count as records only in files that are read whole.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    whole = (quotes % 2 == 1) | line.rlike(r"^[\x00-\x20]+$")
    broken = not spark.read.text(path).where(whole).isEmpty()
    return spark.read.options(**READ_OPTIONS | {"multiLine": str(broken).lower()}).csv(path)


def null_tokens(df: DataFrame, tokens=NULL_TOKENS, but: tuple[str, ...] = ()) -> DataFrame:
    """Every text column, those in ``but`` aside, with the missing-value tokens turned into null."""
    nulls = {c: F.when(F.col(c).isin(*tokens), F.lit(None).cast("string")).otherwise(F.col(c)) for c in df.columns}
    return df.select(*[F.col(c) if c in but else value.alias(c) for c, value in nulls.items()])


#: Text that is a number. A cast alone would also take codes such as ``12D``.
NUMBER = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))\s*$"


def infer_types(df: DataFrame) -> dict[str, str]:
    """``bigint``, ``double`` or ``string`` per text column, from one aggregate."""
    # One field a row: checks of all columns side by side make code that Java is slow to run.
    fields = df.select(F.posexplode(F.array(*[F.col(c) for c in df.columns])).alias("at", "field"))
    field = F.col("field")
    # A failed cast is slow, so text that is plainly no integer isn't cast.
    whole = ~field.rlike(r"[.:A-Za-z]") & field.try_cast("bigint").isNotNull()
    kind = F.when(whole, 0).when(field.rlike(NUMBER), 1).otherwise(2)
    worst = fields.where(field.isNotNull()).groupBy("at").agg(F.max(kind).alias("kind")).collect()
    kinds = {row["at"]: row["kind"] for row in worst}
    return {c: ("bigint", "double", "string")[kinds.get(at, 0)] for at, c in enumerate(df.columns)}


def read_csv_inferred(spark: SparkSession, path: str, tokens=NULL_TOKENS) -> DataFrame:
    """Headered CSV files at ``path`` with tokens as null and inferred column types."""
    text = null_tokens(_read_text(spark, path), tokens)
    types = infer_types(text)
    return text.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])


def _as_readings(text: DataFrame) -> DataFrame:
    """Delivered headers renamed to the readings' columns and the measures as doubles."""
    renamed = rename_columns(text, dict(zip(CSV_HEADER, CSV_COLUMNS)))
    return renamed.withColumns({c: F.col(c).try_cast("double") for c in CSV_NUMERIC if c in renamed.columns})


def read_weather_csv(spark: SparkSession, path: str, station_code: str) -> DataFrame:
    """Readings from headered weather CSV files (``Formatted Date``, ``Precip Type``,
    ``Temperature (C)``, ...) as the cleaning job expects them.

    Columns are renamed by header name (absent ones are skipped, unknown ones pass
    through), the missing-value tokens become null and the measures become doubles.
    Such files carry no station, so ``station_code`` names the series they belong to.
    """
    text = null_tokens(_read_text(spark, path))
    return _as_readings(text).withColumn("station_code", F.lit(station_code))


def read_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """Readings from weather CSV files that also have the columns obs_id and station_code.

    The missing-value tokens stay as they are in station_code. Fields hold no line breaks, so
    large files are read by many tasks.
    """
    text = spark.read.options(**READ_OPTIONS | {"multiLine": "false"}).csv(path)
    return _as_readings(null_tokens(text, but=("station_code",)).withColumn("obs_id", F.col("obs_id").cast("bigint")))
