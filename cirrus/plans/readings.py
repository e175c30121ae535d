"""Reading-level plans: parsing, projections, missing values, fills and ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.functions.calendar import month_label, utc_day
from cirrus.functions.text import nan_to_null, null_token, station_key
from cirrus.functions.timestamps import parse_utc, parse_utc_strict
from cirrus.functions.wind import wind_strength
from cirrus.operators import weather
from cirrus.operators.cleaning import distinct_rows, fill_missing, select_columns
from cirrus.operators.ordering import number_rows, top_k
from cirrus.plans import sqlparts as q
from cirrus.schema import MEASURES, STANDARD_COLUMNS
from cirrus.sources.tables import read_table


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's stored time text and its UTC wall-clock parse (null if unparseable)."""
    return _obs(spark, data_dir).select("obs_id", "formatted_date", parse_utc("formatted_date").alias("observed_at"))


READING_TIMES_SQL = f"SELECT obs_id, formatted_date, {q.OBSERVED} AS observed_at FROM observations"


def reading_times_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``reading_times``, but any non-null text that does not parse raises.

    The check runs before the result is returned, so a bad table yields an error and
    no rows.
    """
    df = _obs(spark, data_dir).select(
        "obs_id", "formatted_date", parse_utc_strict("formatted_date").alias("observed_at")
    )
    df.agg(F.count("observed_at")).collect()
    return df


def reading_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC day, year, month and ``YYYY-MM`` label of every timed reading."""
    t = _obs(spark, data_dir).select("obs_id", parse_utc("formatted_date").alias("t")).where(F.col("t").isNotNull())
    return t.select(
        "obs_id",
        utc_day("t").alias("day"),
        F.year("t").alias("year"),
        F.month("t").alias("month"),
        month_label(F.year("t"), F.month("t")).alias("month_label"),
    )


READING_CALENDAR_FIELDS_SQL = f"""
SELECT obs_id, CAST(t AS DATE) AS day, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       strftime(t, '%Y-%m') AS month_label
FROM (SELECT obs_id, {q.OBSERVED} AS t FROM observations) WHERE t IS NOT NULL"""


def wind_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's stored wind speed (NaN as null) and its strength class."""
    speed = nan_to_null("wind_speed_kmh")
    return _obs(spark, data_dir).select("obs_id", speed.alias("wind_speed_kmh"), wind_strength(speed).alias("wind_strength"))


WIND_CLASSES_SQL = f"""
SELECT obs_id, wind_speed_kmh,
       CASE WHEN wind_speed_kmh IS NULL THEN NULL ELSE {q.WIND_SQL} END AS wind_strength
FROM (SELECT obs_id, {q.nan('wind_speed_kmh')} AS wind_speed_kmh FROM observations)"""


def standard_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard columns of raw readings in a fixed order, values as stored."""
    return select_columns(_obs(spark, data_dir), STANDARD_COLUMNS)


STANDARD_COLUMNS_SQL = f"SELECT {', '.join(STANDARD_COLUMNS)} FROM observations"


def precip_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The precipitation type with exactly the text ``null`` turned into null."""
    return _obs(spark, data_dir).select("obs_id", null_token("precip_type").alias("precip_type"))


PRECIP_NULL_TOKENS_SQL = f"SELECT obs_id, {q.PRECIP} AS precip_type FROM observations"


def table_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six measures with missing values filled by the whole table's exact medians."""
    df = _obs(spark, data_dir).select("obs_id", *[nan_to_null(m).alias(m) for m in MEASURES])
    return fill_missing(df, MEASURES, (), ())


TABLE_MEDIAN_FILL_SQL = f"""
WITH k AS (SELECT obs_id, 1 AS g, {q.MEASURES_SQL} FROM observations),
m AS ({q.medians_sql('k', 'g')})
SELECT obs_id, {", ".join(f"coalesce(k.{c}, m.{c}) AS {c}" for c in MEASURES)} FROM k LEFT JOIN m USING (g)"""


def table_mode_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The precipitation type with missing values filled by the whole table's mode."""
    df = _obs(spark, data_dir).select("obs_id", null_token("precip_type").alias("precip_type"))
    return fill_missing(df, (), ["precip_type"], ())


TABLE_MODE_FILL_SQL = f"""
WITH k AS (SELECT obs_id, 1 AS g, {q.PRECIP} AS precip_type FROM observations),
m AS ({q.mode_sql('k', 'g')})
SELECT obs_id, coalesce(k.precip_type, m.precip_type) AS precip_type FROM k LEFT JOIN m USING (g)"""


def timed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose time parses, with the stored station code and the UTC time."""
    df = _obs(spark, data_dir).select("obs_id", "station_code", parse_utc("formatted_date").alias("observed_at"))
    return df.where(F.col("observed_at").isNotNull())


TIMED_READINGS_SQL = f"""
SELECT * FROM (SELECT obs_id, station_code, {q.OBSERVED} AS observed_at FROM observations)
WHERE observed_at IS NOT NULL"""


def distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with rows equal in every column kept once."""
    return distinct_rows(_obs(spark, data_dir))


DISTINCT_OBSERVATIONS_SQL = "SELECT DISTINCT * FROM observations"


def cleaned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings: UTC times, station median and mode fills, wind labels."""
    return weather.clean_readings(_obs(spark, data_dir))


CLEANED_READINGS_SQL = f"WITH {q.cleaned_sql()}\nSELECT * FROM cleaned"


def readings_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading numbered 1, 2, ... within its station by time, untimed rows last."""
    df = _obs(spark, data_dir).select(
        station_key("station_code").alias("station_code"),
        "obs_id",
        parse_utc("formatted_date").alias("observed_at"),
    )
    numbered = number_rows(
        df, ["station_code"], [F.col("observed_at").asc_nulls_last(), F.col("obs_id").asc()], "position"
    )
    return numbered.select("station_code", "position", "obs_id", "observed_at")


READINGS_IN_TIME_ORDER_SQL = f"""
SELECT station_code, row_number() OVER (PARTITION BY station_code ORDER BY observed_at NULLS LAST, obs_id) AS position,
       obs_id, observed_at
FROM (SELECT {q.STATION} AS station_code, obs_id, {q.OBSERVED} AS observed_at FROM observations)"""


def earliest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five earliest timed readings of each station, ranked 1 to 5."""
    df = _obs(spark, data_dir).select(
        station_key("station_code").alias("station_code"),
        "obs_id",
        parse_utc("formatted_date").alias("observed_at"),
        "temperature_c",
    ).where(F.col("observed_at").isNotNull())
    ranked = top_k(df, ["station_code"], [F.col("observed_at"), F.col("obs_id")], 5, "rank")
    return ranked.select("station_code", F.col("rank").cast("int").alias("rank"), "obs_id", "observed_at", "temperature_c")


EARLIEST_READINGS_SQL = f"""
SELECT station_code, CAST(rank AS INTEGER) AS rank, obs_id, observed_at, temperature_c FROM (
  SELECT station_code, obs_id, observed_at, temperature_c,
         row_number() OVER (PARTITION BY station_code ORDER BY observed_at, obs_id) AS rank
  FROM (SELECT {q.STATION} AS station_code, obs_id, {q.OBSERVED} AS observed_at, temperature_c FROM observations)
  WHERE observed_at IS NOT NULL) WHERE rank <= 5"""


def current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with later corrections applied: per station and instant the record received last.

    ``superseded`` counts the records it replaces. Of records received at the same time the
    one with the greatest id is current; its missing values are not taken from older ones.
    Repeated deliveries of a record count once. A record without a usable time replaces none
    and is replaced by none. One aggregate does it: only the best record so far travels on
    from each task, so an instant corrected very often needs no more memory than others.
    """
    keyed = _obs(spark, data_dir).withColumns(
        {"station_code": station_key("station_code"), "observed_at": parse_utc("formatted_date")}
    )
    untimed = F.when(F.col("observed_at").isNull(), F.col("obs_id")).alias("_untimed")
    values = ["precip_type", *MEASURES]
    last = F.max(F.struct("received_at", "obs_id", *values)).alias("_last")
    records = F.count_distinct("obs_id").alias("_records")
    current = keyed.groupBy("station_code", "observed_at", untimed).agg(last, records)
    return current.select(
        "_last.obs_id", "station_code", "observed_at", *[f"_last.{c}" for c in values], "_last.received_at",
        (F.col("_records") - 1).alias("superseded"),
    )


CURRENT_READINGS_SQL = f"""
WITH records AS (
  SELECT DISTINCT obs_id, {q.STATION} AS station_code, {q.OBSERVED} AS observed_at, precip_type, {", ".join(MEASURES)}, received_at
  FROM observations
), ranked AS (
  SELECT *, row_number() OVER versions AS position,
         count(*) OVER (PARTITION BY station_code, observed_at, CASE WHEN observed_at IS NULL THEN obs_id END) - 1 AS superseded
  FROM records
  WINDOW versions AS (PARTITION BY station_code, observed_at, CASE WHEN observed_at IS NULL THEN obs_id END
                      ORDER BY received_at DESC, obs_id DESC)
)
SELECT * EXCLUDE (position) FROM ranked WHERE position = 1"""
