"""Per-station daily and monthly statistics of stored and cleaned readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cirrus.functions.calendar import month_label
from cirrus.operators import weather
from cirrus.operators.stats import exact_medians, modes
from cirrus.operators.summaries import calendar_days, daily_first_values, daily_means, fill_calendar, monthly_summary
from cirrus.plans import sqlparts as q
from cirrus.schema import DAILY_MEANS, MEASURES, MONTHLY_MEANS
from cirrus.sources.tables import read_table


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.keyed_readings(read_table(spark, data_dir, "observations"))


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed(spark, data_dir).where(F.col("observed_at").isNotNull())


def _cleaned(spark: SparkSession, data_dir: str, dedup: bool = False) -> DataFrame:
    return weather.clean_readings(read_table(spark, data_dir, "observations"), dedup=dedup, columns=weather.SUMMARISED)


def stored_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC day: reading count and means of stored values, nothing filled."""
    return daily_means(_keyed(spark, data_dir), "observed_at", DAILY_MEANS, ["station_code"])


STORED_DAILY_MEANS_SQL = f"""
SELECT station_code, CAST(observed_at AS DATE) AS formatted_date, count(*) AS readings,
       avg(temperature_c) AS avg_temperature_c, avg(humidity) AS avg_humidity,
       avg(wind_speed_kmh) AS avg_wind_speed_kmh
FROM ({q.KEYED}) WHERE observed_at IS NOT NULL GROUP BY ALL"""


def stored_daily_first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC day: each column's earliest non-missing stored value."""
    return daily_first_values(
        _keyed(spark, data_dir), "observed_at", ["precip_type", *MEASURES], ["station_code"], ["obs_id"]
    )


STORED_DAILY_FIRST_VALUES_SQL = f"""
SELECT station_code, CAST(observed_at AS DATE) AS formatted_date,
       {", ".join(f"first({c} ORDER BY observed_at, obs_id) FILTER (WHERE {c} IS NOT NULL) AS {c}"
                  for c in ("precip_type", *MEASURES))}
FROM ({q.KEYED}) WHERE observed_at IS NOT NULL GROUP BY ALL"""


def stored_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC month: reading count and means of five stored measures."""
    return monthly_summary(
        _keyed(spark, data_dir), "observed_at", MONTHLY_MEANS, None, ["station_code"], "parts", with_count=True
    )


STORED_MONTHLY_MEANS_SQL = f"""
SELECT station_code, CAST(year(observed_at) AS INTEGER) AS year, CAST(month(observed_at) AS INTEGER) AS month,
       count(*) AS readings, {", ".join(f"avg({c}) AS avg_{c}" for c in MONTHLY_MEANS)}
FROM ({q.KEYED}) WHERE observed_at IS NOT NULL GROUP BY ALL"""


def stored_monthly_precip_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC month: the most frequent stored precipitation type and its count."""
    timed = _timed(spark, data_dir).select(
        "station_code", F.year("observed_at").alias("year"), F.month("observed_at").alias("month"), "precip_type"
    )
    out = modes(timed, "precip_type", ["station_code", "year", "month"])
    return out.select(
        "station_code", "year", "month", F.col("precip_type").alias("mode_precip_type"), "mode_count"
    )


STORED_MONTHLY_PRECIP_MODE_SQL = f"""
WITH t AS (SELECT station_code, CAST(year(observed_at) AS INTEGER) AS year,
                  CAST(month(observed_at) AS INTEGER) AS month, precip_type
           FROM ({q.KEYED}) WHERE observed_at IS NOT NULL),
m AS ({q.mode_sql('t', 'station_code, year, month')})
SELECT g.station_code, g.year, g.month, m.precip_type AS mode_precip_type, coalesce(m.mode_count, 0) AS mode_count
FROM (SELECT DISTINCT station_code, year, month FROM t) g LEFT JOIN m USING (station_code, year, month)"""


def station_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: exact median of each measure over all rows, the fill values."""
    keyed = _keyed(spark, data_dir)
    return exact_medians(keyed, MEASURES, ["station_code"]).select("station_code", *MEASURES)


STATION_MEDIANS_SQL = f"""
WITH k AS ({q.KEYED}),
m AS ({q.medians_sql('k')})
SELECT s.station_code, {", ".join(f"m.{c}" for c in MEASURES)}
FROM (SELECT DISTINCT station_code FROM k) s LEFT JOIN m USING (station_code)"""


def station_precip_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: the most frequent precipitation type over all rows and its count."""
    return modes(_keyed(spark, data_dir), "precip_type", ["station_code"])


STATION_PRECIP_MODE_SQL = f"""
WITH k AS ({q.KEYED}), m AS ({q.mode_sql('k', 'station_code')})
SELECT s.station_code, m.precip_type, coalesce(m.mode_count, 0) AS mode_count
FROM (SELECT DISTINCT station_code FROM k) s LEFT JOIN m USING (station_code)"""


def station_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: every UTC date from its first to its last reading with the day's count."""
    counts = daily_means(_keyed(spark, data_dir), "observed_at", [], ["station_code"])
    days = calendar_days(counts, ["station_code"])
    return days.join(counts, ["station_code", "formatted_date"], "left").select(
        "station_code", "formatted_date", F.coalesce("readings", F.lit(0).cast("bigint")).alias("readings")
    )


STATION_CALENDAR_SQL = f"""
WITH t AS (SELECT station_code, CAST(observed_at AS DATE) AS d FROM ({q.KEYED}) WHERE observed_at IS NOT NULL),
c AS (SELECT station_code, d, count(*) AS readings FROM t GROUP BY ALL),
s AS (SELECT station_code, min(d) AS lo, max(d) AS hi FROM t GROUP BY ALL),
cal AS (SELECT station_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM s)
SELECT cal.station_code, cal.d AS formatted_date, coalesce(c.readings, 0) AS readings
FROM cal LEFT JOIN c USING (station_code, d)"""


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily table of cleaned readings: first value per column and three means."""
    return weather.daily_table(_cleaned(spark, data_dir))


DAILY_WEATHER_SQL = f"WITH {q.cleaned_sql()}\n{q.daily_sql()}"


def daily_weather_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily table computed after dropping rows delivered more than once."""
    return weather.daily_table(_cleaned(spark, data_dir, dedup=True))


DAILY_WEATHER_DEDUP_SQL = (
    f"WITH {q.cleaned_sql('(SELECT DISTINCT * FROM observations)')}\n{q.daily_sql()}"
)


def daily_weather_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily table with an all-null row for each empty day inside a station's span."""
    return fill_calendar(weather.daily_table(_cleaned(spark, data_dir)), ["station_code"])


def monthly_weather_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly table with a ``YYYY-MM`` label and ``avg_`` means."""
    return weather.monthly_table(_cleaned(spark, data_dir), "label")


def monthly_weather_bare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly table with integer year and month and means under the measures' names."""
    return weather.monthly_table(_cleaned(spark, data_dir), "bare")


def monthly_weather_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly table with integer year and month and ``avg_`` means."""
    return weather.monthly_table(_cleaned(spark, data_dir), "parts")


def monthly_weather_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly table (integer parts) after dropping rows delivered more than once."""
    return weather.monthly_table(_cleaned(spark, data_dir, dedup=True), "parts")


_MONTHLY_MEANS_OUT = ("avg_temperature_c", "avg_apparent_temperature_c", "avg_humidity",
                      "avg_visibility_km", "avg_pressure_millibars")
MONTHLY_WEATHER_PARTS_SQL = f"WITH {q.cleaned_sql()}\n{q.monthly_sql()}"
MONTHLY_WEATHER_LABEL_SQL = f"""WITH {q.cleaned_sql()}
SELECT station_code, printf('%d-%02d', year, month) AS month, {", ".join(_MONTHLY_MEANS_OUT)}, mode_precip_type
FROM ({q.monthly_sql()})"""
MONTHLY_WEATHER_BARE_SQL = f"""WITH {q.cleaned_sql()}
SELECT station_code, year, month, {", ".join(f"{a} AS {a[4:]}" for a in _MONTHLY_MEANS_OUT)}, mode_precip_type
FROM ({q.monthly_sql()})"""
MONTHLY_WEATHER_DEDUP_SQL = f"WITH {q.cleaned_sql('(SELECT DISTINCT * FROM observations)')}\n{q.monthly_sql()}"


def wind_class_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, UTC month and wind strength class: the number of cleaned timed readings."""
    cleaned = _cleaned(spark, data_dir).where(F.col("formatted_date").isNotNull())
    return cleaned.groupBy(
        "station_code",
        month_label(F.year("formatted_date"), F.month("formatted_date")).alias("month"),
        "wind_strength",
    ).agg(F.count(F.lit(1)).alias("readings"))


WIND_CLASS_MONTHLY_COUNTS_SQL = f"""WITH {q.cleaned_sql()}
SELECT station_code, strftime(formatted_date, '%Y-%m') AS month, wind_strength, count(*) AS readings
FROM cleaned WHERE formatted_date IS NOT NULL GROUP BY ALL"""




DAILY_WEATHER_GAP_FILLED_SQL = f"""WITH {q.cleaned_sql()}, d AS ({q.daily_sql()}),
s AS (SELECT station_code, min(formatted_date) AS lo, max(formatted_date) AS hi FROM d GROUP BY 1),
cal AS (SELECT station_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS formatted_date FROM s)
SELECT cal.station_code, cal.formatted_date, d.* EXCLUDE (station_code, formatted_date)
FROM cal LEFT JOIN d USING (station_code, formatted_date)"""


DAILY_WEATHER_GAP_FILLED_DEDUP_SQL = f"""WITH {q.cleaned_sql('(SELECT DISTINCT * FROM observations)')},
d AS ({q.daily_sql()}),
s AS (SELECT station_code, min(formatted_date) AS lo, max(formatted_date) AS hi FROM d GROUP BY 1),
cal AS (SELECT station_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS formatted_date FROM s)
SELECT cal.station_code, cal.formatted_date, d.* EXCLUDE (station_code, formatted_date)
FROM cal LEFT JOIN d USING (station_code, formatted_date)"""


def daily_temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC day: lowest and highest plausible stored temperature.

    Readings outside [-80, 80] degrees are sensor faults; they are left out of the
    extremes and counted in ``fault_readings``.  Null and NaN are skipped.
    """
    t = F.col("temperature_c")
    plausible = F.when((t >= -80.0) & (t <= 80.0), t)
    return _timed(spark, data_dir).groupBy("station_code", F.to_date("observed_at").alias("formatted_date")).agg(
        F.count(plausible).alias("readings"),
        F.min(plausible).alias("min_temperature_c"),
        F.max(plausible).alias("max_temperature_c"),
        F.count_if((t < -80.0) | (t > 80.0)).alias("fault_readings"),
    )


DAILY_TEMPERATURE_EXTREMES_SQL = f"""
SELECT station_code, CAST(observed_at AS DATE) AS formatted_date,
       count(*) FILTER (WHERE temperature_c BETWEEN -80 AND 80) AS readings,
       min(temperature_c) FILTER (WHERE temperature_c BETWEEN -80 AND 80) AS min_temperature_c,
       max(temperature_c) FILTER (WHERE temperature_c BETWEEN -80 AND 80) AS max_temperature_c,
       count(*) FILTER (WHERE temperature_c < -80 OR temperature_c > 80) AS fault_readings
FROM ({q.KEYED}) WHERE observed_at IS NOT NULL GROUP BY ALL"""


def monthly_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's mean temperature lies from the station's usual value for that calendar month.

    The usual value is the mean over all years that have one, each year counting the same.
    ``years`` is their number; a calendar month with a single year has an anomaly of 0.
    """
    months = monthly_weather_bare(spark, data_dir).select("station_code", "year", "month", "temperature_c")
    years = Window.partitionBy("station_code", "month")  # one row a year
    normal = F.avg("temperature_c").over(years)
    return months.select(
        "*",
        normal.alias("normal_temperature_c"),
        F.count("temperature_c").over(years).alias("years"),
        F.round(F.col("temperature_c") - normal, 6).alias("anomaly_c"),
    )


MONTHLY_TEMPERATURE_ANOMALIES_SQL = f"""
WITH months AS ({MONTHLY_WEATHER_BARE_SQL}),
normals AS (
  SELECT station_code, month, avg(temperature_c) AS normal_temperature_c, count(temperature_c) AS years
  FROM months GROUP BY station_code, month
)
SELECT station_code, year, month, temperature_c, normal_temperature_c, years,
       round(temperature_c - normal_temperature_c, 6) AS anomaly_c
FROM months JOIN normals USING (station_code, month)"""
