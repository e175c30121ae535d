"""Climate reports over corrected readings: yearly indices, regular hourly series, one series
for the whole network and a comparison of each station with those around it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cirrus.functions.text import nan_to_null
from cirrus.models.forecast import forecast_next_day
from cirrus.operators.enrich import registration_as_of
from cirrus.operators.levels import month_levels
from cirrus.operators.places import EARTH_KM, pairs_within
from cirrus.operators.series import hourly_series
from cirrus.plans import sqlparts as q
from cirrus.plans.readings import CURRENT_READINGS_SQL, current_readings
from cirrus.plans.summaries import STORED_DAILY_MEANS_SQL, stored_daily_means, stored_monthly_means
from cirrus.schema import MEASURES
from cirrus.sources.tables import read_table

#: Ranges outside which a value is a sensor fault.
PLAUSIBLE = {"temperature_c": (-80.0, 80.0), "humidity": (0.0, 1.0)}
NEIGHBOUR_KM = 150.0


def _plausible(measure: str) -> Column:
    value = nan_to_null(measure)
    low, high = PLAUSIBLE.get(measure, (None, None))
    return value if low is None else F.when(value.between(low, high), value)


def annual_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC year: days with readings, frost, ice and summer days, tropical
    nights and the longest run of frost days on consecutive dates.

    Repeated and corrected readings count once and sensor faults are left out. A date without
    a reading ends a run, and so does the end of the year.
    """
    t = _plausible("temperature_c")
    used = current_readings(spark, data_dir).where(F.col("observed_at").isNotNull() & t.isNotNull())
    days = used.groupBy("station_code", F.to_date("observed_at").alias("day")).agg(
        F.min("temperature_c").alias("low"), F.max("temperature_c").alias("high")
    )
    days = days.withColumns({"year": F.year("day"), "frost": F.col("low") < 0})
    # Day number less frost days so far: constant along a run of frost days, larger after it.
    so_far = F.count_if("frost").over(Window.partitionBy("station_code", "year").orderBy("day"))
    spells = days.withColumn("spell", F.dayofyear("day") - so_far).groupBy("station_code", "year", "frost", "spell").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("high") < 0).alias("ice_days"),
        F.count_if(F.col("high") > 25).alias("summer_days"),
        F.count_if(F.col("low") > 20).alias("tropical_nights"),
    )
    frost_days = F.when(F.col("frost"), F.col("days")).otherwise(0)
    return spells.groupBy("station_code", "year").agg(
        F.sum("days").alias("days"),
        F.sum(frost_days).alias("frost_days"),
        F.sum("ice_days").alias("ice_days"),
        F.sum("summer_days").alias("summer_days"),
        F.sum("tropical_nights").alias("tropical_nights"),
        F.max(frost_days).alias("longest_frost_spell"),
    )


ANNUAL_CLIMATE_INDICES_SQL = f"""
WITH days AS (
  SELECT station_code, CAST(observed_at AS DATE) AS day, min(temperature_c) AS low, max(temperature_c) AS high
  FROM ({CURRENT_READINGS_SQL}) WHERE observed_at IS NOT NULL AND temperature_c BETWEEN -80 AND 80 GROUP BY ALL
), spells AS (
  SELECT station_code, year, count(*) AS length FROM (
    SELECT station_code, year(day) AS year, day - CAST(row_number() OVER (PARTITION BY station_code, year(day) ORDER BY day) AS INTEGER) AS start
    FROM days WHERE low < 0)
  GROUP BY station_code, year, start
)
SELECT days.station_code, CAST(year(day) AS INTEGER) AS year, count(*) AS days, count(*) FILTER (WHERE low < 0) AS frost_days,
       count(*) FILTER (WHERE high < 0) AS ice_days, count(*) FILTER (WHERE high > 25) AS summer_days,
       count(*) FILTER (WHERE low > 20) AS tropical_nights, coalesce(any_value(longest), 0) AS longest_frost_spell
FROM days LEFT JOIN (SELECT station_code, year, max(length) AS longest FROM spells GROUP BY station_code, year) l
  ON l.station_code = days.station_code AND l.year = year(day)
GROUP BY days.station_code, year(day)"""


def hourly_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's measures at every full UTC hour between its first and last reading.

    Values between two readings at most three hours apart lie on the straight line between
    them; longer gaps stay empty. Sensor faults count as missing.
    """
    timed = current_readings(spark, data_dir).where(F.col("observed_at").isNotNull())
    values = timed.select("station_code", "observed_at", *[_plausible(m).alias(m) for m in MEASURES])
    return hourly_series(values, "observed_at", MEASURES, "station_code")


_AT_HOUR = """CASE WHEN t0 = observed_hour THEN v0
  WHEN t1 - t0 <= INTERVAL 3 HOUR THEN v0 + (v1 - v0) * (epoch_us(observed_hour) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)) END"""
HOURLY_STATION_SERIES_SQL = f"""
WITH readings AS (
  SELECT station_code, observed_at, {", ".join(
      f"CASE WHEN {m} BETWEEN {PLAUSIBLE[m][0]} AND {PLAUSIBLE[m][1]} THEN {m} END AS {m}" if m in PLAUSIBLE
      else f"{q.nan(m)} AS {m}" for m in MEASURES)}
  FROM ({CURRENT_READINGS_SQL}) WHERE observed_at IS NOT NULL
), spans AS (SELECT station_code, min(observed_at) AS lo, max(observed_at) AS hi FROM readings GROUP BY 1),
hours AS (
  SELECT station_code, unnest(generate_series(date_trunc('hour', lo + INTERVAL 3599999999 MICROSECOND), hi, INTERVAL 1 HOUR)) AS observed_hour
  FROM spans
), points AS (UNPIVOT readings ON {", ".join(MEASURES)} INTO NAME measure VALUE v),
wanted AS (SELECT * FROM hours CROSS JOIN (SELECT unnest({list(MEASURES)}) AS measure)),
earlier AS (
  SELECT w.*, p.observed_at AS t0, p.v AS v0 FROM wanted w ASOF LEFT JOIN points p
  ON w.station_code = p.station_code AND w.measure = p.measure AND w.observed_hour >= p.observed_at
), both_sides AS (
  SELECT w.*, p.observed_at AS t1, p.v AS v1 FROM earlier w ASOF LEFT JOIN points p
  ON w.station_code = p.station_code AND w.measure = p.measure AND w.observed_hour <= p.observed_at
)
SELECT station_code, observed_hour,
       {", ".join(f"round(max({_AT_HOUR}) FILTER (WHERE measure = '{m}'), 6) AS {m}" for m in MEASURES)}
FROM both_sides GROUP BY station_code, observed_hour"""


def network_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One monthly temperature series for all stations that does not jump when some join or leave.

    See :func:`cirrus.operators.levels.month_levels`; stations without a month in common with
    others, directly or through further stations, form a series of their own.
    """
    months = stored_monthly_means(spark, data_dir).where(F.col("avg_temperature_c").isNotNull())
    return month_levels(months.select("station_code", "year", "month", F.col("avg_temperature_c").alias("temperature_c")))


def next_day_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's mean temperature expected for the next day, from 2015 on."""
    return forecast_next_day(stored_daily_means(spark, data_dir).where(F.col("avg_temperature_c").isNotNull()))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's daily mean temperature against the median of the stations within 150 km.

    A sensor that drifts within the plausible range shows as a growing difference. Stations
    are compared from the position registered for the day; days of stations without a
    registration are left out. A day without neighbours has a count of 0 and no difference.
    """
    means = stored_daily_means(spark, data_dir).where(F.col("avg_temperature_c").isNotNull())
    means = means.select("station_code", "formatted_date", "avg_temperature_c")
    placed = registration_as_of(means, read_table(spark, data_dir, "stations"), attributes=("station_id", "latitude", "longitude"))
    placed = placed.where("latitude IS NOT NULL AND longitude IS NOT NULL")
    around = pairs_within(placed, "station_code", NEIGHBOUR_KM, median_of="avg_temperature_c", on=["formatted_date"])
    return around.select(
        "station_code",
        "formatted_date",
        "avg_temperature_c",
        F.col("near").alias("neighbours"),
        F.col("near_median").alias("neighbour_temperature_c"),
        F.round(F.col("avg_temperature_c") - F.col("near_median"), 6).alias("difference_c"),
    )


NEIGHBOUR_TEMPERATURE_CHECK_SQL = f"""
WITH means AS (SELECT * FROM ({STORED_DAILY_MEANS_SQL}) WHERE avg_temperature_c IS NOT NULL),
registered AS (SELECT {q.STATION} AS station_code, station_id, latitude, longitude, valid_from FROM stations),
placed AS (
  SELECT station_code, formatted_date, avg_temperature_c, latitude, longitude FROM means JOIN registered USING (station_code)
  QUALIFY row_number() OVER (
    PARTITION BY station_code, formatted_date
    ORDER BY valid_from <= formatted_date DESC, CASE WHEN valid_from <= formatted_date THEN valid_from END DESC,
             CASE WHEN valid_from <= formatted_date THEN station_id END DESC, valid_from, station_id) = 1
), compared AS (
  SELECT a.station_code, a.formatted_date, any_value(a.avg_temperature_c) AS avg_temperature_c,
         count(b.station_code) AS neighbours, median(b.avg_temperature_c) AS neighbour_temperature_c
  FROM placed a LEFT JOIN placed b ON a.formatted_date = b.formatted_date AND a.station_code <> b.station_code
    AND 2 * {EARTH_KM} * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= {NEIGHBOUR_KM}
  GROUP BY a.station_code, a.formatted_date
)
SELECT *, round(avg_temperature_c - neighbour_temperature_c, 6) AS difference_c FROM compared"""
