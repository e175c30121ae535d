"""Audit reports over raw readings: orphans, conflicts, duplicates, coverage, lateness,
imputation and the station-enriched daily table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cirrus.functions.text import nan_to_null, station_key
from cirrus.functions.timestamps import parse_utc, seconds_between
from cirrus.operators import weather
from cirrus.operators.enrich import registration_as_of
from cirrus.plans import sqlparts as q
from cirrus.schema import DAILY_COLUMNS, MEASURES
from cirrus.sources.tables import read_table


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def orphan_station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading codes that no registration knows, with row counts and arrival span."""
    obs = _obs(spark, data_dir).select(station_key("station_code").alias("station_code"), "received_at")
    per_code = obs.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("received_at").cast("timestamp_ntz").alias("first_received"),
        F.max("received_at").cast("timestamp_ntz").alias("last_received"),
    )
    known = read_table(spark, data_dir, "stations").select(station_key("station_code").alias("station_code"))
    return per_code.join(known, "station_code", "left_anti")


ORPHAN_STATION_CODES_SQL = f"""
SELECT {q.STATION} AS station_code, count(*) AS readings, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM observations WHERE {q.STATION} NOT IN (SELECT {q.STATION} FROM stations) GROUP BY 1"""


def conflicting_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station instants reported by two or more source records, with temperature spread.

    Rows are dealt out by instant before they are grouped: as nearly every row is a group of
    its own, grouping them in each input task first would only fill its memory.
    """
    obs = _obs(spark, data_dir).select(
        station_key("station_code").alias("station_code"),
        parse_utc("formatted_date").alias("observed_at"),
        "obs_id",
        nan_to_null("temperature_c").alias("t"),
    ).where(F.col("observed_at").isNotNull())
    dealt = obs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "station_code", "observed_at")
    per_record = dealt.groupBy("station_code", "observed_at", "obs_id").agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    out = per_record.groupBy("station_code", "observed_at").agg(
        F.count(F.lit(1)).alias("records"), F.min("lo").alias("min_temperature_c"), F.max("hi").alias("max_temperature_c")
    )
    return out.where(F.col("records") >= 2)


CONFLICTING_INSTANTS_SQL = f"""
SELECT station_code, observed_at, count(DISTINCT obs_id) AS records, min(temperature_c) AS min_temperature_c,
       max(temperature_c) AS max_temperature_c
FROM ({q.KEYED}) WHERE observed_at IS NOT NULL GROUP BY ALL HAVING count(DISTINCT obs_id) >= 2"""


def delivery_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: rows, distinct rows, repeated rows and distinct source records.

    Three aggregates, each over the previous one's output: rows are counted per distinct
    row (map-side combined), then per (station, record), then per station.
    """
    obs = _obs(spark, data_dir)
    per_row = obs.groupBy(*obs.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_record = per_row.groupBy(station_key("station_code").alias("station_code"), "obs_id").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    out = per_record.groupBy("station_code").agg(
        F.sum("_rows").alias("rows"), F.sum("_distinct").alias("distinct_rows"), F.count(F.lit(1)).alias("distinct_obs_ids")
    )
    return out.select(
        "station_code", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "distinct_obs_ids",
    )


DELIVERY_DUPLICATES_SQL = f"""
WITH r AS (SELECT station_code, count(*) AS rows FROM (SELECT {q.STATION} AS station_code FROM observations) GROUP BY 1),
u AS (SELECT {q.STATION} AS station_code, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM observations) GROUP BY 1),
o AS (SELECT {q.STATION} AS station_code, count(DISTINCT obs_id) AS distinct_obs_ids FROM observations GROUP BY 1)
SELECT r.station_code, r.rows, u.distinct_rows, r.rows - u.distinct_rows AS repeated_rows, o.distinct_obs_ids
FROM r JOIN u USING (station_code) JOIN o USING (station_code)"""


def station_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: first and last UTC day, calendar span, days with and without readings."""
    timed = weather.keyed_readings(_obs(spark, data_dir), ()).where(F.col("observed_at").isNotNull())
    per_day = timed.groupBy("station_code", F.to_date("observed_at").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    out = per_day.groupBy("station_code").agg(
        F.min("d").alias("first_day"),
        F.max("d").alias("last_day"),
        F.count(F.lit(1)).alias("days_with_readings"),
        F.sum("n").alias("timed_readings"),
    )
    calendar_days = (F.datediff("last_day", "first_day") + 1).cast("bigint")
    return out.select(
        "station_code", "first_day", "last_day", calendar_days.alias("calendar_days"), "days_with_readings",
        (calendar_days - F.col("days_with_readings")).alias("missing_days"), "timed_readings",
    )


STATION_DAY_COVERAGE_SQL = f"""
SELECT station_code, min(d) AS first_day, max(d) AS last_day, CAST(max(d) - min(d) + 1 AS BIGINT) AS calendar_days,
       count(DISTINCT d) AS days_with_readings, CAST(max(d) - min(d) + 1 AS BIGINT) - count(DISTINCT d) AS missing_days,
       count(*) AS timed_readings
FROM (SELECT station_code, CAST(observed_at AS DATE) AS d FROM ({q.KEYED}) WHERE observed_at IS NOT NULL)
GROUP BY 1"""


def late_arrivals(spark: SparkSession, data_dir: str, threshold_hours: int = 24) -> DataFrame:
    """Per station: timed readings, those arriving more than ``threshold_hours`` after
    they were taken, and the longest delay in whole seconds."""
    timed = weather.keyed_readings(_obs(spark, data_dir), ()).where(F.col("observed_at").isNotNull())
    delay = seconds_between(F.col("observed_at"), F.col("received_at").cast("timestamp_ntz"))
    return timed.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("timed_readings"),
        F.count_if(delay > F.lit(threshold_hours * 3600)).alias("late_readings"),
        F.max(delay).cast("bigint").alias("max_delay_seconds"),
    )


LATE_ARRIVALS_SQL = f"""
SELECT station_code, count(*) AS timed_readings,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(observed_at) > 86400000000) AS late_readings,
       CAST(trunc(max(epoch_us(received_at) - epoch_us(observed_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM ({q.KEYED}) WHERE observed_at IS NOT NULL GROUP BY 1"""


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and column: missing rows and the value the cleaning fills in."""
    normalised = weather.entry_normalised(_obs(spark, data_dir))
    missing = normalised.groupBy("station_code").agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in ("precip_type", *MEASURES)]
    )
    fills = weather.station_fills(normalised)
    m_long = missing.unpivot(["station_code"], ["precip_type", *MEASURES], "column_name", "missing_rows")
    f_num = fills.unpivot(["station_code"], list(MEASURES), "column_name", "fill_number")
    f_txt = fills.select("station_code", F.lit("precip_type").alias("column_name"), F.col("precip_type").alias("fill_text"))
    out = m_long.join(f_num, ["station_code", "column_name"], "left").join(f_txt, ["station_code", "column_name"], "left")
    return out.select("station_code", "column_name", F.col("missing_rows").cast("bigint"), "fill_number", "fill_text")


IMPUTATION_AUDIT_SQL = f"""
WITH {q.cleaned_sql()},
miss AS (UNPIVOT (SELECT station_code,
           {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in ("precip_type", *MEASURES))}
         FROM n GROUP BY 1) ON {", ".join(("precip_type", *MEASURES))} INTO NAME column_name VALUE missing_rows),
fnum AS (UNPIVOT med ON {", ".join(MEASURES)} INTO NAME column_name VALUE fill_number)
SELECT miss.station_code, miss.column_name, CAST(miss.missing_rows AS BIGINT) AS missing_rows, fnum.fill_number,
       CASE WHEN miss.column_name = 'precip_type' THEN mo.precip_type END AS fill_text
FROM miss LEFT JOIN fnum USING (station_code, column_name) LEFT JOIN mo USING (station_code)"""


def daily_weather_with_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily table with the registration in force on each day: id, name, position."""
    daily = weather.daily_table(weather.clean_readings(_obs(spark, data_dir)))
    return registration_as_of(daily, read_table(spark, data_dir, "stations"))


DAILY_WEATHER_WITH_STATION_SQL = f"""
WITH {q.cleaned_sql()}, d AS ({q.daily_sql()}),
s AS (SELECT {q.STATION} AS station_code, station_id, station_name, latitude, longitude, elevation_m, valid_from
      FROM stations),
c AS (SELECT d.*, s.station_id, s.station_name, s.latitude, s.longitude, s.elevation_m,
             row_number() OVER (PARTITION BY d.station_code, d.formatted_date
               ORDER BY (s.valid_from <= CAST(d.formatted_date AS TIMESTAMP)) DESC NULLS LAST,
                        CASE WHEN s.valid_from <= CAST(d.formatted_date AS TIMESTAMP) THEN s.valid_from END DESC,
                        CASE WHEN s.valid_from <= CAST(d.formatted_date AS TIMESTAMP) THEN s.station_id END DESC,
                        s.valid_from, s.station_id) AS r
      FROM d LEFT JOIN s USING (station_code))
SELECT * EXCLUDE (r) FROM c WHERE r = 1"""


def pressure_zero_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, each run of consecutive UTC days whose stored pressures are all zero.

    A day qualifies when it has at least one stored pressure and every one of them is 0,
    the sign of a sensor reporting zeros instead of values.  Runs are found by the
    gaps-and-islands rule (day number minus rank within the station); the window sees one
    row per station-day, so its size is bounded by the calendar, not by the readings.
    """
    keyed = weather.keyed_readings(_obs(spark, data_dir), ("pressure_millibars",))
    p = F.col("pressure_millibars")
    per_day = keyed.where(F.col("observed_at").isNotNull()).groupBy(
        "station_code", F.to_date("observed_at").alias("formatted_date")
    ).agg(F.count(F.lit(1)).alias("readings"), F.count(p).alias("_present"), F.count_if(p == 0.0).alias("_zeros"))
    zero_days = per_day.where((F.col("_present") > 0) & (F.col("_zeros") == F.col("_present")))
    rank = F.row_number().over(Window.partitionBy("station_code").orderBy("formatted_date"))
    islands = zero_days.withColumn("_island", F.datediff("formatted_date", F.lit("1970-01-01").cast("date")) - rank)
    return islands.groupBy("station_code", "_island").agg(
        F.min("formatted_date").alias("first_day"),
        F.max("formatted_date").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.sum("readings").alias("readings"),
    ).drop("_island")


PRESSURE_ZERO_STRETCHES_SQL = f"""
WITH d AS (SELECT station_code, CAST(observed_at AS DATE) AS day, count(*) AS readings,
                  count(pressure_millibars) AS present, count(*) FILTER (WHERE pressure_millibars = 0) AS zeros
           FROM ({q.KEYED}) WHERE observed_at IS NOT NULL GROUP BY 1, 2),
z AS (SELECT *, (day - DATE '1970-01-01') - row_number() OVER (PARTITION BY station_code ORDER BY day) AS island
      FROM d WHERE present > 0 AND zeros = present)
SELECT station_code, min(day) AS first_day, max(day) AS last_day, count(*) AS days, sum(readings) AS readings
FROM z GROUP BY station_code, island"""


def humidity_percent_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station that reported humidity above 1 (a percentage instead of a fraction):
    how many timed readings did, and the first and last UTC day they occurred."""
    keyed = weather.keyed_readings(_obs(spark, data_dir), ("humidity",))
    high = keyed.where((F.col("humidity") > 1.0) & F.col("observed_at").isNotNull())
    return high.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("percent_readings"),
        F.min(F.to_date("observed_at")).alias("first_day"),
        F.max(F.to_date("observed_at")).alias("last_day"),
        F.countDistinct(F.to_date("observed_at")).alias("days"),
    )


HUMIDITY_PERCENT_SCALE_SQL = f"""
SELECT station_code, count(*) AS percent_readings, min(CAST(observed_at AS DATE)) AS first_day,
       max(CAST(observed_at AS DATE)) AS last_day, count(DISTINCT CAST(observed_at AS DATE)) AS days
FROM ({q.KEYED}) WHERE humidity > 1 AND observed_at IS NOT NULL GROUP BY 1"""


def station_registration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station registration with the period it was in force.

    Codes are trimmed and upper-cased; registrations of a code are ordered by valid_from
    then station_id.  ``valid_to`` is the next registration's valid_from (null for the
    latest); ``moved`` and ``renamed`` say whether the position or the trimmed,
    case-folded name differ from the previous registration (null for the first).
    """
    regs = read_table(spark, data_dir, "stations").select(
        "station_id",
        station_key("station_code").alias("station_code"),
        "station_name",
        "latitude",
        "longitude",
        F.col("valid_from").cast("timestamp_ntz").alias("valid_from"),
    )
    w = Window.partitionBy("station_code").orderBy("valid_from", "station_id")
    prev_lat, prev_lon = F.lag("latitude").over(w), F.lag("longitude").over(w)
    prev_name = F.lag(F.lower(F.trim("station_name"))).over(w)
    return regs.select(
        "station_code",
        F.row_number().over(w).alias("registration"),
        "station_id",
        "station_name",
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        F.when(prev_lat.isNotNull(), (prev_lat != F.col("latitude")) | (prev_lon != F.col("longitude"))).alias("moved"),
        F.when(prev_name.isNotNull(), prev_name != F.lower(F.trim("station_name"))).alias("renamed"),
    )


STATION_REGISTRATION_HISTORY_SQL = f"""
SELECT station_code, CAST(row_number() OVER w AS INTEGER) AS registration, station_id, station_name, valid_from,
       lead(valid_from) OVER w AS valid_to,
       CASE WHEN lag(latitude) OVER w IS NOT NULL
            THEN lag(latitude) OVER w <> latitude OR lag(longitude) OVER w <> longitude END AS moved,
       CASE WHEN lag(lower(trim(station_name))) OVER w IS NOT NULL
            THEN lag(lower(trim(station_name))) OVER w <> lower(trim(station_name)) END AS renamed
FROM (SELECT station_id, {q.STATION} AS station_code, station_name, latitude, longitude, valid_from FROM stations)
WINDOW w AS (PARTITION BY station_code ORDER BY valid_from, station_id)"""


#: Largest difference between two numbers that count as equal.
ROUNDING = 0.000001


def loaded_daily_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the loaded daily table lacks, holds without readings, or holds with other values.

    One row per station and day of either side: ``missing`` days are only in the readings,
    ``unsupported`` ones only in the table, ``changed`` ones differ in ``changed_columns``.
    Of several loaded rows the one loaded last is compared. Both sides meet in one aggregate.
    """
    keys, columns = ["station_code", "formatted_date"], DAILY_COLUMNS[2:]
    expected, loaded = weather.daily_table(weather.clean_readings(_obs(spark, data_dir))), read_table(spark, data_dir, "loaded_daily")
    numbers = {name for name, kind in expected.dtypes if kind == "double"}
    values = F.struct(*[nan_to_null(c).alias(c) if c in numbers else F.col(c) for c in columns])
    rows = expected.select(*keys, values.alias("expected")).unionByName(
        loaded.select(*keys, F.struct("loaded_at", "id", values.alias("row")).alias("loaded")), allowMissingColumns=True
    )
    both = rows.groupBy(*keys).agg(
        F.max("expected").alias("expected"), F.max("loaded").alias("loaded"), F.count("loaded").alias("loaded_rows")
    )

    def differs(c: str) -> Column:
        now, then = F.col(f"expected.{c}"), F.col(f"loaded.row.{c}")
        close = F.coalesce(F.abs(now - then) <= ROUNDING, F.lit(False)) if c in numbers else F.lit(False)
        return ~(now.eqNullSafe(then) | close)

    in_both = F.col("expected").isNotNull() & F.col("loaded").isNotNull()
    changed = F.array_compact(F.array(*[F.when(in_both & differs(c), F.lit(c)) for c in columns]))
    status = (
        F.when(F.col("loaded").isNull(), "missing").when(F.col("expected").isNull(), "unsupported")
        .when(F.size(changed) > 0, "changed").otherwise("same")
    )
    return both.select(*keys, "loaded_rows", status.alias("status"), changed.alias("changed_columns"))


def _differs_sql(column: str) -> str:
    if column in ("precip_type", "wind_strength"):
        return f"e.{column} IS DISTINCT FROM l.{column}"
    return f"coalesce(abs(e.{column} - {q.nan(f'l.{column}')}) > {ROUNDING}, e.{column} IS DISTINCT FROM {q.nan(f'l.{column}')})"


LOADED_DAILY_AUDIT_SQL = f"""
WITH {q.cleaned_sql()}, e AS (SELECT *, true AS found FROM ({q.daily_sql()})),
l AS (
  SELECT *, count(*) OVER (PARTITION BY station_code, formatted_date) AS n FROM loaded_daily
  QUALIFY row_number() OVER (PARTITION BY station_code, formatted_date ORDER BY loaded_at DESC, id DESC) = 1
), compared AS (
  SELECT station_code, formatted_date, coalesce(l.n, 0) AS loaded_rows, e.found AS expected,
         list_filter([{", ".join(f"CASE WHEN {_differs_sql(c)} THEN '{c}' END" for c in DAILY_COLUMNS[2:])}], lambda x: x IS NOT NULL) AS names
  FROM e FULL JOIN l USING (station_code, formatted_date)
)
SELECT station_code, formatted_date, loaded_rows,
       CASE WHEN loaded_rows = 0 THEN 'missing' WHEN expected IS NULL THEN 'unsupported'
            WHEN len(names) > 0 THEN 'changed' ELSE 'same' END AS status,
       CASE WHEN loaded_rows > 0 AND expected THEN names ELSE [] END AS changed_columns
FROM compared"""
