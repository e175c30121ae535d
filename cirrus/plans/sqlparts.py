"""Fragments of the reference SQL (DuckDB dialect) that the plans' constants share.

The reference SQL states what a query returns in plain SQL over the same tables; the
test suite runs it in DuckDB and compares it with the Spark result.
"""

from __future__ import annotations

from cirrus.schema import MEASURES

STATION = "upper(trim(station_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"
READING_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3} [+-]\d{4}$"
OBSERVED = (
    f"CASE WHEN regexp_full_match(formatted_date, '{READING_RE}') "
    "THEN timezone('UTC', try_strptime(formatted_date, '%Y-%m-%d %H:%M:%S.%g %z')) END"
)
PRECIP = "CASE WHEN precip_type = 'null' THEN NULL ELSE precip_type END"


def nan(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


MEASURES_SQL = ", ".join(f"{nan(m)} AS {m}" for m in MEASURES)

# Stored readings with key, UTC time, NaN and the null text as nulls; nothing filled.
KEYED = (
    f"SELECT obs_id, {STATION} AS station_code, {OBSERVED} AS observed_at, {PRECIP} AS precip_type, "
    f"{MEASURES_SQL}, wind_bearing_deg, received_at FROM observations"
)


def medians_sql(source: str, keys: str = "station_code") -> str:
    """Exact medians per key (mean of the two middle values) as a wide table."""
    cols = ", ".join(MEASURES)
    wide = ", ".join(f"max(m) FILTER (WHERE measure = '{c}') AS {c}" for c in MEASURES)
    return f"""
SELECT {keys}, {wide} FROM (
  SELECT {keys}, measure,
         (max(v) FILTER (WHERE rn = (cnt + 1) // 2) + max(v) FILTER (WHERE rn = cnt // 2 + 1)) / 2 AS m
  FROM (
    SELECT {keys}, measure, v,
           row_number() OVER (PARTITION BY {keys}, measure ORDER BY v) AS rn,
           count(*) OVER (PARTITION BY {keys}, measure) AS cnt
    FROM (UNPIVOT (SELECT {keys}, {cols} FROM {source}) ON {cols} INTO NAME measure VALUE v)
  ) GROUP BY {keys}, measure
) GROUP BY {keys}"""


def mode_sql(source: str, keys: str, col: str = "precip_type") -> str:
    """Most frequent non-null value per key, ties to the smallest, with its count."""
    return f"""
SELECT {keys}, {col}, cnt AS mode_count FROM (
  SELECT {keys}, {col}, count(*) AS cnt,
         row_number() OVER (PARTITION BY {keys} ORDER BY count(*) DESC, {col}) AS r
  FROM {source} WHERE {col} IS NOT NULL GROUP BY {keys}, {col}
) WHERE r = 1"""


WIND_SQL = """CASE WHEN wind_speed_kmh IS NULL THEN 'Violent Storm'
  WHEN wind_speed_kmh <= 5.4 THEN 'Calm' WHEN wind_speed_kmh <= 11.9 THEN 'Light Air'
  WHEN wind_speed_kmh <= 19.4 THEN 'Light Breeze' WHEN wind_speed_kmh <= 28.4 THEN 'Gentle Breeze'
  WHEN wind_speed_kmh <= 38.5 THEN 'Moderate Breeze' WHEN wind_speed_kmh <= 49.7 THEN 'Fresh Breeze'
  WHEN wind_speed_kmh <= 61.6 THEN 'Strong Breeze' WHEN wind_speed_kmh <= 74.5 THEN 'Near Gale'
  WHEN wind_speed_kmh <= 87.8 THEN 'Gale' WHEN wind_speed_kmh <= 102.2 THEN 'Strong Gale'
  WHEN wind_speed_kmh <= 117.4 THEN 'Storm' ELSE 'Violent Storm' END"""


def cleaned_sql(source: str = "observations") -> str:
    """CTEs ``n`` (normalised), ``med``, ``mo`` and ``cleaned`` over ``source``."""
    def fill(m: str) -> str:
        return f"coalesce(n.{m}, med.{m}) AS {m}"

    return f"""
n AS (
  SELECT obs_id, {STATION} AS station_code, {OBSERVED} AS formatted_date, summary, {PRECIP} AS precip_type,
         {MEASURES_SQL}, wind_bearing_deg, daily_summary, source_file, received_at
  FROM {source}),
med AS ({medians_sql('n')}),
mo AS ({mode_sql('n', 'station_code')}),
filled AS (
  SELECT n.obs_id, n.station_code, n.formatted_date, n.summary,
         coalesce(n.precip_type, mo.precip_type) AS precip_type,
         {fill('temperature_c')}, {fill('apparent_temperature_c')}, {fill('humidity')},
         {fill('wind_speed_kmh')}, n.wind_bearing_deg, {fill('visibility_km')}, {fill('pressure_millibars')},
         n.daily_summary, n.source_file, n.received_at
  FROM n LEFT JOIN med USING (station_code) LEFT JOIN mo USING (station_code)),
cleaned AS (SELECT *, {WIND_SQL} AS wind_strength FROM filled)"""


def daily_sql(cleaned: str = "cleaned") -> str:
    firsts = ", ".join(
        f"first({c} ORDER BY formatted_date, obs_id) FILTER (WHERE {c} IS NOT NULL) AS {c}"
        for c in ("precip_type", *MEASURES, "wind_strength")
    )
    return f"""
SELECT station_code, CAST(formatted_date AS DATE) AS formatted_date, {firsts},
       avg(temperature_c) AS avg_temperature_c, avg(humidity) AS avg_humidity,
       avg(wind_speed_kmh) AS avg_wind_speed_kmh
FROM {cleaned} WHERE formatted_date IS NOT NULL
GROUP BY station_code, CAST(formatted_date AS DATE)"""


def monthly_sql(cleaned: str = "cleaned") -> str:
    """Monthly means and mode per station, year and month (integer parts, avg_ names)."""
    means = ", ".join(f"avg({c}) AS avg_{c}" for c in
                      ("temperature_c", "apparent_temperature_c", "humidity", "visibility_km", "pressure_millibars"))
    return f"""
SELECT a.*, mo.precip_type AS mode_precip_type FROM (
  SELECT station_code, CAST(year(formatted_date) AS INTEGER) AS year, CAST(month(formatted_date) AS INTEGER) AS month,
         {means}
  FROM {cleaned} WHERE formatted_date IS NOT NULL GROUP BY ALL) a
LEFT JOIN ({mode_sql(f"(SELECT station_code, year(formatted_date) AS year, month(formatted_date) AS month, precip_type FROM {cleaned} WHERE formatted_date IS NOT NULL)", "station_code, year, month")}) mo
USING (station_code, year, month)"""
