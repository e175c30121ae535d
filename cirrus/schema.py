"""Column names and types shared by the weather operators."""

from __future__ import annotations

# The six numeric measures that are filled with medians and summarised.
MEASURES = (
    "temperature_c",
    "apparent_temperature_c",
    "humidity",
    "wind_speed_kmh",
    "visibility_km",
    "pressure_millibars",
)

# Measures averaged per day and per month.
DAILY_MEANS = ("temperature_c", "humidity", "wind_speed_kmh")
MONTHLY_MEANS = (
    "temperature_c",
    "apparent_temperature_c",
    "humidity",
    "visibility_km",
    "pressure_millibars",
)

# Columns of a raw reading, in stored order.
OBSERVATION_COLUMNS = (
    "obs_id",
    "station_code",
    "formatted_date",
    "summary",
    "precip_type",
    "temperature_c",
    "apparent_temperature_c",
    "humidity",
    "wind_speed_kmh",
    "wind_bearing_deg",
    "visibility_km",
    "pressure_millibars",
    "daily_summary",
    "source_file",
    "received_at",
)

# The standard projection of a raw reading.
STANDARD_COLUMNS = (
    "obs_id",
    "station_code",
    "formatted_date",
    "precip_type",
    *MEASURES,
)

STANDARD_SCHEMA = "obs_id bigint, station_code string, formatted_date string, precip_type string, " + ", ".join(
    f"{measure} double" for measure in MEASURES
)

# Columns taken from the day's first reading, in daily-table order.
DAILY_FIRST_COLUMNS = ("precip_type", *MEASURES, "wind_strength")

DAILY_COLUMNS = (
    "station_code",
    "formatted_date",
    *DAILY_FIRST_COLUMNS,
    "avg_temperature_c",
    "avg_humidity",
    "avg_wind_speed_kmh",
)

DAILY_SCHEMA = (
    "station_code string, formatted_date date, precip_type string, temperature_c double, "
    "apparent_temperature_c double, humidity double, wind_speed_kmh double, "
    "visibility_km double, pressure_millibars double, wind_strength string, "
    "avg_temperature_c double, avg_humidity double, avg_wind_speed_kmh double"
)

MONTHLY_LABEL_SCHEMA = (
    "station_code string, month string, avg_temperature_c double, "
    "avg_apparent_temperature_c double, avg_humidity double, avg_visibility_km double, "
    "avg_pressure_millibars double, mode_precip_type string"
)

# Header of a delivered CSV member and the column each field becomes, in order.
CSV_HEADER = (
    "Formatted Date",
    "Summary",
    "Precip Type",
    "Temperature (C)",
    "Apparent Temperature (C)",
    "Humidity",
    "Wind Speed (km/h)",
    "Wind Bearing (degrees)",
    "Visibility (km)",
    "Pressure (millibars)",
    "Daily Summary",
)
CSV_COLUMNS = (
    "formatted_date",
    "summary",
    "precip_type",
    "temperature_c",
    "apparent_temperature_c",
    "humidity",
    "wind_speed_kmh",
    "wind_bearing_deg",
    "visibility_km",
    "pressure_millibars",
    "daily_summary",
)
CSV_NUMERIC = (
    "temperature_c",
    "apparent_temperature_c",
    "humidity",
    "wind_speed_kmh",
    "wind_bearing_deg",
    "visibility_km",
    "pressure_millibars",
)

# Texts that mean "missing" in a CSV field, as a default pandas CSV read treats them.
NULL_TOKENS = (
    "",
    "null",
    "NULL",
    "None",
    "NA",
    "<NA>",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
