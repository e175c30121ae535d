"""Forecast of a station's mean temperature for the next day.

A linear model over the last seven days and the season, fitted by Spark on all stations
together. It learns only from days before ``LEARNED_UNTIL``, so later readings change no
forecast but those of the days after them.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: First day that no model has seen.
LEARNED_UNTIL = "2015-01-01"
PAST_DAYS = 7


def next_day_features(daily: DataFrame) -> DataFrame:
    """Per station and day: the last week's temperatures, the season, and the next day's mean.

    ``daily`` has one row per station and day with a mean temperature. Temperatures beyond
    80 degrees, which only broken sensors give, are cut there. Days without readings get the
    week's mean. ``next_day`` is null where the following day has no mean.
    """
    day = F.unix_date("formatted_date")
    order = Window.partitionBy("station_code").orderBy("_day")  # one row a day

    def on(offset: int):
        return F.max("avg_temperature_c").over(order.rangeBetween(offset, offset))

    t = F.greatest(F.lit(-80.0), F.least(F.lit(80.0), F.col("avg_temperature_c")))
    past = {f"past_{k}": on(-k) for k in range(1, PAST_DAYS)}
    rows = daily.withColumns({"_day": day, "avg_temperature_c": t})
    rows = rows.withColumns({**past, "week": F.avg("avg_temperature_c").over(order.rangeBetween(1 - PAST_DAYS, 0)), "next_day": on(1)})
    date = F.date_add("formatted_date", 1)
    season = F.dayofyear(date) * (2 * math.pi / 365.25)
    return rows.select(
        "station_code",
        date.alias("forecast_date"),
        F.col("avg_temperature_c").alias("today"),
        *[F.coalesce(name, "week").alias(name) for name in past],
        "week",
        *[wave(season * turns).alias(f"{name}_{turns}") for turns in (1, 2) for name, wave in (("sin", F.sin), ("cos", F.cos))],
        "next_day",
    )


def forecast_next_day(daily: DataFrame) -> DataFrame:
    """The expected mean temperature of the day after each row of ``daily``, from ``LEARNED_UNTIL`` on.

    Returns station_code, forecast_date and predicted_temperature_c. Without earlier days to
    learn from, the last day's temperature is repeated.
    """
    features = next_day_features(daily)
    known = features.where((F.col("forecast_date") < F.lit(LEARNED_UNTIL)) & F.col("next_day").isNotNull())
    wanted = features.where(F.col("forecast_date") >= F.lit(LEARNED_UNTIL))
    if known.isEmpty():
        return wanted.select("station_code", "forecast_date", F.col("today").alias("predicted_temperature_c"))
    inputs = [c for c in features.columns if c not in ("station_code", "forecast_date", "next_day")]
    # Week and past days depend on each other; a little shrinkage keeps the solution stable.
    line = LinearRegression(labelCol="next_day", predictionCol="predicted_temperature_c", regParam=1e-4, solver="normal")
    model = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"), line]).fit(known)
    return model.transform(wanted).select("station_code", "forecast_date", "predicted_temperature_c")
