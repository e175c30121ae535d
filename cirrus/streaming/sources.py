"""Streaming sources: readings landing as Parquet files and archives landing as zips.

Files are taken oldest first (by modification time), a bounded part of them per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OBSERVATION_SCHEMA = (
    "obs_id bigint, station_code string, formatted_date string, summary string, precip_type string, "
    "temperature_c double, apparent_temperature_c double, humidity double, wind_speed_kmh double, "
    "wind_bearing_deg double, visibility_km double, pressure_millibars double, daily_summary string, "
    "source_file string, received_at timestamp_ntz"
)

#: Files keep their old time when moved into a landing folder. Spark skips files that are a
#: week older than the newest one seen unless told otherwise; a late delivery must land.
MAX_FILE_AGE = "36500d"

#: Bytes of files read in one micro-batch. Each batch has a fixed cost, as it commits every
#: partition of the state, so many small files are taken together.
BATCH_BYTES = 256 * 1024**2


def _limit(files_per_batch: int | None) -> tuple[str, int]:
    return ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)


def observation_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw readings from Parquet files dropped into ``folder`` (searched recursively).

    A micro-batch takes ``files_per_batch`` files, or by default files of ``BATCH_BYTES`` in all.
    """
    return (
        spark.readStream.schema(OBSERVATION_SCHEMA)
        .option(*_limit(files_per_batch))
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(folder)
    )


def archive_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Zip deliveries dropped into ``folder``: archive_name, landed_at, content.

    Micro-batches are cut as in :func:`observation_stream`.
    """
    raw = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", "*.zip")
        .option("maxFileAge", MAX_FILE_AGE)
        .option(*_limit(files_per_batch))
        .load(folder)
    )
    return raw.select(
        F.element_at(F.split("path", "/"), -1).alias("archive_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        "content",
    )
