"""Jobs over delivered zip archives: listing, ingest, line quarantine, incremental
ingest and the whole clean-summarise-load job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.functions.text import station_key
from cirrus.plans.jobs import run_weather_job
from cirrus.runtime import run_folder
from cirrus.schema import CSV_COLUMNS
from cirrus.sinks.versions import VersionedFolder
from cirrus.sources.archives import archive_lines, archive_members, line_problems, line_reasons, typed_readings
from cirrus.sources.tables import read_table

LANDED_SCHEMA = (
    "archive_name string, member string, line bigint, station_code string, formatted_date string, "
    "summary string, precip_type string, temperature_c double, apparent_temperature_c double, humidity double, "
    "wind_speed_kmh double, wind_bearing_deg double, visibility_km double, pressure_millibars double, "
    "daily_summary string, observed_at timestamp_ntz"
)
TIEBREAK = ("archive_name", "member", "line")


def scan_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member of every archive with its size and, for CSV members, its data lines."""
    return archive_members(read_table(spark, data_dir, "archives"))


def land(spark: SparkSession, archives: DataFrame, landed: VersionedFolder) -> DataFrame:
    """Unpack and type ``archives`` and commit their readings as one append to ``landed``.

    The same append holds one row without a member per archive, which records that it was
    ingested even if it had no data lines.
    """
    readings = typed_readings(archive_lines(archives))
    landed.append(readings.unionByName(archives.select("archive_name"), allowMissingColumns=True))
    return landed.read(LANDED_SCHEMA).where("member is not null")


def archive_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """All archives unpacked, parsed by header and typed; the landed table read back."""
    root = root or run_folder(spark, "archive_ingest")
    return land(spark, read_table(spark, data_dir, "archives"), VersionedFolder(spark, f"{root}/landed"))


def archive_line_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Data lines that cannot form a full reading, one row per line and reason.

    The problems go to a side table and the other lines are landed; the side table is
    returned.  The lines are unpacked once and staged, and both outputs read the stage.
    """
    root = root or run_folder(spark, "archive_line_quarantine")
    staged = VersionedFolder(spark, f"{root}/stages/lines")
    staged.replace(archive_lines(read_table(spark, data_dir, "archives")))
    lines = staged.read()
    side = VersionedFolder(spark, f"{root}/quarantine")
    side.replace(line_problems(lines))
    good = lines.where(F.size(line_reasons()) == 0)
    VersionedFolder(spark, f"{root}/landed").append(typed_readings(good))
    return side.read()


def ingest_new_archives(spark: SparkSession, archives: DataFrame, landed: VersionedFolder) -> DataFrame:
    """Land only archives whose names are not in ``landed`` yet; returns the landed table.

    The names of ingested archives are committed together with their rows: a run stopped before its commit leaves no trace,
    and the next run ingests those archives again, once.
    """
    current = landed.read(LANDED_SCHEMA)
    if current is not None:
        done = current.where("member is null").select("archive_name")
        archives = archives.join(done, "archive_name", "left_anti")
    return land(spark, archives, landed)


def readings_from_landed(landed: DataFrame) -> DataFrame:
    """Landed archive lines as raw readings for the cleaning job (station key applied)."""
    return landed.select(
        *TIEBREAK,
        station_key("station_code").alias("station_code"),
        *CSV_COLUMNS,
    )


def archive_to_targets(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The whole job from archives: unpack, read, clean, summarise, validate and append.

    Archive, member and line order readings with equal times.  A failed check ends the
    job with an error that names it, before any write; otherwise the daily target is returned.
    """
    root = root or run_folder(spark, "archive_to_targets")
    landed = archive_ingest(spark, data_dir, root)
    readings = readings_from_landed(landed)
    return run_weather_job(spark, readings, root, tiebreak=TIEBREAK).targets.daily.read()
