"""One list of the folders that make up several tables, so that a load of all of them is one commit.

Each commit writes the whole list as a new version with a single file.  Readers take the
latest version, so they see every table before a load or every table after it.  The list also
names the runs that were committed: a run started again under its name after a stop knows
whether its load is already there.  One writer per manifest is assumed.
"""

from __future__ import annotations

import time
from dataclasses import astuple, dataclass

from pyspark.sql import SparkSession

from cirrus.sinks.versions import VersionedFolder

SCHEMA = "version bigint, kind string, name string, part string, load string, path string, top_id bigint, latest string"


@dataclass(frozen=True)
class Folder:
    """A folder of rows that belong to one partition, written by one load.

    ``top_id`` and ``latest`` are the highest id and load time of that whole load.
    """

    part: str
    load: str
    path: str
    top_id: int | None
    latest: str | None


class Manifest:
    """The current folders of each table, and the runs that wrote them, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, root)

    def _rows(self) -> list:
        df = self.versions.read(SCHEMA)
        return [] if df is None else df.collect()

    def folders(self, name: str) -> list[Folder] | None:
        """The folders of table ``name``, or None if it was never committed."""
        rows = [r for r in self._rows() if r["name"] == name and r["kind"] != "run"]
        return [Folder(*r[3:]) for r in rows if r["kind"] == "folder"] if rows else None

    def has_run(self, run: str) -> bool:
        """True if the run's load was committed."""
        return any(r["kind"] == "run" and r["name"] == run for r in self._rows())

    def commit(self, tables: dict[str, list[Folder]], run: str | None = None) -> None:
        """Make ``tables`` (name to folders) current, all at once; other tables stay as they are."""
        rows = self._rows()
        version = max([time.time_ns() // 1000, *(r["version"] + 1 for r in rows)])
        kept = [tuple(r)[1:] for r in rows if r["kind"] == "run" or r["name"] not in tables]
        for name, folders in tables.items():
            kept.append(("table", name, *[None] * 5))
            kept += [("folder", name, *astuple(folder)) for folder in folders]
        if run is not None:
            kept.append(("run", run, *[None] * 5))
        self.versions.replace(self.spark.createDataFrame([(version, *row) for row in kept], SCHEMA).coalesce(1))

    def current_sql(self, name: str) -> str:
        """SQL for the (load, partition) pairs of table ``name`` at the time the query runs."""
        versions = f"parquet.`{self.versions.root}/v*`"
        return (
            f"SELECT load, part FROM {versions} WHERE kind = 'folder' AND name = '{name}' "
            f"AND version = (SELECT max(version) FROM {versions})"
        )
