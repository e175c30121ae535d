"""Folders of committed versions: atomic replace and append without deleting anything.

A dataset lives in ``<root>/v<seq>-<kind>-<token>-<attempt>/``.  Spark's file committer writes
``_SUCCESS`` into a folder only after every file of the job is in place, so a folder
without it — a write that was stopped — is simply never read, and since each attempt has a
folder of its own, it does not stand in the way when the write is repeated.  The current content is
the latest committed ``base`` plus every committed ``delta`` after it.  Replacing
writes a new base, appending writes a delta; earlier versions stay for readers that
are still using them.  One writer per dataset is assumed.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^v(\d{10})-(base|delta)-([0-9a-f]+)(?:-[0-9a-f]+)?$")


@dataclass(frozen=True)
class Version:
    seq: int
    kind: str
    path: str


class VersionedFolder:
    """A dataset stored as committed versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", options: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _listing(self) -> list[tuple[int, str, str, bool]]:
        jvm, fs, root = self._fs()
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            m = _NAME.match(name)
            if not m or not status.isDirectory():
                continue
            committed = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(m.group(1)), m.group(2), status.getPath().toString(), committed))
        return sorted(out)

    def committed(self) -> list[Version]:
        return [Version(s, k, p) for s, k, p, ok in self._listing() if ok]

    def current(self) -> list[Version]:
        """The versions that make up the current content (latest base, later deltas)."""
        versions = self.committed()
        bases = [i for i, v in enumerate(versions) if v.kind == "base"]
        start = bases[-1] if bases else 0
        return versions[start:]

    def exists(self) -> bool:
        return bool(self.committed())

    def read(self, schema=None) -> DataFrame | None:
        """The current content, or None when nothing was committed yet."""
        paths = [v.path for v in self.current()]
        if not paths:
            return None
        reader = self.spark.read.format(self.fmt).options(**self.options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(paths)

    def _next(self, kind: str, token: str | None = None) -> str:
        versions = self.committed()
        seq = (versions[-1].seq + 1) if versions else 1
        attempt = uuid.uuid4().hex[:12]
        return f"{self.root}/v{seq:010d}-{kind}-{f'{token}-{attempt}' if token else attempt}"

    def has_token(self, token: str) -> bool:
        """True when a committed version was written with ``token`` (e.g. a batch id)."""
        return any(_NAME.match(v.path.rstrip("/").rsplit("/", 1)[-1])[3] == token for v in self.committed())

    def write(self, df: DataFrame, kind: str = "base", token: str | None = None) -> str:
        """Commit ``df`` as a new version (``base`` replaces, ``delta`` appends).

        ``token`` (hexadecimal) names the version, so a replayed write can be detected.
        """
        if kind not in ("base", "delta"):
            raise ValueError(kind)
        path = self._next(kind, token)
        df.write.mode("errorifexists").format(self.fmt).options(**self.options).save(path)
        return path

    def replace(self, df: DataFrame) -> str:
        return self.write(df, "base")

    def append(self, df: DataFrame) -> str:
        return self.write(df, "delta")
