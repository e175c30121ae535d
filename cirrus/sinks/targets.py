"""Target tables: typed creation, append with running ids, replace and keyed merge.

A target is a :class:`~cirrus.sinks.versions.VersionedFolder` of Parquet, so each load
is one atomic commit: readers see the table before or after a load, never during one,
and a load stopped part way leaves nothing visible.  Re-running a stopped merge
recomputes it from the last committed state and commits it once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cirrus.functions.timestamps import to_utc_wall_clock
from cirrus.operators.joins import written
from cirrus.operators.ordering import number_rows
from cirrus.runtime import checkpoint_root
from cirrus.sinks.manifest import Folder, Manifest
from cirrus.sinks.versions import VersionedFolder


class TargetTable:
    """A typed table at ``path`` with an ``id`` column numbered from 1 across loads."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, id_column: str | None = "id"):
        self.spark = spark
        self.path = path
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self.id_column = id_column
        self.versions = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return self.versions.exists()

    def create_if_absent(self) -> None:
        """Commit an empty, typed table unless one exists."""
        if not self.exists():
            self.versions.replace(self.spark.createDataFrame([], self.schema))

    def read(self) -> DataFrame:
        df = self.versions.read(self.schema)
        if df is None:
            raise FileNotFoundError(f"no committed table at {self.path}")
        return df

    def publish(self, name: str) -> None:
        """Make the committed rows readable in the session's SQL as the view ``name``.

        The view keeps showing what was committed when it was published.
        """
        self.read().createOrReplaceTempView(name)

    def _conform(self, df: DataFrame) -> DataFrame:
        """Columns by name, in the table's order and types; absent ones are an error."""
        missing = [f.name for f in self.schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"rows lack target columns {missing}")
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def _high_water(self, loaded_at: str | None) -> tuple[int, object]:
        aggs = [F.coalesce(F.max(self.id_column), F.lit(0)).alias("m")] if self.id_column else [F.lit(0).alias("m")]
        if loaded_at:
            aggs.append(F.max(loaded_at).alias("t"))
        row = self.read().agg(*aggs).first()
        return int(row["m"]), (row["t"] if loaded_at else None)

    def _run_time(self, latest) -> Column:
        """The load time: now as UTC wall clock, kept later than every earlier load."""
        now = to_utc_wall_clock(F.current_timestamp())
        if latest is None:
            return now
        # The previous load time travels as text: a datetime literal would be read in the
        # session time zone, a text cast to timestamp_ntz is read as written.
        text = latest.isoformat(sep=" ") if hasattr(latest, "isoformat") else str(latest)
        floor = F.timestamp_add("MICROSECOND", F.lit(1), F.lit(text).cast("timestamp_ntz"))
        return F.greatest(now, floor)

    def append_with_ids(self, rows: DataFrame, order: Sequence[str], loaded_at: str | None = None) -> DataFrame:
        """Append ``rows`` numbered after the highest id in ``order``; returns them.

        Keys are not checked against existing rows, so appending twice adds the rows
        twice with ids continuing.
        """
        self.create_if_absent()
        top, latest = self._high_water(loaded_at)
        numbered = number_rows(rows, (), [F.col(c).asc_nulls_last() for c in order], "_k")
        numbered = numbered.withColumn(self.id_column, F.col("_k") + F.lit(top))
        if loaded_at:
            numbered = numbered.withColumn(loaded_at, self._run_time(latest))
        out = self._conform(numbered)
        self.versions.append(out)
        return out

    def append(self, rows: DataFrame) -> None:
        self.create_if_absent()
        self.versions.append(self._conform(rows))

    def replace(self, rows: DataFrame) -> None:
        """Drop the old content and commit ``rows`` as the whole table, atomically."""
        self.versions.replace(self._conform(rows))

    def merge(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str], loaded_at: str | None = None
    ) -> None:
        """Upsert ``rows`` on ``keys`` and commit the merged table as one new version.

        See :meth:`merged` for the rules.
        """
        self.versions.replace(self.merged(rows, keys, order, loaded_at))

    def merged(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str], loaded_at: str | None = None
    ) -> DataFrame:
        """Upsert ``rows`` on ``keys``: update matched keys, insert new ones, keep the rest.

        A matched key keeps its smallest existing id and takes every column from the new
        row; its other rows are dropped.  New keys get ids after the highest one in
        ``order``.  Returns the merged table, computed from the last committed state.
        """
        self.create_if_absent()
        top, latest = self._high_water(loaded_at)
        # The new rows feed three branches; materialise them once (and cut their lineage).
        checkpoint_root(self.spark)
        rows = rows.checkpoint(eager=True)
        return self._merge_rows(self.read(), rows, keys, order, loaded_at, top, latest)

    def _merge_rows(self, current, rows, keys, order, loaded_at, top, latest) -> DataFrame:
        keys = list(keys)
        run_time = self._run_time(latest)
        existing = current.groupBy(*keys).agg(F.min(self.id_column).alias("_id"))
        new_keys = rows.select(*keys).distinct()
        untouched = current.join(new_keys, keys, "left_anti")
        matched = rows.join(existing, keys, "inner").withColumn(self.id_column, F.col("_id"))
        fresh = rows.join(existing, keys, "left_anti")
        fresh = number_rows(fresh, (), [F.col(c).asc_nulls_last() for c in order], "_k")
        fresh = fresh.withColumn(self.id_column, F.col("_k") + F.lit(top))
        if loaded_at:
            matched = matched.withColumn(loaded_at, run_time)
            fresh = fresh.withColumn(loaded_at, run_time)
        return self._conform(untouched).unionByName(self._conform(matched)).unionByName(self._conform(fresh))


class PartitionedTargetTable(TargetTable):
    """A target split into partitions by an expression of its key columns.

    Data files live under ``<path>/parts/_load=<load>/_part=<value>/``; the
    :class:`~cirrus.sinks.manifest.Manifest` says which folders make up the table, and gives
    the next id and load time without scanning it.  A load writes only the partitions it
    touches and then commits a new manifest: readers see the table before or after the load,
    a stopped load leaves unreferenced files, and a merge costs the touched partitions, not
    the whole table.  Tables that share a manifest can be loaded in one commit: compute each
    one's entries with :meth:`appended` or :meth:`rewritten` and commit them together.
    ``partition`` must be a function of the merge keys, so that a key never moves between
    partitions; null is a partition like any other.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema,
        partition: str,
        id_column: str | None = "id",
        manifest: Manifest | None = None,
    ):
        super().__init__(spark, path.rstrip("/"), schema, id_column)
        self.partition = partition
        self.name = self.path.rsplit("/", 1)[-1]
        self.manifest = manifest or Manifest(spark, f"{self.path}/_manifest")

    @property
    def _parts(self) -> str:
        return f"{self.path}/parts"

    def _label(self) -> Column:
        """The partition as a folder name that is never null, empty, a number or a date."""
        return F.coalesce(F.concat(F.lit("v"), F.expr(self.partition).cast("string")), F.lit("n"))

    def exists(self) -> bool:
        return self.manifest.folders(self.name) is not None

    def entries(self) -> list[tuple[str | None, str]]:
        """The committed (partition value, folder) pairs; one row per partition folder."""
        return [(f.part[1:] if f.part != "n" else None, f.path) for f in self._folders()]

    def _folders(self) -> list[Folder]:
        return self.manifest.folders(self.name) or []

    def _high_water(self, loaded_at: str | None) -> tuple[int, object]:
        """Highest id and latest load time, from the manifest alone (no table scan)."""
        ids = [f.top_id for f in self._folders() if f.top_id is not None]
        times = [f.latest for f in self._folders() if f.latest is not None]
        return max(ids, default=0), (max(times, default=None) if loaded_at else None)

    def _read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _keep_schema(self) -> None:
        """Leave an empty file with the columns, so that the published name works before any load."""
        self.spark.createDataFrame([], self.schema).write.parquet(f"{self._parts}/_load=l{uuid.uuid4().hex[:12]}/_part=n")

    def create_if_absent(self) -> None:
        if not self.exists():
            self._keep_schema()
            self.manifest.commit({self.name: []})

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"no committed table at {self.path}")
        return self.rows_of(self._folders())

    def rows_of(self, folders: list[Folder]) -> DataFrame:
        """The rows in ``folders``, committed or not."""
        return self._read_paths([f.path for f in folders])

    def publish(self, name: str) -> None:
        """Make the table readable as ``name`` in the SQL of every session of the catalog.

        The name looks up the manifest at each query, so it follows later loads and never
        shows part of one.
        """
        if not self.exists():
            raise FileNotFoundError(f"no committed table at {self.path}")
        columns = ", ".join(f"`{c}`" for c in self.schema.fieldNames())
        current = self.manifest.current_sql(self.name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{self._parts}` "
            f"WHERE (_load, _part) IN ({current})"
        )

    def write_partitions(self, df: DataFrame) -> list[Folder]:
        """Write ``df`` split by the partition expression; returns the new folders.

        Nothing becomes visible until the folders are committed in a manifest.  The highest id
        and load time are taken on the way.
        """
        load, seen = f"l{uuid.uuid4().hex[:12]}", Observation()
        base = f"{self._parts}/_load={load}"
        tagged = self._conform(df).withColumn("_part", self._label())
        loaded = "loaded_at" if "loaded_at" in self.schema.fieldNames() else None
        top = F.max(self.id_column) if self.id_column else F.lit(None).cast("bigint")
        latest = F.max(loaded).cast("string") if loaded else F.lit(None).cast("string")
        # Adaptive execution gives small partitions to one task together and splits large ones.
        dealt = tagged.hint("rebalance", "_part").observe(seen, F.count(F.lit(1)).alias("rows"), top.alias("top"), latest.alias("latest"))
        dealt.write.partitionBy("_part").parquet(base)
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(base)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = {s.getPath().getName(): s.getPath().toString() for s in fs.listStatus(root) if s.isDirectory()}
        stats = seen.get
        return [
            Folder(unquote(name[len("_part="):]), load, path, stats["top"], stats["latest"])
            for name, path in names.items()
            if name.startswith("_part=")
        ]

    def replaced(self, rows: DataFrame) -> list[Folder]:
        """The table's folders once ``rows`` are its whole content; not yet committed."""
        if not self.exists():
            self._keep_schema()
        return self.write_partitions(rows)

    def numbered(self, rows: DataFrame, order: Sequence[str], loaded_at: str | None = None) -> DataFrame:
        """``rows`` with ids after the highest one, in ``order``, and the time of this load."""
        top, latest = self._high_water(loaded_at)
        numbered = number_rows(rows, (), [F.col(c).asc_nulls_last() for c in order], "_k")
        numbered = numbered.withColumn(self.id_column, F.col("_k") + F.lit(top))
        return self._conform(numbered.withColumn(loaded_at, self._run_time(latest)) if loaded_at else numbered)

    def appended(self, rows: DataFrame) -> list[Folder]:
        """The table's folders once ``rows`` are appended; not yet committed."""
        return self._folders() + self.replaced(rows)

    def rewritten(self, parts: set[str], rows: DataFrame) -> list[Folder]:
        """The table's folders once ``rows`` stand in for the partitions ``parts``; not yet committed."""
        return [f for f in self._folders() if f.part not in parts] + self.write_partitions(rows)

    def replace(self, rows: DataFrame) -> None:
        self.manifest.commit({self.name: self.replaced(rows)})

    def append(self, rows: DataFrame) -> None:
        self.manifest.commit({self.name: self.appended(rows)})

    def append_with_ids(self, rows: DataFrame, order: Sequence[str], loaded_at: str | None = None) -> DataFrame:
        out = self.numbered(rows, order, loaded_at)
        self.append(out)
        return out

    def touched(self, rows: DataFrame) -> tuple[set[str], DataFrame]:
        """The partitions that ``rows`` fall into, and what the table holds in them."""
        parts = {r[0] for r in rows.select(self._label()).distinct().collect()}
        return parts, self._read_paths([f.path for f in self._folders() if f.part in parts])

    def merged_partitions(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str], loaded_at: str | None = None
    ) -> tuple[list[Folder], set[str], DataFrame]:
        """The merge restricted to the partitions ``rows`` touch.

        Returns the current folders, the touched partitions and the merged rows of those
        partitions.
        """
        self.create_if_absent()
        top, latest = self._high_water(loaded_at)
        rows, _ = written(rows, "merging", rows=F.count(F.lit(1)))
        touched, current = self.touched(rows)
        if not self.id_column:
            return self._folders(), touched, self._upserted(current, rows, keys)
        return self._folders(), touched, self._merge_rows(current, rows, keys, order, loaded_at, top, latest)

    def _upserted(self, current: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Rows of a table without ids after a merge: new rows, and old ones whose key has none."""
        new = rows.select(*[F.col(k).alias(f"_new_{k}") for k in keys]).distinct()
        same = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys]
        return self._conform(current.join(new, same, "left_anti")).unionByName(self._conform(rows))

    def merged(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str], loaded_at: str | None = None
    ) -> DataFrame:
        folders, touched, merged = self.merged_partitions(rows, keys, order, loaded_at)
        return self._read_paths([f.path for f in folders if f.part not in touched]).unionByName(merged)

    def merge(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str] = (), loaded_at: str | None = None
    ) -> None:
        """Upsert ``rows``, rewriting only the touched partitions, in one manifest commit."""
        _, touched, merged = self.merged_partitions(rows, keys, order, loaded_at)
        self.manifest.commit({self.name: self.rewritten(touched, merged)})
