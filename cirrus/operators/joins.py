"""Joining small derived tables (statistics, registrations) onto large ones."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cirrus.runtime import run_folder

#: Parts that each key's rows are dealt to when a side is too large to broadcast.
SALTS = 32


def broadcast_limit(df: DataFrame) -> int:
    """The session's broadcast threshold in bytes; negative when broadcasts are off."""
    conf = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", conf.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def _row_bytes(df: DataFrame) -> Column:
    """Size of all rows: 8 bytes a field and the length of every value as text, arrays included."""
    text = F.octet_length(F.to_json(F.struct("*")))
    return F.coalesce(F.sum(text + 8 * len(df.columns) + 16), F.lit(0))


def measured_bytes(df: DataFrame) -> int:
    """Size of all rows in memory, roughly."""
    return df.agg(_row_bytes(df)).first()[0]


def written(df: DataFrame, name: str, **measures: Column) -> tuple[DataFrame, dict]:
    """``df`` written once to the shared folder and read back, with aggregates taken on the way."""
    spark, seen = df.sparkSession, Observation()
    folder = run_folder(spark, name)
    df.observe(seen, *[measure.alias(key) for key, measure in measures.items()]).write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder), seen.get


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "left",
    max_bytes: int | None = None,
) -> DataFrame:
    """Join ``small`` onto ``big`` (left or inner), broadcasting it only when its measured size allows.

    ``small`` is written once to the shared folder, which cuts its lineage, and measured
    while it is written; it must stay under ``max_bytes`` (the session's broadcast threshold
    by default; a negative one turns broadcasts off). Beyond that both sides are shuffled by
    the keys and a salt, with ``small`` repeated for each salt, so a key with many rows is
    spread over tasks, and what follows the join gets a shuffle of its own. Null keys match
    each other. With no join keys ``small`` must hold at most one row and is cross-joined.
    """
    small, seen = written(small, "joined", rows=F.count(F.lit(1)), size=_row_bytes(small))
    if not on:
        if seen["rows"] > 1:
            raise ValueError(f"a keyless join needs at most one row, got {seen['rows']}")
        return big.crossJoin(F.broadcast(small))
    names = {key: f"_on_{key}" for key in on}
    small = small.withColumnsRenamed(names)
    limit = max_bytes if max_bytes is not None else broadcast_limit(big)
    same = [F.col(key).eqNullSafe(F.col(name)) for key, name in names.items()]
    if seen["size"] <= limit:
        return big.join(F.broadcast(small), same, how).drop(*names.values())
    salted = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(SALTS)).cast("int"))
    repeated = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(repeated, [*same, F.col("_salt") == F.col("_part")], how).drop("_salt", "_part", *names.values())
