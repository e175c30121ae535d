"""Ordering within groups: consecutive positions and top-k, without one task per group.

``number_rows`` gives every row of a group its position 1, 2, ... in a total order.  A
window partitioned by the group would sort a whole group in one task, so a station with
a third of all rows would be one straggler.  Instead the rows are range-partitioned on
(group, order) — Spark samples the keys, so a hot group is split over many partitions —
and sorted inside each partition.  A small aggregate counts rows per (partition, group);
prefix sums over the partitions give each slice its starting position, and each row adds
its offset inside the slice.  The only data that meets in one place is one row per
(partition, group), at most partitions + groups rows.

The tagged rows are checkpointed (written to the shared checkpoint folder) before they
are counted and joined: range bounds are sampled from the input, and an input that
comes out of a shuffle has no fixed row order, so two recomputations could cut the
ranges differently.  The checkpoint fixes one cut and also survives lost executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.runtime import checkpoint_root


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group under ``order``.

    ``order`` holds sort expressions such as ``F.col("t").asc_nulls_last()``; rows equal
    in every ordering column get consecutive positions in an arbitrary order.  With no
    ``keys`` the numbering runs over the whole table.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(k).asc_nulls_last() for k in keys] + list(order)
    ranged = df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
    tagged = ranged.withColumns({"_pid": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    checkpoint_root(spark)
    tagged = tagged.checkpoint(eager=True)
    slices = tagged.groupBy("_pid", *keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first")
    )
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        "_pid", *keys, "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")
    )
    # Rows without a key are a group like any other.
    names = {k: f"_of_{k}" for k in ("_pid", *keys)}
    same = [F.col(k).eqNullSafe(F.col(name)) for k, name in names.items()]
    joined = tagged.join(offsets.withColumnsRenamed(names), same, "inner")
    position = F.col("_before") + (F.col("_row") - F.col("_first")) + F.lit(1)
    return joined.select(*df.columns, position.cast("bigint").alias(name))


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked 1 to k.

    ``row_number() <= k`` lets Spark apply a per-partition group limit before the
    shuffle, so each task sends at most k rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
