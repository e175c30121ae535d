"""Exact and approximate per-group statistics used to fill missing values.

An exact median needs the values around the middle only. A sample of each large group gives
two values that enclose its middle; then the median is taken with every value outside them
replaced by minus or plus infinity. Spark's ``median`` keeps a count for each distinct value
and merges a group's counts in one task: with the far values gone, what each task sends for
a group is a small part of its values, over however many partitions the group is spread.
Should a sample mislead, the median comes out infinite, and all values are taken instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.functions.text import nan_to_null
from cirrus.operators.joins import join_small, written

#: Share of rows sampled, and sampled values from which a group is bracketed; smaller groups are taken whole.
SAMPLE, BRACKET_FROM = 1 / 16, 4000
#: Shares of the sample below the two values that enclose the middle: over six standard errors to each side.
BRACKET = (0.45, 0.55)


def _grouped(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def _ends(column: str) -> Column:
    """Two values of a sample that enclose the group's middle; null in a small group."""
    return F.when(F.count(column) >= BRACKET_FROM, F.percentile_approx(column, list(BRACKET), 1000)).alias(f"_ends_{column}")


def _middle(column: str) -> Column:
    """The value, or infinity where it lies outside the two ends."""
    value, ends = F.col(column), F.col(f"_ends_{column}")
    outside = F.when(value < ends[0], F.lit(float("-inf"))).when(value > ends[1], F.lit(float("inf")))
    return outside.otherwise(value)


def medians_and_modes(
    df: DataFrame, median_columns: Sequence[str], mode_columns: Sequence[str] = (), keys: Sequence[str] = ()
) -> DataFrame:
    """One row per group: exact medians of ``median_columns`` and modes of ``mode_columns``.

    Null and NaN are skipped; a group without values gets null. The median of an even number
    of values is the mean of the middle two, a tie between modes goes to the smallest value.
    """
    keys = list(keys)
    values = df.select(*keys, *[nan_to_null(c).alias(c) for c in median_columns], *mode_columns)
    most = [F.mode(F.col(c), deterministic=True).alias(c) for c in mode_columns]
    if not median_columns:
        return _grouped(values, keys, most)
    ends = _grouped(values.where(F.rand(0) < SAMPLE), keys, [_ends(c) for c in median_columns])
    placed = join_small(values, ends, keys, "left")
    found = _grouped(placed, keys, [*[F.median(_middle(c)).alias(c) for c in median_columns], *most])
    lost = [F.coalesce(F.abs(c) == float("inf"), F.lit(False)) | F.isnan(c) for c in median_columns]
    medians, seen = written(found, "medians", lost=F.count_if(reduce(or_, lost)))
    if seen["lost"]:
        return _grouped(values, keys, [*[F.median(c).alias(c) for c in median_columns], *most])
    return medians


def exact_medians(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """One row per group with the exact median of each column (null and NaN skipped)."""
    return medians_and_modes(df, columns, (), keys)


def modes(df: DataFrame, column: str, keys: Sequence[str] = (), count_name: str = "mode_count") -> DataFrame:
    """Most frequent non-null value per group and how many rows hold it.

    A tie goes to the smallest value (binary, that is code point, order).  A group with
    no value gets null and a count of 0.  Rows are counted per (group, value) first, so a
    hot group is spread by value before the small second aggregate picks the winner.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_count"))
    best = F.min(
        F.when(F.col(column).isNotNull(), F.struct((-F.col("_count")).alias("neg"), F.col(column).alias("v")))
    )
    return _grouped(counts, keys, [best.alias("_best")]).select(
        *keys,
        F.col("_best.v").alias(column),
        F.coalesce(-F.col("_best.neg"), F.lit(0).cast("bigint")).alias(count_name),
    )


def approx_medians(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), accuracy: int = 10000
) -> DataFrame:
    """Approximate medians per group with rank error at most ``n / accuracy``.

    Each value returned is one of the group's values.  The sketch behind
    ``percentile_approx`` has a size that depends on ``accuracy`` only, so its partial
    aggregates merge cheaply however many rows a group holds.
    """
    return _grouped(df, list(keys), [F.percentile_approx(nan_to_null(c), 0.5, accuracy).alias(c) for c in columns])
