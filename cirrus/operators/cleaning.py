"""Row-level cleaning: projection, renaming, missing values, duplicates and fills."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.operators.joins import join_small
from cirrus.operators.stats import medians_and_modes


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` in that order; an absent name is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the input: {missing}")
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping; names that are not present are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows equal in every column kept once; null equals null and NaN equals NaN.

    With ``columns`` only those come out. The others still tell rows apart, but travel as a
    64-bit hash. Rows are dealt out by a hash before they are compared: as few are copies,
    comparing them in each input task first would only fill its memory.
    """
    kept = list(columns or df.columns)
    rest = [part for c in df.columns if c not in kept for part in (F.col(c).isNull(), F.col(c))]
    rows = df.select(*kept, (F.xxhash64(*rest) if rest else F.lit(0)).alias("_rest"))
    dealt = rows.withColumn("_row", F.xxhash64(*rows.columns)).repartition("_row")
    return dealt.dropDuplicates().select(*kept)


def fill_statistics(
    df: DataFrame, median_columns: Sequence[str], mode_columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """One row per group: the exact median of each numeric column and the mode of each
    category column, under their own names."""
    return medians_and_modes(df, median_columns, mode_columns, keys)


def fill_missing(
    df: DataFrame,
    median_columns: Sequence[str],
    mode_columns: Sequence[str] = (),
    keys: Sequence[str] = (),
    stats: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls with group medians (numeric) and modes (categories) in one join.

    ``stats`` may be given precomputed (one row per group, columns named as in ``df``).
    """
    keys = list(keys)
    filled = list(median_columns) + list(mode_columns)
    if stats is None:
        stats = fill_statistics(df, median_columns, mode_columns, keys)
    fills = stats.select(*keys, *[F.col(c).alias(f"_fill_{c}") for c in filled])
    joined = join_small(df, fills, keys, "left")
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"_fill_{c}")).alias(c) if c in filled else F.col(c) for c in df.columns]
    )
