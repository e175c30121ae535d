"""Daily and monthly summaries of timed readings.

Each summary is a single ``groupBy().agg()``: partial aggregates run before the shuffle,
so one exchange of pre-aggregated rows serves every column, and a hot station costs no
more than a cold one after the map-side combine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.functions.calendar import month_label, utc_day


def _timed_groups(grouped, ts: str, aggs: list[Column]) -> DataFrame:
    """Aggregate every row and drop the group of rows without a time afterwards.

    Rows without a time all fall into the null day (or month) group, so dropping that
    group equals filtering them out first.  The test is on an aggregate column, which
    Catalyst cannot push below the aggregate: a filter on the time itself would be pushed
    down and make every row parse its time twice.
    """
    out = grouped.agg(*aggs, F.max(F.col(ts)).alias("_latest"))
    return out.where(F.col("_latest").isNotNull()).drop("_latest")


def first_value(column: str, ts: str, tiebreak: Sequence[str]) -> Column:
    """Aggregate: the value of the earliest row whose ``column`` is not null.

    Rows are ordered by ``ts`` then the ``tiebreak`` columns; rows where the column is
    null get a null ordering key and are skipped, so one group's columns may come from
    different rows.
    """
    order = F.struct(F.col(ts), *[F.col(t) for t in tiebreak])
    return F.min_by(F.col(column), F.when(F.col(column).isNotNull(), order))


def daily_means(
    df: DataFrame, ts: str, columns: Sequence[str], keys: Sequence[str] = (), day: str = "formatted_date"
) -> DataFrame:
    """Per group and UTC day with a timed row: ``readings`` and ``avg_<column>``
    (nulls skipped); rows without a time are left out."""
    return _timed_groups(
        df.groupBy(*keys, utc_day(ts).alias(day)),
        ts,
        [F.count(F.lit(1)).alias("readings"), *[F.avg(c).alias(f"avg_{c}") for c in columns]],
    )


def daily_first_values(
    df: DataFrame,
    ts: str,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    day: str = "formatted_date",
) -> DataFrame:
    """Per group and UTC day, each column's earliest non-null value, column by column;
    rows without a time are left out."""
    return _timed_groups(
        df.groupBy(*keys, utc_day(ts).alias(day)), ts, [first_value(c, ts, tiebreak).alias(c) for c in columns]
    )


def daily_summary(
    df: DataFrame,
    ts: str,
    first_columns: Sequence[str],
    mean_columns: Sequence[str],
    keys: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    day: str = "formatted_date",
) -> DataFrame:
    """First readings and means of a day fused into one aggregate (no self-join); rows
    without a time are left out."""
    return _timed_groups(
        df.groupBy(*keys, utc_day(ts).alias(day)),
        ts,
        [
            *[first_value(c, ts, tiebreak).alias(c) for c in first_columns],
            *[F.avg(c).alias(f"avg_{c}") for c in mean_columns],
        ],
    )


def monthly_summary(
    df: DataFrame,
    ts: str,
    mean_columns: Sequence[str],
    mode_column: str | None = None,
    keys: Sequence[str] = (),
    layout: str = "label",
    with_count: bool = False,
) -> DataFrame:
    """Per group and UTC month: means over the readings and the modal category.

    ``layout`` is ``label`` (``month`` as ``YYYY-MM``, means prefixed ``avg_``), ``parts``
    (integer ``year`` and ``month``, prefixed) or ``bare`` (integer parts, means under the
    columns' own names).  The mode breaks ties towards the smallest value.  Rows without
    a time are left out.
    """
    if layout not in ("label", "parts", "bare"):
        raise ValueError(f"unknown monthly layout: {layout}")
    prefix = "" if layout == "bare" else "avg_"
    aggs = [F.count(F.lit(1)).alias("readings")] if with_count else []
    aggs += [F.avg(c).alias(f"{prefix}{c}") for c in mean_columns]
    if mode_column is not None:
        aggs.append(F.mode(F.col(mode_column), deterministic=True).alias(f"mode_{mode_column}"))
    grouped = _timed_groups(df.groupBy(*keys, F.year(ts).alias("year"), F.month(ts).alias("month")), ts, aggs)
    if layout == "label":
        names = [c for c in grouped.columns if c not in ("year", "month")]
        keys_out = list(keys)
        rest = [c for c in names if c not in keys_out]
        return grouped.select(*keys_out, month_label("year", "month").alias("month"), *rest)
    return grouped


def calendar_days(days: DataFrame, keys: Sequence[str], day: str = "formatted_date") -> DataFrame:
    """Every date from each group's first to its last ``day``, both included.

    The span per group is computed with one aggregate and expanded with ``sequence``, so
    the output grows with the calendar, not with the readings.
    """
    spans = days.groupBy(*keys).agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    return spans.select(*keys, F.explode(F.sequence("_first", "_last")).alias(day))


def fill_calendar(rows: DataFrame, keys: Sequence[str], day: str = "formatted_date") -> DataFrame:
    """Add an all-null row for each missing day between a group's first and last day."""
    calendar = calendar_days(rows.select(*keys, day), keys, day)
    return calendar.join(rows, [*keys, day], "left").select(*rows.columns)
