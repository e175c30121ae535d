"""Names for helper columns beside those that a table brings."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each behind as many underscores as it takes to differ from every column of ``df``."""
    taken = {column.lower() for column in df.columns}
    prefix = "_"
    while any(f"{prefix}{name}".lower() in taken for name in names):
        prefix += "_"
    return [f"{prefix}{name}" for name in names]
