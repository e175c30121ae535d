"""Wind strength classes of a speed in km/h."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wind strength labels by inclusive upper bound in km/h; above the last bound the
# speed is "Violent Storm".  Negative speeds fall in the first class.
WIND_CLASSES = (
    (5.4, "Calm"),
    (11.9, "Light Air"),
    (19.4, "Light Breeze"),
    (28.4, "Gentle Breeze"),
    (38.5, "Moderate Breeze"),
    (49.7, "Fresh Breeze"),
    (61.6, "Strong Breeze"),
    (74.5, "Near Gale"),
    (87.8, "Gale"),
    (102.2, "Strong Gale"),
    (117.4, "Storm"),
)
TOP_CLASS = "Violent Storm"


def wind_strength(speed: Column | str, null_label: str | None = None) -> Column:
    """Label a speed by the first bound it does not exceed.

    A null speed gives ``null_label`` (null by default); the cleaning job passes
    ``"Violent Storm"``, the label a failed comparison falls through to.
    """
    c = F.col(speed) if isinstance(speed, str) else speed
    expr = F.when(c.isNull(), F.lit(null_label).cast("string"))
    for bound, label in WIND_CLASSES:
        expr = expr.when(c <= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(TOP_CLASS))
