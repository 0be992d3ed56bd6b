"""Forecast calendars: the month ends that follow each series' origin."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge import SERIES_KEYS
from panelforge.functions.columns import month_ends_after


def future_frame(origin: DataFrame, horizon: int = 12, keys: Sequence[str] = SERIES_KEYS,
                 origin_col: str = "origin") -> DataFrame:
    """One row per series and step 1..horizon with the step's month end.

    A month-end origin continues with the next month end; a mid-month origin
    starts at the end of its own month.  ``horizon`` 0 gives no rows."""
    keys = list(keys)
    if horizon <= 0:
        return origin.select(*keys, origin_col, F.lit(None).cast("int").alias("step"),
                             F.lit(None).cast("date").alias("ds")).limit(0)
    steps = origin.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return steps.select(*keys, origin_col, F.col("step").cast("int").alias("step"),
                        month_ends_after(origin_col, "step").alias("ds"))
