"""Reductions from raw, repeatedly loaded rows to current values.

Volume loads (`volume_obs`) arrive in any order, repeat exactly, restate
earlier months with a later ``loaded_at`` and sometimes date a month on its 1st
or 15th.  The *current panel* keeps, for each series and month end, the row
with the latest ``loaded_at``.  Planned regressors (`planned_drivers`) are
versioned; the *current plan* keeps the latest ``created_at`` per series and
month.

Both reductions are one aggregate (``max`` of a struct whose first field is
the ordering time) with map-side partial aggregation, so repeats collapse
before the shuffle, no group is ever collected, and hot markets spread
because each group is one series-month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge import REGRESSORS, SERIES_KEYS
from panelforge.functions.columns import month_end, nan_to_null

VALUE_COLUMNS = ("y",) + REGRESSORS


def current_panel(volume_obs: DataFrame, cluster_by_series: bool = True,
                  partitions: int | None = None,
                  values: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """One row per (market_code, product_code, month end of ds): the latest load.

    ``ds`` becomes the month end, NaN becomes NULL and codes are compared
    exactly.  Ties on ``loaded_at`` (which the data never has for different
    rows) fall to the larger original ``ds`` and then the larger values, so the
    result does not depend on input order.

    The reduction is a hash aggregate on (series, month end) with map-side
    partial aggregation, so repeated and restated loads collapse before the
    shuffle: even a series-month holding a large share of all loads sends at
    most one row per map task.  With ``cluster_by_series`` the reduced rows
    are then hash-partitioned by series, which satisfies every later window,
    grouped aggregate and grouped fit keyed by series; that second shuffle
    moves only current rows, bounded per series by its calendar.
    ``partitions`` fixes its partition count; jobs that run a Python fit per
    series pass one sized to the cluster, since adaptive execution would
    otherwise merge small partitions by bytes and leave the fits on too few
    tasks.  ``values`` lists the value columns to carry: the reduction keeps
    whole rows inside one struct, which Catalyst cannot prune, so a job that
    needs only ``y`` asks for only ``y`` and the Parquet scan reads nothing
    else.
    """
    keys = list(SERIES_KEYS)
    src = volume_obs.select(
        *keys,
        month_end("ds").alias("m"),
        F.struct(
            F.col("loaded_at"), F.col("ds").alias("raw_ds"),
            *[nan_to_null(c).alias(c) for c in values],
        ).alias("r"),
    )
    picked = src.groupBy(*keys, "m").agg(F.max("r").alias("r"))
    out = picked.select(
        *keys, F.col("m").alias("ds"),
        *[F.col(f"r.{c}").alias(c) for c in values],
        F.col("r.loaded_at").alias("loaded_at"),
    )
    if cluster_by_series:
        out = out.repartition(partitions, *keys) if partitions else out.repartition(*keys)
    return out


def current_plan(planned_drivers: DataFrame) -> DataFrame:
    """One row per (market_code, product_code, ds) of the latest plan version.

    The latest ``created_at`` wins; on a tie the greater ``plan_version`` text
    wins.  Regressor nulls are kept; NaN becomes NULL."""
    keys = list(SERIES_KEYS) + ["ds"]
    picked = planned_drivers.select(
        *keys,
        F.struct(F.col("created_at"), F.col("plan_version"),
                 *[nan_to_null(c).alias(c) for c in REGRESSORS]).alias("r"),
    ).groupBy(*keys).agg(F.max("r").alias("r"))
    return picked.select(*keys, F.col("r.plan_version").alias("plan_version"),
                         *[F.col(f"r.{c}").alias(c) for c in REGRESSORS])
