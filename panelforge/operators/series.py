"""Series-level selection: date splits, backtest gating and fold assignment.

Gating follows the backtest rules: only rows with y > 0 are kept; a series
whose kept values are all equal is ``flat``; one with at most 24 kept rows is
``too_short``; one with fewer rows than six rolling folds need (n - 42 < 12,
so n < 54 at horizon 12 and step 6) is ``too_short_for_folds``.  Counts come
from window aggregates over the series partition, so gating shares the
series exchange with whatever runs next.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge import SERIES_KEYS


def split_by_date(df: DataFrame, split_date: dt.date | str, date_column: str = "ds"
                  ) -> tuple[DataFrame, DataFrame]:
    """Training rows (date before ``split_date``) and test rows (on or after).

    A row with a NULL date is in neither.  A missing date column is an error."""
    if date_column not in df.columns:
        raise ValueError(f"date column {date_column!r} not found; columns are {df.columns}")
    d = F.lit(split_date).cast("date") if isinstance(split_date, str) else F.lit(split_date)
    c = F.col(date_column).cast("date")
    return df.filter(c < d), df.filter(c >= d)


def label_split(df: DataFrame, split_date: dt.date | str, date_column: str = "ds",
                label: str = "sample") -> DataFrame:
    """One-pass form of :func:`split_by_date`: a ``train``/``test`` label column,
    rows with a NULL date dropped."""
    if date_column not in df.columns:
        raise ValueError(f"date column {date_column!r} not found; columns are {df.columns}")
    d = F.lit(split_date).cast("date") if isinstance(split_date, str) else F.lit(split_date)
    c = F.col(date_column).cast("date")
    return (df.withColumn(label, F.when(c < d, "train").when(c >= d, "test"))
            .filter(F.col(label).isNotNull()))


def keep_positive(df: DataFrame, target: str = "y") -> DataFrame:
    """Rows whose target is a positive number (NULL, NaN, 0 and negatives go)."""
    y = F.col(target)
    return df.filter((y > 0) & ~F.isnan(y))


def gate_status(n_kept: Column, n_distinct: Column, min_len: int = 24,
                horizon: int = 12, step: int = 6, n_splits: int = 6,
                min_train_len: int = 12) -> Column:
    """Backtest gate: 'flat', 'too_short', 'too_short_for_folds' or 'eligible'."""
    fold_need = min_train_len + horizon + (n_splits - 1) * step
    return (F.when(n_distinct == 1, "flat")
            .when(n_kept <= min_len, "too_short")
            .when(n_kept < fold_need, "too_short_for_folds")
            .otherwise("eligible"))


def backtest_eligibility(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, target: str = "y",
                         **gate) -> DataFrame:
    """One row per series: kept rows, distinct kept values and gate status.

    A plain aggregate (partial aggregation before the shuffle); a series with
    no positive value still gets a row, with zero counts."""
    pos = (F.col(target) > 0) & ~F.isnan(F.col(target))
    agg = df.groupBy(*keys).agg(
        F.count_if(pos).cast("bigint").alias("n_kept"),
        F.count_distinct(F.when(pos, F.col(target))).cast("bigint").alias("n_distinct_y"),
    )
    return agg.withColumn("status", gate_status(F.col("n_kept"), F.col("n_distinct_y"), **gate))


def kept_positions(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, target: str = "y",
                   time_col: str = "ds") -> DataFrame:
    """Positive rows with their 0-based position ``pos``, the series' kept
    count ``n`` and distinct kept values ``n_distinct`` (window aggregates over
    one shared series partition)."""
    kept = keep_positive(df, target)
    g = Window.partitionBy(*keys)
    w = g.orderBy(time_col)
    return kept.withColumns({
        "pos": (F.row_number().over(w) - 1).cast("bigint"),
        "n": F.count(F.lit(1)).over(g).cast("bigint"),
        "y_min": F.min(target).over(g),
        "y_max": F.max(target).over(g),
    }).withColumn("n_distinct_gt1", F.col("y_min") < F.col("y_max")).drop("y_min", "y_max")


def fold_rows(kept: DataFrame, keys: Sequence[str] = SERIES_KEYS, horizon: int = 12,
              step: int = 6, n_splits: int = 6, min_train_len: int = 12,
              window_type: str = "rolling") -> DataFrame:
    """Assign kept rows (from :func:`kept_positions`) of eligible series to folds.

    With n kept rows the rolling training length is
    L = n - horizon - (n_splits - 1) * step; fold k trains on positions
    [k*step, k*step + L) and tests on the next ``horizon`` positions, so the
    last fold ends on the last row.  Expanding folds train from position 0.
    Series with L < ``min_train_len`` or a single distinct value are not
    eligible.  Each row is emitted once per fold it belongs to, with
    ``split_key``, ``train_len`` and a boolean ``training_data``; rows outside
    a fold are not emitted.
    """
    eligible = kept.filter(F.col("n_distinct_gt1")
                           & (F.col("n") - horizon - (n_splits - 1) * step >= min_train_len))
    L = F.col("n") - horizon - (n_splits - 1) * step
    folds = eligible.withColumn("split_key", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
    start = F.col("split_key") * step
    train_start = start if window_type == "rolling" else F.lit(0)
    train_end = start + L  # exclusive
    out = folds.withColumns({
        "train_len": (train_end - train_start).cast("bigint"),
        "training_data": F.col("pos") < train_end,
        "test_step": F.col("pos") - train_end + 1,
    })
    return out.filter((F.col("pos") >= train_start) & (F.col("pos") < train_end + horizon))


def distinct_series(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The series of a panel, one row each."""
    return df.select(*keys).distinct()


def last_observed(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, time_col: str = "ds",
                  out_col: str = "origin") -> DataFrame:
    """Latest date per series: the forecast origin."""
    return df.groupBy(*keys).agg(F.max(time_col).alias(out_col))


def fold_cutoffs(folds: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                 time_col: str = "ds") -> DataFrame:
    """Last training date of every series and fold (rows from :func:`fold_rows`)."""
    return folds.filter(F.col("training_data")).groupBy(*keys, "split_key").agg(
        F.max(time_col).alias("cutoff"))
