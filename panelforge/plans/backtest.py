"""Backtest gating, fold assignment and the seasonal-naive backtest.

Curation, gating, positions and folds all key on the series, so each job runs
on the single exchange made by the current-panel reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge import SERIES_KEYS
from panelforge.operators import series as ser
from panelforge.plans.panel import fit_partitions, load_current_panel, Y_ONLY

KEYS = list(SERIES_KEYS)


def backtest_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate status of every current series for the six-fold backtest."""
    cp = load_current_panel(spark, data_dir, values=Y_ONLY)
    return ser.backtest_eligibility(cp, KEYS, "y").select(
        *KEYS, "n_kept", "n_distinct_y", "status")


def fold_summary(folds: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """One row per series and fold: training length and window dates."""
    train = F.col("training_data")
    return folds.groupBy(*keys, "split_key").agg(
        F.first("train_len").alias("n_train"),
        F.min(F.when(train, F.col("ds"))).alias("train_start"),
        F.max(F.when(train, F.col("ds"))).alias("cutoff"),
        F.min(F.when(~train, F.col("ds"))).alias("test_start"),
        F.max(F.when(~train, F.col("ds"))).alias("test_end"),
    ).select(*keys, F.col("split_key").cast("int").alias("split_key"), "n_train",
             "train_start", "cutoff", "test_start", "test_end")


def panel_folds(cp: DataFrame, window_type: str = "rolling") -> DataFrame:
    kept = ser.kept_positions(cp.select(*KEYS, "ds", "y"), KEYS, "y", "ds")
    return fold_summary(ser.fold_rows(kept, KEYS, window_type=window_type))


def rolling_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six rolling folds (training window, cutoff, test window) per eligible series."""
    return panel_folds(load_current_panel(spark, data_dir, values=Y_ONLY), "rolling")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six expanding folds, always training from the first kept row."""
    return panel_folds(load_current_panel(spark, data_dir, values=Y_ONLY), "expanding")


def seasonal_naive_backtest_rows(cp: DataFrame, season: int = 12) -> DataFrame:
    """Test rows of six rolling folds with the seasonal-naive prediction.

    The prediction for a test position p is the kept value at p - 12, which
    for horizons up to 12 is always a training row of that fold, so values
    after a cutoff never reach that fold's predictions."""
    kept = ser.kept_positions(cp.select(*KEYS, "ds", "y"), KEYS, "y", "ds")
    kept = kept.withColumn("seasonal_naive",
                           F.lag("y", season).over(Window.partitionBy(*KEYS).orderBy("ds")))
    folds = ser.fold_rows(kept, KEYS)
    per_fold = Window.partitionBy(*KEYS, "split_key")
    folds = folds.withColumn("cutoff", F.max(F.when(F.col("training_data"), F.col("ds"))).over(per_fold))
    return folds.filter(~F.col("training_data")).select(*KEYS, "ds", "y", "cutoff", "seasonal_naive")


def seasonal_naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling six-fold backtest of the seasonal naive forecaster."""
    return seasonal_naive_backtest_rows(load_current_panel(
        spark, data_dir, partitions=fit_partitions(spark, data_dir), values=Y_ONLY))
