"""Jobs over the current panel: curation, features and simple series views.

Each job takes a SparkSession and the folder holding the Parquet tables and
returns a DataFrame.  Jobs that the curation process depends on also write
their result as a curated table (see ``panelforge.sources.tables.publish_table``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import SERIES_KEYS
from panelforge.operators import features as feat
from panelforge.operators.series import label_split
from panelforge.sources.current import VALUE_COLUMNS
from panelforge.sources.current import current_panel as reduce_current
from panelforge.sources.tables import VOLUME_COLUMNS, publish_table, read_table

KEYS = list(SERIES_KEYS)
CP_COLUMNS = KEYS + ["ds", "y", "var1", "var2", "var3", "var4", "var5"]


def load_current_panel(spark: SparkSession, data_dir: str, cluster_by_series: bool = True,
                       partitions: int | None = None,
                       values: tuple[str, ...] = VALUE_COLUMNS) -> DataFrame:
    """The current panel with the value columns ``values`` (all by default)."""
    cols = ["market_code", "product_code", "ds", *values, "loaded_at"]
    obs = read_table(spark, data_dir, "volume_obs", cols)
    return reduce_current(obs, cluster_by_series=cluster_by_series, partitions=partitions,
                          values=values)


Y_ONLY = ("y",)


#: Series that one task of a per-series fit handles.  They are fitted side by side; far more
#: tasks than machines would only cost time and memory of the driver.
SERIES_PER_TASK = 1000


def fit_partitions(spark: SparkSession, data_dir: str) -> int:
    """Partition count for per-series Python fits, from the number of series: it does
    not depend on how many executors a session happens to have when the job starts."""
    series = read_table(spark, data_dir, "volume_obs", KEYS).agg(
        F.approx_count_distinct(F.struct(*KEYS))).first()[0]
    return max(8, -(-series // SERIES_PER_TASK))


def current_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the panel: the latest load of every series and month end, written
    as the ``current_panel`` table (a rerun replaces it)."""
    cp = load_current_panel(spark, data_dir)
    return publish_table(spark, cp, "current_panel")


def panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, seasonality, previous value, log and first difference of volume
    for every series, written as the ``panel_features`` table."""
    cp = load_current_panel(spark, data_dir, values=Y_ONLY).select(*KEYS, "ds", "y")
    out = feat.feature_pipeline(cp, target="y", keys=KEYS, time_col="ds", lags=(1,))
    return publish_table(spark, out, "panel_features")


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-row mean and sample deviation of volume per series."""
    cp = load_current_panel(spark, data_dir, values=Y_ONLY).select(*KEYS, "ds", "y")
    return feat.rolling_stats(cp, "y", 12, KEYS, "ds")


def seasonal_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume minus its value twelve rows earlier in the same series."""
    cp = load_current_panel(spark, data_dir, values=Y_ONLY).select(*KEYS, "ds", "y")
    return feat.seasonal_difference(cp, "y", 12, KEYS, "ds")


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled lag 1, 2, 3, 6, 12 and calendar design over all series."""
    cp = load_current_panel(spark, data_dir, values=Y_ONLY).select(*KEYS, "ds", "y")
    return feat.training_matrix(cp, "y", (1, 2, 3, 6, 12), KEYS, "ds")


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` current-panel rows in series and date order (a top-k:
    each task keeps its own first n and only those cross the shuffle)."""
    cp = load_current_panel(spark, data_dir, cluster_by_series=False).select(*CP_COLUMNS)
    return cp.orderBy(*KEYS, "ds").limit(n)


def series_history(spark: SparkSession, data_dir: str, market_code: str | None = "MX",
                   product_code: str | None = None) -> DataFrame:
    """Dates and values of one series in date order.

    Without a product code, the smallest product code with current rows in the
    market is shown.  The filter on the codes is pushed into the Parquet scan,
    so only that series' loads are reduced."""
    obs = read_table(spark, data_dir, "volume_obs", VOLUME_COLUMNS)
    obs = obs.filter(F.col("market_code") == market_code)
    if product_code is None:
        first = obs.agg(F.min("product_code")).first()[0]
        if first is None:
            return obs.sparkSession.createDataFrame([], "ds date, y double")
        product_code = first
    obs = obs.filter(F.col("product_code") == product_code)
    cp = reduce_current(obs, cluster_by_series=False)
    return cp.select("ds", "y").orderBy("ds").coalesce(1)


def train_test_split(spark: SparkSession, data_dir: str,
                     split_date: dt.date = dt.date(2024, 1, 31)) -> DataFrame:
    """Label every current-panel row 'train' (before the split date) or
    'test' (on or after it)."""
    cp = load_current_panel(spark, data_dir, cluster_by_series=False, values=Y_ONLY).select(
        *KEYS, "ds", "y")
    return label_split(cp, split_date, "ds", "sample")


def market_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total current volume per market and month end across all products."""
    cp = load_current_panel(spark, data_dir, cluster_by_series=False, values=Y_ONLY)
    return cp.groupBy("market_code", "ds").agg(
        F.sum("y").alias("y_total"),
        F.count(F.lit(1)).alias("n_series"),
        F.count_if(F.col("y").isNull()).cast("bigint").alias("n_missing"),
    )
