"""panelforge: Spark-native analysis and forecasting of large panels of monthly series.

A series is one (market_code, product_code) pair observed at month ends.  Every
operator takes and returns Spark DataFrames and handles all series of a panel in
one job; nothing loops over series on the driver.

Sub-packages:

* ``sources``    reading tables, the current-panel reduction, versioned plans,
                 raw CSV uploads.
* ``functions``  column expressions (calendar, reporting cycles, model aliases)
                 and small numeric helpers used on reduced results.
* ``operators``  panel operators: features, profiling, diagnostics, regression,
                 backtest folds and reporting pivots.
* ``forecast``   per-series and global forecasting models.
* ``plans``      ready-to-run jobs over a folder of Parquet tables.
* ``streaming``  incremental upsert of volume loads into the curated panel.
"""

SERIES_KEYS = ("market_code", "product_code")
REGRESSORS = ("var1", "var2", "var3", "var4", "var5")

__all__ = ["SERIES_KEYS", "REGRESSORS"]
