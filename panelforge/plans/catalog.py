"""Catalog of the ready-to-run jobs, by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelforge.plans import (backtest, diagnostics, forecasting, ingest, model_backtests, panel, profile,
                              regression, reporting, stream)

JOB_MODULES = (panel, profile, backtest, reporting, ingest, stream, diagnostics, regression,
               forecasting, model_backtests)

EXCLUDED = {"load_current_panel", "fit_partitions", "history", "panel_matrix", "fold_summary",
            "panel_folds", "seasonal_naive_backtest_rows", "coefficient_frame", "read_upload_lines",
            "last_month_end", "holdout_errors", "model_forecasts", "append_run", "outlook"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job ``(spark, data_dir) -> DataFrame`` of the plan modules."""
    out = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_") and name not in EXCLUDED
                    and getattr(fn, "__module__", None) == module.__name__
                    and name.islower() and fn.__doc__):
                out[name] = fn
    return out
