"""The combined forecast: five model columns, and reruns replace their rows."""

from __future__ import annotations

import datetime as dt

import pytest
from panelforge.plans import forecasting
from panelforge.plans.panel import load_current_panel
from panelforge.session import output_dir


def test_combined_columns_and_rerun_replaces_own_rows(spark, small_dir):
    run = dt.datetime(2026, 7, 1, 6, 0, 0)
    wide = forecasting.combined_forecast(spark, small_dir, run_time=run)
    assert wide.columns == ["market_code", "product_code", "ds", "gbt_light", "gbt_deep",
                            "auto_arima", "theta", "damped_trend"]
    n_wide = wide.count()
    runs_path = f"{output_dir(spark)}/forecast_runs"
    first = spark.read.parquet(runs_path).filter("runtime_timestamp = '2026-07-01 06:00:00'").count()
    forecasting.combined_forecast(spark, small_dir, run_time=run)
    again = spark.read.parquet(runs_path).filter("runtime_timestamp = '2026-07-01 06:00:00'").count()
    assert first == again > 0
    assert n_wide > 0 and first <= 5 * n_wide
