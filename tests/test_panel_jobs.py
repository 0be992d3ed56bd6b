"""Panel jobs against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from panelforge.plans import panel

JOBS = {
    "current_panel": panel.current_panel,
    "panel_features": panel.panel_features,
    "rolling_stats": panel.rolling_stats,
    "seasonal_difference": panel.seasonal_difference,
    "training_matrix": panel.training_matrix,
    "head_rows": panel.head_rows,
    "train_test_split": panel.train_test_split,
    "market_month_totals": panel.market_month_totals,
}


def test_current_panel_rerun_replaces(spark, small_dir):
    first = panel.current_panel(spark, small_dir).count()
    second = panel.current_panel(spark, small_dir).count()
    assert first == second > 0


def test_split_requires_date_column(spark):
    from panelforge.operators.series import split_by_date

    df = spark.createDataFrame([(1.0,)], "y double")
    with pytest.raises(ValueError, match="date column"):
        split_by_date(df, "2024-01-31", "ds")
