"""Backtest gating, folds and reporting jobs against reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from panelforge.plans import backtest


def test_fold_gates_at_53_and_54_rows(spark):
    from panelforge.operators import series as ser

    rows = []
    for sid, n in (("short", 53), ("ok", 54)):
        d = dt.date(2015, 1, 31)
        for i in range(n):
            rows.append(("M", sid, dt.date(2015 + (i // 12), (i % 12) + 1, 1), float(i + 1)))
    df = spark.createDataFrame(rows, "market_code string, product_code string, ds date, y double")
    elig = {r.product_code: r.status for r in ser.backtest_eligibility(df).collect()}
    assert elig == {"short": "too_short_for_folds", "ok": "eligible"}
    folds = backtest.fold_summary(ser.fold_rows(ser.kept_positions(df)))
    got = folds.collect()
    assert {r.product_code for r in got} == {"ok"} and len(got) == 6
    assert all(r.n_train == 12 for r in got)


def test_tasks_of_the_naive_backtest_grow_with_the_series(spark, small_dir, monkeypatch):
    from panelforge.plans import backtest, panel

    monkeypatch.setattr(panel, "SERIES_PER_TASK", 1)
    tasks = panel.fit_partitions(spark, small_dir)
    assert tasks > 8
    plan = backtest.seasonal_naive_backtest(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert f", {tasks}), REPARTITION_BY_NUM" in plan, plan
