"""Stored damped trend models and the regional outlook."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelforge.operators.calendar import future_frame
from panelforge.plans import forecasting
from panelforge.plans.forecasting import last_month_end
from tests.oracle import duck

LAST = dt.date(2026, 6, 30)


def monthly(spark, series):
    rows = [("M", name, last_month_end(LAST, i + 1 - len(values)), float(v))
            for name, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "market_code string, product_code string, ds date, y double")


def test_outlook_job_adds_up_live_series(spark, small_dir, monkeypatch):
    def naive(spark, panel, horizon, partitions):
        history = panel.filter("y is not null").select("market_code", "product_code", "ds", "y")
        last = history.groupBy("market_code", "product_code").agg(F.max("ds").alias("origin"), F.max_by("y", "ds").alias("value"))
        frame = future_frame(last.drop("value"), horizon)
        return (frame.join(last.drop("origin"), ["market_code", "product_code"])
                .select("market_code", "product_code", "ds", F.lit("naive").alias("tsmodel"), "value"))

    monkeypatch.setattr(forecasting, "model_forecasts", naive)
    got = {(r.region_code, r.family, r.ds): (r.n_series, r.n_forecast, r.value, r.last_year)
           for r in forecasting.regional_outlook(spark, small_dir).collect()}
    want = duck(small_dir).sql("""
        WITH v AS (
          SELECT m.market_code, m.region_code, p.product_code, lower(trim(p.family)) AS family, last_day(ds) AS ds,
                 arg_max(struct_pack(y := CASE WHEN isnan(y) THEN NULL ELSE y END), (loaded_at, ds)).y AS y
          FROM volume_obs o JOIN markets m ON lower(trim(o.market_code)) = lower(m.market_code)
          JOIN products p ON lower(trim(o.product_code)) = lower(p.product_code) GROUP BY ALL),
        live AS (
          SELECT market_code, product_code, region_code, family, arg_max(y, ds) AS value FROM v
          WHERE y IS NOT NULL GROUP BY ALL HAVING max(ds) = DATE '2026-06-30'),
        months AS (SELECT last_day(DATE '2026-07-01' + to_months(k::INT)) AS ds FROM range(12) t(k))
        SELECT l.region_code, l.family, months.ds, count(*), count(l.value), sum(l.value), sum(v.y)
        FROM live l CROSS JOIN months LEFT JOIN v ON v.market_code = l.market_code
         AND v.product_code = l.product_code AND v.ds = last_day(months.ds - INTERVAL 12 MONTH)
        GROUP BY ALL""").fetchall()
    assert len(got) == len(want) > 0
    for region, family, ds, *values in want:
        assert got[region, family, ds] == pytest.approx(tuple(values))
