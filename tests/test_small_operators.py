"""Series helpers and forecast merging."""

from __future__ import annotations

import datetime as dt

from panelforge.operators import  series


def test_distinct_last_observed_and_cutoffs(spark):
    rows = [("M", "a", dt.date(2020, m, 28), float(m)) for m in range(1, 13)] + \
           [("M", "b", dt.date(2021, 1, 31), 1.0)]
    df = spark.createDataFrame(rows, "market_code string, product_code string, ds date, y double")
    assert series.distinct_series(df).count() == 2
    last = {r.product_code: r.origin for r in series.last_observed(df).collect()}
    assert last == {"a": dt.date(2020, 12, 28), "b": dt.date(2021, 1, 31)}
