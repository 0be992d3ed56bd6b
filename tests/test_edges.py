"""Hand-sized edge cases of the calendar, feature, alias and gating rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelforge.functions.columns import log_target, model_alias
from panelforge.operators import series
from panelforge.operators.calendar import future_frame


def origins(spark, *dates):
    return spark.createDataFrame([("M", f"p{i}", d) for i, d in enumerate(dates)],
                                 "market_code string, product_code string, origin date")


def test_future_dates_month_end_mid_month_and_zero(spark):
    df = origins(spark, dt.date(2024, 1, 31), dt.date(2024, 1, 15))
    got = {}
    for r in future_frame(df, 2).collect():
        got.setdefault(r.product_code, []).append((r.step, r.ds))
    assert sorted(got["p0"]) == [(1, dt.date(2024, 2, 29)), (2, dt.date(2024, 3, 31))]
    assert sorted(got["p1"]) == [(1, dt.date(2024, 1, 31)), (2, dt.date(2024, 2, 29))]
    assert future_frame(df, 0).count() == 0


def test_log_feature_at_one_zero_and_below(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-1.0,), (None,)], "y double")
    got = [r.v for r in df.select(log_target("y").alias("v")).collect()]
    assert got[0] == 0.0 and got[1] == float("-inf") and got[2] is None and got[3] is None


def test_model_aliases(spark):
    df = spark.createDataFrame([("naive-1",), ("seasonal.naive 12",), ("3m avg",),
                                ("holt's damped",), ("ens mean (v2)",)], "m string")
    got = [r.a for r in df.select(model_alias("m").alias("a")).collect()]
    assert got == ["NAIVE_1", "SEASONAL_NAIVE_12", "3M_AVG", "HOLT_S_DAMPED", "ENS_MEAN__V2_"]


def test_positive_filter_drops_zero_negative_null_nan(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (None,), (float("nan"),), (2.0,)], "y double")
    assert [r.y for r in series.keep_positive(df).collect()] == [2.0]


def test_flat_and_length_gates(spark):
    rows = []
    for sid, ys in {"flat": [5.0, 0.0, 5.0], "n24": list(range(1, 25)), "n25": list(range(1, 26))}.items():
        for i, v in enumerate(ys):
            rows.append(("M", sid, dt.date(2000 + i // 12, i % 12 + 1, 28), float(v)))
    df = spark.createDataFrame(rows, "market_code string, product_code string, ds date, y double")
    got = {r.product_code: r.status for r in series.backtest_eligibility(df).collect()}
    assert got == {"flat": "flat", "n24": "too_short", "n25": "too_short_for_folds"}


def test_split_boundary_goes_to_test_and_null_date_to_neither(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31),), (dt.date(2023, 12, 31),), (None,)], "ds date")
    train, test = series.split_by_date(df, dt.date(2024, 1, 31))
    assert [r.ds for r in train.collect()] == [dt.date(2023, 12, 31)]
    assert [r.ds for r in test.collect()] == [dt.date(2024, 1, 31)]
    labelled = series.label_split(df, "2024-01-31")
    assert labelled.filter(F.col("ds").isNull()).count() == 0 and labelled.count() == 2
