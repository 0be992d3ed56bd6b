"""User-supplied forecasters run over every series.

A forecaster is any object with two methods:

* ``fit(values: numpy.ndarray) -> dict``: fit on one series' values in time
  order and return the fitted parameters as a JSON-serialisable dict;
* ``predict(params: dict, horizon: int) -> sequence of floats``.

:func:`fit_models` stores one fitted-model row per series (a table that can
be written and reused); :func:`predict_models` turns such a table into
forecasts with ``mapInPandas``, so predicting never needs the history again.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge import SERIES_KEYS
from panelforge.forecast.per_series import map_series
from panelforge.functions.columns import month_ends_after


class SeasonalNaive:
    """Example forecaster: repeat the last season (NULL when shorter)."""

    def __init__(self, season: int = 12):
        self.season = season

    def fit(self, values: np.ndarray) -> dict:
        last = values[-self.season:].tolist() if len(values) >= self.season else None
        return {"last": last}

    def predict(self, params: dict, horizon: int):
        last = params.get("last")
        if last is None:
            return [None] * horizon
        return [last[i % self.season] for i in range(horizon)]


def fit_models(history: DataFrame, forecaster, keys: Sequence[str] = SERIES_KEYS,
               time_col: str = "ds", target: str = "y") -> DataFrame:
    """One row per series: keys, origin (last date), nobs and ``params`` (JSON)."""
    def params(y: np.ndarray) -> str | None:
        try:
            return json.dumps(forecaster.fit(y))
        except Exception:  # a series whose model fails has no parameters and no forecast
            return None

    fitted = map_series(history, lambda ys: pd.DataFrame({"params": pd.Series([params(y) for y in ys], dtype=object)}),
                        "params string", keys, time_col, target)
    return fitted.select(*keys, F.col("last_ds").alias("origin"), "nobs", "params")


def predict_models(model_table: DataFrame, forecaster, horizon: int = 12,
                   keys: Sequence[str] = SERIES_KEYS, out_col: str = "forecast") -> DataFrame:
    """Forecast rows (keys, step, ds, value) from a fitted-model table."""
    keys = list(keys)
    schema = ", ".join(f"{k} string" for k in keys) + f", origin date, step int, {out_col} double"

    def run(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                vals = [None] * horizon
                if rec["params"] is not None:
                    try:
                        vals = list(forecaster.predict(json.loads(rec["params"]), horizon))
                    except Exception:  # as in fitting
                        pass
                for i, v in enumerate(vals, start=1):
                    out.append({**{k: rec[k] for k in keys}, "origin": rec["origin"], "step": i,
                                out_col: None if v is None else float(v)})
            yield pd.DataFrame(out, columns=[*keys, "origin", "step", out_col])

    res = model_table.mapInPandas(run, schema)
    return res.select(*keys, "step", month_ends_after("origin", "step").alias("ds"), out_col)
