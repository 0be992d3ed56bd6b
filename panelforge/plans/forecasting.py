"""Forecasting jobs over the current panel.

Every model forecasts twelve month ends after each series' last observed
month, from the same history: current-panel rows with a value.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import REGRESSORS, SERIES_KEYS
from panelforge.forecast import custom, models, per_series
from panelforge.forecast import global_models as gm
from panelforge.functions.cycles import cycle_label, parse_cycle
from panelforge.operators import codes
from panelforge.operators.regression import complete_rows
from panelforge.operators.reporting import publish_wide_view
from panelforge.session import output_dir
from panelforge.sources.current import current_panel as reduce_current
from panelforge.sources.current import current_plan as reduce_plan
from panelforge.sources.tables import publish_table, read_table, store_intermediate
from panelforge.operators.features import training_matrix as build_matrix
from panelforge.plans.panel import fit_partitions, load_current_panel, Y_ONLY
from panelforge.plans.reporting import LONG_COLUMNS

KEYS = list(SERIES_KEYS)


def last_month_end(origin: dt.date, k: int) -> dt.date:
    """The month end ``k`` months after the month end ``origin``."""
    y, m = divmod(origin.month - 1 + k, 12)
    first_next = dt.date(origin.year + y + (m + 1) // 12, (m + 1) % 12 + 1, 1)
    return first_next - dt.timedelta(days=1)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    cp = load_current_panel(spark, data_dir, partitions=fit_partitions(spark, data_dir), values=Y_ONLY).select(
        *KEYS, "ds", "y")
    return cp.filter(F.col("y").isNotNull())


def panel_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    cp = load_current_panel(spark, data_dir, values=Y_ONLY).select(*KEYS, "ds", "y")
    return build_matrix(cp, "y", gm.LAGS, KEYS, "ds")


def theta_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard Theta forecasts, seasonally adjusted when warranted."""
    return per_series.theta(history(spark, data_dir))


def damped_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damped local trend forecasts with yearly seasonality."""
    return per_series.damped_trend(history(spark, data_dir))


def damped_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the damped local trend model of every series once and report how each fit ended:
    the models are written as ``damped_trend_models``, and the forecasts predicted from
    that table as ``damped_trend_forecasts``."""
    fitted = publish_table(spark, per_series.damped_trend_models(history(spark, data_dir)), "damped_trend_models")
    publish_table(spark, per_series.forecast_from_models(fitted), "damped_trend_forecasts")
    return fitted.select(*KEYS, "nobs", "last_ds", "status", "error", "level_rate", "slope_rate", "season_rate")


def sarima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA (1,1,1)(1,1,1,12) parameters and fit statistics per series."""
    return per_series.sarima_fits(history(spark, data_dir))


def sarima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month forecasts from each series' seasonal ARIMA fit."""
    return per_series.sarima(history(spark, data_dir))


def auto_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatically ordered seasonal ARIMA forecasts per series."""
    return per_series.auto_arima(history(spark, data_dir))


def recursive_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global linear lag model, twelve recursive steps per series."""
    coef = gm.linear_coefficients(panel_matrix(spark, data_dir))
    return gm.linear_recursive(history(spark, data_dir), coef, out_col="linear")


def boosted_forecast_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global boosted trees (shallow, learning rate 0.1), recursive forecasts."""
    model = gm.fit_gbt(panel_matrix(spark, data_dir), gm.GBT_LIGHT)
    return gm.tree_recursive(history(spark, data_dir), model, out_col="gbt_light")


def boosted_forecast_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global boosted trees (depth 6, learning rate 0.3), recursive forecasts."""
    model = gm.fit_gbt(panel_matrix(spark, data_dir), gm.GBT_DEEP)
    return gm.tree_recursive(history(spark, data_dir), model, out_col="gbt_deep")


# ---------------------------------------------------------------- regressors from plans

def damped_trend_regressors(spark: SparkSession, data_dir: str,
                            origin: dt.date = dt.date(2026, 6, 30), horizon: int = 12) -> DataFrame:
    """Damped local trend with var1..var5 as regressors, forecast over the
    current plan's months for series whose history ends at ``origin``."""
    cp = load_current_panel(spark, data_dir, cluster_by_series=False)
    hist = complete_rows(cp.select(*KEYS, "ds", "y", *REGRESSORS), ["y", *REGRESSORS])
    plan = reduce_plan(read_table(spark, data_dir, "planned_drivers")).select(*KEYS, "ds", *REGRESSORS)
    months = [last_month_end(origin, k) for k in range(1, horizon + 1)]
    plan = plan.filter(F.col("ds").isin(months))
    values = F.struct("ds", F.array("y", *REGRESSORS).cast("array<double>").alias("v"))
    both = hist.withColumn("known", F.lit(True)).unionByName(plan.withColumn("known", F.lit(False)), True)
    gathered = lambda which: F.array_sort(F.collect_list(F.when(which, values)))
    series = both.repartition(fit_partitions(spark, data_dir), *KEYS).groupBy(*KEYS).agg(
        gathered(F.col("known")).alias("known"), gathered(~F.col("known")).alias("planned"))
    series = series.filter(F.try_element_at("known", F.lit(-1))["ds"] == F.lit(origin)).select(
        *KEYS, F.col("known.v").alias("rows"), F.col("planned.ds").alias("months"), F.col("planned.v").alias("plans"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [np.array([np.asarray(r, dtype=float) for r in series]) for series in batch["rows"]]
            fits = models.dlt_fits([r[:, 0] for r in rows], [r[:, 1:] for r in rows])
            forecasts = []
            for fit, known, plans in zip(fits, batch["months"], batch["plans"]):
                future = dict(zip(known, (np.asarray(p, dtype=float)[1:] for p in plans)))
                X = np.array([future.get(month, np.full(len(REGRESSORS), np.nan)) for month in months])
                found = np.full(horizon, np.nan) if isinstance(fit, Exception) else models.dlt_predict(fit, horizon, X)
                forecasts.append([float(v) if np.isfinite(v) else None for v in found])
            yield batch[KEYS].assign(forecasts=forecasts)

    out = series.mapInPandas(run, ", ".join(f"{k} string" for k in KEYS) + ", forecasts array<double>")
    return out.select(*KEYS, F.posexplode("forecasts").alias("i", "damped_trend_x")).select(
        *KEYS, F.get(F.lit(months), F.col("i")).alias("ds"), "damped_trend_x")


# ---------------------------------------------------------------- custom forecaster

def custom_forecaster(spark: SparkSession, data_dir: str, forecaster=None,
                      horizon: int = 12) -> DataFrame:
    """Run a user forecaster (by default a seasonal naive one) over every
    series: the fitted models are written as ``custom_models`` and the
    forecasts are predicted from that table."""
    forecaster = forecaster or custom.SeasonalNaive()
    fitted = custom.fit_models(history(spark, data_dir), forecaster)
    stored = store_intermediate(spark, fitted, "custom_models")
    return custom.predict_models(stored, forecaster, horizon)


# ---------------------------------------------------------------- combined

COMBINED_MODELS = ("gbt_light", "gbt_deep", "auto_arima", "theta", "damped_trend")


RUN_SCHEMA = ("market_code string, product_code string, ds date, actuals double, features_mapping string, "
              "reporting string, runtime_timestamp timestamp_ntz, tsmodel string, value double")
#: Settings stored with every forecast: the same for all models of a run.
MODEL_INPUTS = json.dumps({"lags": gm.LAGS, "calendar": ["year", "month"]})


def model_forecasts(spark: SparkSession, panel: DataFrame, horizon: int, partitions: int) -> DataFrame:
    """Long forecasts (series, ``ds``, ``tsmodel``, ``value``) of five models for the
    ``horizon`` month ends after each series' last value in ``panel``, stored.

    All models fit the same stored rows."""
    panel = store_intermediate(spark, panel.select(*KEYS, "ds", "y"), "forecast_panel")
    hist = panel.filter(F.col("y").isNotNull()).repartition(partitions, *KEYS)
    # written once: both boosted models train on it without recomputing it
    matrix = store_intermediate(spark, build_matrix(panel, "y", gm.LAGS, KEYS, "ds"), "forecast_matrix")
    parts = {
        "gbt_light": gm.tree_recursive(hist, gm.fit_gbt(matrix, gm.GBT_LIGHT), horizon, out_col="value"),
        "gbt_deep": gm.tree_recursive(hist, gm.fit_gbt(matrix, gm.GBT_DEEP), horizon, out_col="value"),
        "auto_arima": per_series.auto_arima(hist, horizon).withColumnRenamed("auto_arima", "value"),
        "theta": per_series.theta(hist, horizon).withColumnRenamed("theta", "value"),
        "damped_trend": per_series.damped_trend(hist, horizon).withColumnRenamed("damped_trend", "value"),
    }
    long = reduce(DataFrame.unionByName, [
        parts[name].select(*KEYS, "ds", F.lit(name).alias("tsmodel"), "value") for name in COMBINED_MODELS])
    return store_intermediate(spark, long, "forecast_long")


def append_run(spark: SparkSession, forecasts: DataFrame, panel: DataFrame, reporting: Column,
               run_time: dt.datetime) -> DataFrame:
    """Add a run to the long forecast table ``forecast_runs`` and return the table.

    Observed values of ``panel`` go along as ``actuals``.  A rerun with the same cycle and
    run time replaces its own rows."""
    path = f"{output_dir(spark)}/forecast_runs"
    observed = panel.select(*KEYS, "ds", F.col("y").alias("actuals"))
    # a wall-clock literal: the same run time whatever the session time zone
    run_ts = F.lit(run_time.isoformat(sep=" ")).cast("timestamp_ntz")
    rows = forecasts.join(observed, [*KEYS, "ds"], "left").withColumns({
        "features_mapping": F.lit(MODEL_INPUTS), "reporting": reporting, "runtime_timestamp": run_ts})
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("reporting", "runtime_timestamp").parquet(path))
    return spark.read.schema(RUN_SCHEMA).parquet(path).select(*LONG_COLUMNS)


def combined_forecast(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None,
                      horizon: int = 12) -> DataFrame:
    """Five models side by side for every series and forecast month.

    The long rows of the models are appended to the long forecast table and pivoted
    in one aggregate, which keeps rows from any model."""
    panel = load_current_panel(spark, data_dir, values=Y_ONLY)
    long = model_forecasts(spark, panel, horizon, fit_partitions(spark, data_dir))
    if run_time is None:
        run_time = read_table(spark, data_dir, "volume_obs", ["loaded_at"]).agg(
            F.max("loaded_at")).first()[0]
    append_run(spark, long, panel, cycle_label(F.lit(run_time.date())), run_time)
    wide = long.groupBy(*KEYS, "ds").agg(*[
        F.max(F.when(F.col("tsmodel") == m, F.col("value"))).alias(m) for m in COMBINED_MODELS])
    return wide.select(*KEYS, "ds", *COMBINED_MODELS)


def outlook(forecasts: DataFrame, panel: DataFrame, groups: DataFrame, by: list[str],
            last_month: dt.date) -> DataFrame:
    """Sums of the long ``forecasts`` by the columns ``by`` of ``groups`` (one row per series),
    month and model, beside the sums of the months a year earlier.

    Only live series count: those whose last value in ``panel`` is that of ``last_month``."""
    known = panel.filter("y is not null")
    live = known.groupBy(*KEYS).agg(F.max("ds").alias("last")).filter(F.col("last") == F.lit(last_month))
    a_year_on = known.select(*KEYS, F.last_day(F.add_months("ds", 12)).alias("ds"), F.col("y").alias("last_year"))
    rows = (forecasts.join(live.select(*KEYS), KEYS).join(a_year_on, [*KEYS, "ds"], "left").join(groups, KEYS))
    return rows.groupBy(*by, "ds", "tsmodel").agg(
        F.count(F.lit(1)).alias("n_series"), F.count("value").alias("n_forecast"),
        F.sum("value").alias("value"), F.sum("last_year").alias("last_year"))


def regional_outlook(spark: SparkSession, data_dir: str,
                     last_month: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Five models' forecasts of all live series by region and product family, beside the
    same months of last year.

    Misspelt market and product codes count for the code they mean; all codes that the
    master tables lack are written as the ``unmatched_volume_codes`` table."""
    markets = read_table(spark, data_dir, "markets", ["market_code", "region_code"])
    products = read_table(spark, data_dir, "products", ["product_code", "family"])
    masters = {"market_code": markets, "product_code": products}
    volumes = read_table(spark, data_dir, "volume_obs", [*KEYS, "ds", "y", "loaded_at"])
    publish_table(spark, codes.unmatched_codes({"volume_obs": volumes}, masters), "unmatched_volume_codes")
    for column, master in masters.items():
        volumes = codes.with_known_codes(volumes, column, master)
    panel = store_intermediate(spark, reduce_current(volumes, values=Y_ONLY), "outlook_panel")
    long = model_forecasts(spark, panel, 12, fit_partitions(spark, data_dir))
    groups = (panel.select(*KEYS).distinct().join(markets, "market_code")
              .join(products.withColumn("family", codes.plain_form("family")), "product_code"))
    return outlook(long, panel, groups, ["region_code", "family"], last_month)


def cycle_forecast_report(spark: SparkSession, data_dir: str, reporting: str = "2025MF6",
                          run_time: dt.datetime = dt.datetime(2025, 7, 15, 6),
                          view_name: str = "cycle_forecast") -> DataFrame:
    """One reporting cycle from its label to the report: five models forecast the rest of
    the cycle's year from the history up to its month, the long rows join the long forecast
    table, and the view ``view_name`` shows that table with one column per model.

    Returns the run's long rows.  An invalid label, or a cycle that leaves no month to
    forecast, is an error."""
    cycle = spark.range(1).select(*[c.alias(n) for n, c in parse_cycle(F.lit(reporting)).items()]).first()
    if not cycle.is_valid:
        raise ValueError(f"invalid reporting cycle {reporting!r}: expected a label such as 2025MF6")
    if cycle.forecast_horizon == 0:
        raise ValueError(f"reporting cycle {reporting!r} leaves no month of its year to forecast")
    origin = last_month_end(dt.date(cycle.cycle_year, cycle.cycle_month, 1), 0)
    panel = load_current_panel(spark, data_dir, values=Y_ONLY)
    known = panel.filter(F.col("ds").between(cycle.date_start, origin))
    long = model_forecasts(spark, known, cycle.forecast_horizon, fit_partitions(spark, data_dir))
    table = append_run(spark, long, panel, cycle_label(F.lit(origin)), run_time)
    publish_wide_view(table, view_name)
    return table.filter((F.col("reporting") == cycle_label(F.lit(origin)))
                        & (F.col("runtime_timestamp") == F.lit(run_time.isoformat(sep=" ")).cast("timestamp_ntz")))
