-- Wide forecast report over the models present in the long table (sorted by name).
SELECT market_code, ds, actuals, features_mapping, reporting, runtime_timestamp,
       max(value) FILTER (WHERE tsmodel = '3m avg') AS "3M_AVG",
       max(value) FILTER (WHERE tsmodel = 'auto_arima') AS AUTO_ARIMA,
       max(value) FILTER (WHERE tsmodel = 'damped_trend') AS DAMPED_TREND,
       max(value) FILTER (WHERE tsmodel = 'ens mean (v2)') AS ENS_MEAN__V2_,
       max(value) FILTER (WHERE tsmodel = 'gbt_deep') AS GBT_DEEP,
       max(value) FILTER (WHERE tsmodel = 'gbt_light') AS GBT_LIGHT,
       max(value) FILTER (WHERE tsmodel = 'holt''s damped') AS HOLT_S_DAMPED,
       max(value) FILTER (WHERE tsmodel = 'naive-1') AS NAIVE_1,
       max(value) FILTER (WHERE tsmodel = 'seasonal.naive 12') AS SEASONAL_NAIVE_12,
       max(value) FILTER (WHERE tsmodel = 'theta') AS THETA
FROM long_forecasts WHERE tsmodel IS NOT NULL
GROUP BY market_code, ds, actuals, features_mapping, reporting, runtime_timestamp
