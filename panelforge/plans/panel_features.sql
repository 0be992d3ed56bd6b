-- Trend, seasonality, lag, log and first difference of volume per series.
WITH cp AS (
  SELECT market_code, product_code, m AS ds, y, var1, var2, var3, var4, var5, loaded_at
  FROM (
    SELECT market_code, product_code, last_day(ds) AS m,
           CASE WHEN isnan(y) THEN NULL ELSE y END AS y,
           CASE WHEN isnan(var1) THEN NULL ELSE var1 END AS var1,
           CASE WHEN isnan(var2) THEN NULL ELSE var2 END AS var2,
           CASE WHEN isnan(var3) THEN NULL ELSE var3 END AS var3,
           CASE WHEN isnan(var4) THEN NULL ELSE var4 END AS var4,
           CASE WHEN isnan(var5) THEN NULL ELSE var5 END AS var5,
           loaded_at,
           row_number() OVER (PARTITION BY market_code, product_code, last_day(ds)
                              ORDER BY loaded_at DESC, ds DESC) AS rn
    FROM volume_obs
  ) WHERE rn = 1
)
SELECT market_code, product_code, ds, y,
       CAST(row_number() OVER w - 1 AS BIGINT) AS trend,
       sin(2 * pi() * (row_number() OVER w - 1) / 12) AS seasonality,
       lag(y, 1) OVER w AS y_lag_1,
       CASE WHEN y > 0 THEN ln(y) WHEN y = 0 THEN '-inf'::DOUBLE END AS log_y,
       y - lag(y, 1) OVER w AS y_diff_1
FROM cp
WINDOW w AS (PARTITION BY market_code, product_code ORDER BY ds)
