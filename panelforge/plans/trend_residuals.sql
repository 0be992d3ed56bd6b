-- Straight time trend per series with fitted values and residuals.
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
), h AS (
  SELECT market_code, product_code, ds, y,
         row_number() OVER (PARTITION BY market_code, product_code ORDER BY ds) - 1 AS t
  FROM cp WHERE y IS NOT NULL
), f AS (
  SELECT *, count(*) OVER s AS n,
         regr_slope(y, t) OVER s AS b, regr_intercept(y, t) OVER s AS a
  FROM h WINDOW s AS (PARTITION BY market_code, product_code)
)
SELECT market_code, product_code, ds, t,
       CASE WHEN n >= 2 THEN a END AS intercept, CASE WHEN n >= 2 THEN b END AS slope,
       CASE WHEN n >= 2 THEN a + b * t END AS fitted, CASE WHEN n >= 2 THEN y - (a + b * t) END AS residual
FROM f
