-- Naive, seasonal naive and three-month average one-step forecasts.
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
, f AS (
  SELECT market_code, product_code, ds, y,
         lag(y, 1) OVER w AS naive, lag(y, 12) OVER w AS snaive,
         CASE WHEN count(y) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
              THEN avg(y) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS avg3
  FROM cp WINDOW w AS (PARTITION BY market_code, product_code ORDER BY ds)
)
SELECT market_code, product_code, ds, 'naive-1' AS tsmodel, naive AS value, y AS actuals FROM f WHERE naive IS NOT NULL
UNION ALL SELECT market_code, product_code, ds, 'seasonal.naive 12', snaive, y FROM f WHERE snaive IS NOT NULL
UNION ALL SELECT market_code, product_code, ds, '3m avg', avg3, y FROM f WHERE avg3 IS NOT NULL
