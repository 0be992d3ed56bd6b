-- Pooled lag and calendar design for global models.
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
SELECT * FROM (
  SELECT market_code, product_code, ds, y,
         lag(y, 1) OVER w AS lag1, lag(y, 2) OVER w AS lag2, lag(y, 3) OVER w AS lag3,
         lag(y, 6) OVER w AS lag6, lag(y, 12) OVER w AS lag12,
         CAST(year(ds) AS INTEGER) AS year, CAST(month(ds) AS INTEGER) AS month
  FROM cp
  WINDOW w AS (PARTITION BY market_code, product_code ORDER BY ds)
) WHERE y IS NOT NULL AND lag1 IS NOT NULL AND lag2 IS NOT NULL AND lag3 IS NOT NULL
    AND lag6 IS NOT NULL AND lag12 IS NOT NULL
