-- Twelve-month seasonal naive forecast per series.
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
         row_number() OVER (PARTITION BY market_code, product_code ORDER BY ds) AS pos,
         count(*) OVER (PARTITION BY market_code, product_code) AS n,
         max(ds) OVER (PARTITION BY market_code, product_code) AS origin
  FROM cp WHERE y IS NOT NULL
), s AS (
  SELECT DISTINCT market_code, product_code, n, origin FROM h
)
SELECT s.market_code, s.product_code, CAST(k.step AS INTEGER) AS step,
       last_day(s.origin + to_months(CAST(k.step AS INTEGER)))::DATE AS ds,
       CASE WHEN s.n >= 12 THEN h.y END AS seasonal_naive
FROM s CROSS JOIN range(1, 13) k(step)
LEFT JOIN h ON h.market_code = s.market_code AND h.product_code = s.product_code
           AND h.pos = s.n + k.step - 12
