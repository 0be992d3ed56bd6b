-- Backtest gate status of every current series.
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
SELECT market_code, product_code, n_kept, n_distinct_y,
       CASE WHEN n_distinct_y = 1 THEN 'flat' WHEN n_kept <= 24 THEN 'too_short'
            WHEN n_kept < 54 THEN 'too_short_for_folds' ELSE 'eligible' END AS status
FROM (SELECT market_code, product_code, count(*) FILTER (WHERE y > 0) AS n_kept,
             count(DISTINCT y) FILTER (WHERE y > 0) AS n_distinct_y
      FROM cp GROUP BY market_code, product_code)
