-- Sample autocorrelation by lag for every series.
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
  SELECT market_code, product_code, y,
         row_number() OVER (PARTITION BY market_code, product_code ORDER BY ds) - 1 AS t,
         count(*) OVER (PARTITION BY market_code, product_code) AS n,
         y - avg(y) OVER (PARTITION BY market_code, product_code) AS c
  FROM cp WHERE y IS NOT NULL
), den AS (
  SELECT market_code, product_code, any_value(n) AS n, sum(c * c) AS d,
         least(CAST(floor(10 * log10(any_value(n))) AS BIGINT), any_value(n) - 1) AS kmax
  FROM h GROUP BY ALL
), lags AS (
  SELECT d.market_code, d.product_code, d.n, d.d, CAST(k.lag AS INTEGER) AS lag
  FROM den d, range(0, 200) k(lag) WHERE k.lag <= d.kmax
), acf AS (
  SELECT l.market_code, l.product_code, l.lag, l.n AS nobs,
         CASE WHEN l.d > 0 THEN sum(a.c * b.c) / l.d END AS autocorrelation
  FROM lags l
  JOIN h a ON a.market_code = l.market_code AND a.product_code = l.product_code AND a.t >= l.lag
  JOIN h b ON b.market_code = l.market_code AND b.product_code = l.product_code AND b.t = a.t - l.lag
  GROUP BY l.market_code, l.product_code, l.lag, l.n, l.d
)
SELECT market_code, product_code, lag, nobs, autocorrelation FROM acf
