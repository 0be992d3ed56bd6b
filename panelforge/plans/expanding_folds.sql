-- Six expanding backtest folds per eligible series.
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
), kept AS (
  SELECT market_code, product_code, ds, y,
         row_number() OVER (PARTITION BY market_code, product_code ORDER BY ds) - 1 AS pos,
         count(*) OVER (PARTITION BY market_code, product_code) AS n,
         min(y) OVER (PARTITION BY market_code, product_code) < max(y) OVER (PARTITION BY market_code, product_code) AS varied
  FROM cp WHERE y > 0
), folds AS (
  SELECT k.*, f.split_key, n - 42 AS l FROM kept k, range(0, 6) f(split_key)
  WHERE varied AND n >= 54
)
SELECT market_code, product_code, CAST(split_key AS INTEGER) AS split_key,
       any_value(6 * split_key + l) AS n_train,
       min(ds) AS train_start,
       max(ds) FILTER (WHERE pos < 6 * split_key + l) AS cutoff,
       min(ds) FILTER (WHERE pos >= 6 * split_key + l AND pos < 6 * split_key + l + 12) AS test_start,
       max(ds) FILTER (WHERE pos >= 6 * split_key + l AND pos < 6 * split_key + l + 12) AS test_end
FROM folds GROUP BY market_code, product_code, split_key
