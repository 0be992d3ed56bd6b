-- Stored forecasts with the current volume of their month as actuals, where it is known.
WITH observed AS (
  SELECT market_code, product_code, last_day(ds) AS month,
         arg_max(struct_pack(y := CASE WHEN isnan(y) THEN NULL ELSE y END), (loaded_at, ds)).y AS y
  FROM volume_obs GROUP BY ALL)
SELECT f.market_code, f.product_code, f.ds, coalesce(o.y, f.actuals) AS actuals, f.features_mapping,
       f.reporting, f.runtime_timestamp, f.tsmodel, f.value
FROM long_forecasts f LEFT JOIN observed o
  ON f.market_code = o.market_code AND f.product_code = o.product_code AND last_day(f.ds) = o.month
