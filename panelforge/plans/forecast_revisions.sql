-- Each stored forecast beside the last one of an earlier run that has a value.
WITH forecasts AS (
  SELECT reporting, runtime_timestamp, market_code, product_code, ds, tsmodel,
         max(value) FILTER (WHERE NOT isnan(value)) AS value
  FROM long_forecasts WHERE tsmodel IS NOT NULL GROUP BY ALL),
earlier AS (
  SELECT f.reporting, f.runtime_timestamp, f.market_code, f.product_code, f.ds, f.tsmodel,
         p.runtime_timestamp AS previous_runtime, p.value AS previous_value,
         row_number() OVER (
           PARTITION BY f.reporting, f.runtime_timestamp, f.market_code, f.product_code, f.ds, f.tsmodel
           ORDER BY p.runtime_timestamp DESC, p.reporting DESC NULLS LAST) AS rn
  FROM forecasts f JOIN forecasts p
    ON f.market_code IS NOT DISTINCT FROM p.market_code AND f.product_code IS NOT DISTINCT FROM p.product_code
   AND f.ds IS NOT DISTINCT FROM p.ds AND f.tsmodel = p.tsmodel
   AND p.runtime_timestamp < f.runtime_timestamp AND p.value IS NOT NULL)
SELECT f.reporting, f.runtime_timestamp, f.market_code, f.product_code, f.ds, f.tsmodel, f.value,
       e.previous_runtime, e.previous_value, f.value - e.previous_value AS change
FROM forecasts f LEFT JOIN earlier e
  ON e.rn = 1 AND f.reporting IS NOT DISTINCT FROM e.reporting AND f.runtime_timestamp = e.runtime_timestamp
 AND f.market_code IS NOT DISTINCT FROM e.market_code AND f.product_code IS NOT DISTINCT FROM e.product_code
 AND f.ds IS NOT DISTINCT FROM e.ds AND f.tsmodel = e.tsmodel
