-- Codes that the master tables lack, with the only master code of the same plain form.
WITH found AS (
  SELECT 'volume_obs' AS table_name, 'market_code' AS column_name, market_code AS code FROM volume_obs
  UNION ALL SELECT 'volume_obs', 'product_code', product_code FROM volume_obs
  UNION ALL SELECT 'planned_drivers', 'market_code', market_code FROM planned_drivers
  UNION ALL SELECT 'planned_drivers', 'product_code', product_code FROM planned_drivers
  UNION ALL SELECT 'long_forecasts', 'market_code', market_code FROM long_forecasts
  UNION ALL SELECT 'long_forecasts', 'product_code', product_code FROM long_forecasts),
master AS (
  SELECT 'market_code' AS column_name, market_code AS code FROM markets
  UNION SELECT 'product_code', product_code FROM products),
counts AS (
  SELECT table_name, column_name, code, count(*) AS n_rows FROM found
  WHERE code IS NOT NULL GROUP BY ALL)
SELECT table_name, column_name, code, n_rows,
       (SELECT CASE WHEN count(*) = 1 THEN min(m.code) END FROM master m
        WHERE m.column_name = c.column_name
          AND lower(regexp_replace(m.code, '^\s+|\s+$', '', 'g'))
            = lower(regexp_replace(c.code, '^\s+|\s+$', '', 'g'))) AS suggested_code
FROM counts c
WHERE NOT EXISTS (SELECT 1 FROM master m WHERE m.column_name = c.column_name AND m.code = c.code)
