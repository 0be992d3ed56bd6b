-- Frequency and rank of every value of the raw volume table's text columns.
WITH long AS (
  SELECT 'market_code' AS column_name, market_code AS value FROM volume_obs
  UNION ALL SELECT 'product_code', product_code FROM volume_obs
  UNION ALL SELECT 'source_batch', source_batch FROM volume_obs
), counts AS (
  SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL
)
SELECT column_name, value, n,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value::BLOB) AS rank
FROM counts
