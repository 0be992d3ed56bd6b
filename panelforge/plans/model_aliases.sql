-- Distinct model names with their report alias and flags.
WITH m AS (
  SELECT tsmodel, upper(regexp_replace(tsmodel, '[^A-Za-z0-9_]', '_', 'g')) AS alias, count(*) AS n_rows
  FROM long_forecasts WHERE tsmodel IS NOT NULL GROUP BY tsmodel
)
SELECT tsmodel, alias, count(*) OVER (PARTITION BY alias) > 1 AS collides,
       regexp_matches(alias, '^[0-9]') AS starts_with_digit, n_rows
FROM m
