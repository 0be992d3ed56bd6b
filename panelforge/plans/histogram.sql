-- Fifteen equal-width bins per numeric column of the raw volume table.
WITH long AS (
  SELECT column_name, value FROM (
    UNPIVOT (SELECT y, var1, var2, var3, var4, var5 FROM volume_obs)
    ON y, var1, var2, var3, var4, var5 INTO NAME column_name VALUE value)
  WHERE value IS NOT NULL AND NOT isnan(value)
), b AS (
  SELECT column_name,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM long GROUP BY column_name
), binned AS (
  SELECT l.column_name, least(15, CAST(floor(15 * (value - lo) / (hi - lo)) AS INTEGER) + 1) AS bin
  FROM long l JOIN b USING (column_name)
), grid AS (
  SELECT column_name, lo, hi, CAST(g.bin AS INTEGER) AS bin FROM b, range(1, 16) g(bin)
)
SELECT grid.column_name, grid.bin, lo + (grid.bin - 1) * (hi - lo) / 15 AS bin_low,
       lo + grid.bin * (hi - lo) / 15 AS bin_high, count(binned.bin) AS n
FROM grid LEFT JOIN binned ON grid.column_name = binned.column_name AND grid.bin = binned.bin
GROUP BY grid.column_name, grid.bin, lo, hi
