-- The next twelve month ends after each series' last stored date.
WITH o AS (SELECT market_code, product_code, max(ds) AS origin FROM volume_obs GROUP BY ALL)
SELECT market_code, product_code, origin, CAST(s.step AS INTEGER) AS step,
       last_day(last_day(origin + INTERVAL 1 DAY) + to_months(CAST(s.step - 1 AS INTEGER)))::DATE AS ds
FROM o, range(1, 13) s(step)
