WITH clean AS (
    SELECT reporting, runtime_timestamp, market_code, product_code, ds, tsmodel, features_mapping,
           CASE WHEN isnan(actuals) THEN NULL ELSE actuals END AS actuals,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM long_forecasts
    WHERE tsmodel IS NOT NULL
), forecasts AS (
    SELECT * EXCLUDE (value), max(value) AS value
    FROM clean
    GROUP BY ALL
), scored AS (
    SELECT *, value - actuals AS e
    FROM forecasts
)
SELECT reporting, runtime_timestamp, market_code, tsmodel,
       count(*) AS n_forecasts,
       count(e) AS n_scored,
       avg(abs(e)) AS mae,
       avg(e) AS bias,
       sum(abs(e)) / nullif(sum(abs(actuals)) FILTER (WHERE e IS NOT NULL), 0) AS wape
FROM scored
GROUP BY reporting, runtime_timestamp, market_code, tsmodel
