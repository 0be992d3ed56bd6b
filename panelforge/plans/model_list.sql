-- Sorted, comma-joined model names with their aliases.
WITH m AS (SELECT DISTINCT tsmodel FROM long_forecasts WHERE tsmodel IS NOT NULL)
SELECT count(*) AS n_models,
       string_agg('''' || tsmodel || ''' AS ' || upper(regexp_replace(tsmodel, '[^A-Za-z0-9_]', '_', 'g')),
                  ', ' ORDER BY tsmodel::BLOB) AS model_list
FROM m
