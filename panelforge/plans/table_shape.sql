-- Rows, columns, cells and missing cells of every raw input table.
SELECT 'markets' AS table_name, count(*) AS n_rows, 6 AS n_columns, count(*) * 6 AS n_cells,
       sum((market_code IS NULL)::INT + (market_name IS NULL)::INT + (region_code IS NULL)::INT
           + (currency_code IS NULL)::INT + (opened_on IS NULL)::INT + (is_active IS NULL)::INT) AS n_missing_cells
FROM markets
UNION ALL
SELECT 'products', count(*), 7, count(*) * 7,
       sum((product_code IS NULL)::INT + (product_name IS NULL)::INT + (family IS NULL)::INT
           + (brand IS NULL)::INT + (pack_size_ml IS NULL)::INT + (launch_month IS NULL)::INT
           + (status IS NULL)::INT)
FROM products
UNION ALL
SELECT 'volume_obs', count(*), 11, count(*) * 11,
       sum((market_code IS NULL)::INT + (product_code IS NULL)::INT + (ds IS NULL)::INT
           + (y IS NULL OR isnan(y))::INT + (var1 IS NULL OR isnan(var1))::INT
           + (var2 IS NULL OR isnan(var2))::INT + (var3 IS NULL OR isnan(var3))::INT
           + (var4 IS NULL OR isnan(var4))::INT + (var5 IS NULL OR isnan(var5))::INT
           + (source_batch IS NULL)::INT + (loaded_at IS NULL)::INT)
FROM volume_obs
UNION ALL
SELECT 'planned_drivers', count(*), 10, count(*) * 10,
       sum((market_code IS NULL)::INT + (product_code IS NULL)::INT + (ds IS NULL)::INT
           + (plan_version IS NULL)::INT + (created_at IS NULL)::INT
           + (var1 IS NULL OR isnan(var1))::INT + (var2 IS NULL OR isnan(var2))::INT
           + (var3 IS NULL OR isnan(var3))::INT + (var4 IS NULL OR isnan(var4))::INT
           + (var5 IS NULL OR isnan(var5))::INT)
FROM planned_drivers
UNION ALL
SELECT 'long_forecasts', count(*), 9, count(*) * 9,
       sum((market_code IS NULL)::INT + (product_code IS NULL)::INT + (ds IS NULL)::INT
           + (actuals IS NULL OR isnan(actuals))::INT + (features_mapping IS NULL)::INT
           + (reporting IS NULL)::INT + (runtime_timestamp IS NULL)::INT + (tsmodel IS NULL)::INT
           + (value IS NULL OR isnan(value))::INT)
FROM long_forecasts
UNION ALL
SELECT 'run_requests', count(*), 6, count(*) * 6,
       sum((request_id IS NULL)::INT + (reporting_cycle IS NULL)::INT + (submitted_at IS NULL)::INT
           + (market_scope IS NULL)::INT + (requested_via IS NULL)::INT + (notes IS NULL)::INT)
FROM run_requests
UNION ALL
SELECT 'upload_lines', count(*), 4, count(*) * 4,
       sum((upload_id IS NULL)::INT + (file_name IS NULL)::INT + (line_no IS NULL)::INT
           + (line IS NULL)::INT)
FROM upload_lines
