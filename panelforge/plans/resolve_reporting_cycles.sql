-- Reporting cycle labels validated, with run start, cut date and horizon.
WITH r AS (
  SELECT request_id, reporting_cycle,
         coalesce(regexp_full_match(reporting_cycle, '\s*(\d{4})MF([1-9]|1[0-2])\s*'), false) AS is_valid
  FROM run_requests
)
SELECT request_id, reporting_cycle, is_valid,
       CASE WHEN is_valid THEN CAST(regexp_extract(reporting_cycle, '^\s*(\d{4})MF([1-9]|1[0-2])\s*$', 1) AS INTEGER) END AS cycle_year,
       CASE WHEN is_valid THEN CAST(regexp_extract(reporting_cycle, '^\s*(\d{4})MF([1-9]|1[0-2])\s*$', 2) AS INTEGER) END AS cycle_month,
       CASE WHEN is_valid THEN DATE '2017-01-31' END AS date_start,
       CASE WHEN is_valid THEN make_date(CAST(regexp_extract(reporting_cycle, '^\s*(\d{4})MF([1-9]|1[0-2])\s*$', 1) AS INTEGER), 12, 31) END AS date_cut,
       CASE WHEN is_valid THEN 12 - CAST(regexp_extract(reporting_cycle, '^\s*(\d{4})MF([1-9]|1[0-2])\s*$', 2) AS INTEGER) END AS forecast_horizon
FROM r
