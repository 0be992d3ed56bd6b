-- Current planned regressors: latest created_at, ties to the greater version.
SELECT market_code, product_code, ds, plan_version,
       CASE WHEN isnan(var1) THEN NULL ELSE var1 END AS var1,
       CASE WHEN isnan(var2) THEN NULL ELSE var2 END AS var2,
       CASE WHEN isnan(var3) THEN NULL ELSE var3 END AS var3,
       CASE WHEN isnan(var4) THEN NULL ELSE var4 END AS var4,
       CASE WHEN isnan(var5) THEN NULL ELSE var5 END AS var5
FROM (SELECT *, row_number() OVER (PARTITION BY market_code, product_code, ds
                                   ORDER BY created_at DESC, plan_version DESC) AS rn
      FROM planned_drivers) WHERE rn = 1
