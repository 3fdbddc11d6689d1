-- uses: observations, feature_csv_load
WITH long_copies AS (SELECT * FROM feature_csv_load QUALIFY count(*) OVER (PARTITION BY city_id) >= 48)
SELECT *, 'csv_cache' AS data_source, 0 AS forecast_horizon FROM long_copies
UNION ALL BY NAME
SELECT *, 'store' AS data_source, 0 AS forecast_horizon FROM observations
WHERE city_id NOT IN (SELECT city_id FROM long_copies)
