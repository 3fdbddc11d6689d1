-- uses: refreshed, feature_values=by_feature(refreshed)
SELECT city_id, feature AS pollutant, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, median(value) AS median_value, max(value) AS max_value
FROM feature_values
WHERE feature IN ('pm2_5', 'pm10', 'co', 'no2', 'o3', 'so2', 'nh3')
GROUP BY ALL
