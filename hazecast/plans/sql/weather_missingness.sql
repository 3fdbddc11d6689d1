-- uses: refreshed, feature_values=by_feature(refreshed)
SELECT city_id, feature, count(*) - count(value) AS missing_rows, 100 * missing_rows / count(*) AS missing_pct,
       row_number() OVER (PARTITION BY city_id ORDER BY count(value), feature_no)::INTEGER AS missing_rank,
       count(coalesce(temperature, feels_like, pressure, humidity, wind_speed, wind_deg, clouds)) / count(*)
           AS weather_coverage_fraction
FROM feature_values
WHERE feature_no BETWEEN 9 AND 15
GROUP BY city_id, feature, feature_no
