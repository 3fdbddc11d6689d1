-- uses: features, feature_csv_load
SELECT city_id, event_time,
       CASE WHEN line_no IS NULL THEN 'kept' WHEN count(*) OVER same_key = 2 THEN 'updated' ELSE 'inserted' END AS row_change,
       city, ow_aqi, aqi_score, aqi_category, primary_pollutant, co, nitric_oxide, no2, o3, so2, pm2_5, pm10, nh3,
       temperature, feels_like, pressure, humidity, wind_speed, wind_deg, clouds,
       aqi_lag_1h, aqi_rolling_3h, aqi_rolling_24h, aqi_change_rate
FROM (SELECT * FROM features UNION ALL BY NAME SELECT * FROM feature_csv_load)
WINDOW same_key AS (PARTITION BY city_id, event_time)
QUALIFY line_no IS NOT NULL OR count(*) OVER same_key = 1
