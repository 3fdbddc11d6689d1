-- uses: features, feature_csv_load
SELECT city_id, event_time, row_number() OVER (PARTITION BY city_id ORDER BY event_time)::INTEGER AS row_no, data_source,
       aqi_score, aqi_category, primary_pollutant, co, nitric_oxide, no2, o3, so2, pm2_5, pm10, nh3,
       temperature, feels_like, pressure, humidity, wind_speed, wind_deg, clouds
FROM (
    SELECT * FROM (
        SELECT *, 'store' AS data_source FROM features
        UNION ALL BY NAME
        SELECT *, 'csv_cache' AS data_source FROM feature_csv_load WHERE city_id NOT IN (SELECT city_id FROM features)
    )
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY event_time DESC) <= 24
)
