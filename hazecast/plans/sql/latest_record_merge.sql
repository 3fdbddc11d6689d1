-- uses: newest_readings
WITH merged AS (
    SELECT newest_readings.*, temperature, feels_like, pressure, humidity, wind_speed, wind_deg, clouds,
           TIMESTAMPTZ '2025-04-01 00:00:00+00' AS updated_at,
           if(latest_records.city_id IS NULL, 'inserted', 'updated') AS row_change
    FROM newest_readings LEFT JOIN latest_records ON latest_records.city_id = newest_readings.city_id
    UNION ALL BY NAME
    SELECT *, 'kept' AS row_change FROM latest_records WHERE city_id NOT IN (SELECT city_id FROM newest_readings)
)
SELECT city_id, event_time, ow_aqi,
       if(isfinite(co), co, NULL) AS co,
       if(isfinite(nitric_oxide), nitric_oxide, NULL) AS nitric_oxide,
       if(isfinite(no2), no2, NULL) AS no2,
       if(isfinite(o3), o3, NULL) AS o3,
       if(isfinite(so2), so2, NULL) AS so2,
       if(isfinite(pm2_5), pm2_5, NULL) AS pm2_5,
       if(isfinite(pm10), pm10, NULL) AS pm10,
       if(isfinite(nh3), nh3, NULL) AS nh3,
       if(isfinite(temperature), temperature, NULL) AS temperature,
       if(isfinite(feels_like), feels_like, NULL) AS feels_like,
       if(isfinite(pressure), pressure, NULL) AS pressure,
       if(isfinite(humidity), humidity, NULL) AS humidity,
       if(isfinite(wind_speed), wind_speed, NULL) AS wind_speed,
       if(isfinite(wind_deg), wind_deg, NULL) AS wind_deg,
       if(isfinite(clouds), clouds, NULL) AS clouds,
       updated_at, row_change
FROM merged
