SELECT DISTINCT reading_id, city_id, event_time, received_at, ow_aqi,
       if(isfinite(co), co, NULL) AS co,
       if(isfinite(nitric_oxide), nitric_oxide, NULL) AS nitric_oxide,
       if(isfinite(no2), no2, NULL) AS no2,
       if(isfinite(o3), o3, NULL) AS o3,
       if(isfinite(so2), so2, NULL) AS so2,
       if(isfinite(pm2_5), pm2_5, NULL) AS pm2_5,
       if(isfinite(pm10), pm10, NULL) AS pm10,
       if(isfinite(nh3), nh3, NULL) AS nh3
FROM air_readings
