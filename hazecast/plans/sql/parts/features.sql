SELECT city_id, event_time, ow_aqi, aqi_category, primary_pollutant,
       if(isfinite(aqi_score), aqi_score, NULL) AS aqi_score,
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
       if(isfinite(aqi_lag_1h), aqi_lag_1h, NULL) AS aqi_lag_1h,
       if(isfinite(aqi_rolling_3h), aqi_rolling_3h, NULL) AS aqi_rolling_3h,
       if(isfinite(aqi_rolling_24h), aqi_rolling_24h, NULL) AS aqi_rolling_24h,
       if(isfinite(aqi_change_rate), aqi_change_rate, NULL) AS aqi_change_rate
FROM stored_features
