SELECT DISTINCT weather_id, city_id, event_time,
       if(isfinite(temperature), temperature, NULL) AS temperature,
       if(isfinite(feels_like), feels_like, NULL) AS feels_like,
       if(isfinite(pressure), pressure, NULL) AS pressure,
       if(isfinite(humidity), humidity, NULL) AS humidity,
       if(isfinite(wind_speed), wind_speed, NULL) AS wind_speed,
       if(isfinite(wind_deg), wind_deg, NULL) AS wind_deg,
       if(isfinite(clouds), clouds, NULL) AS clouds
FROM weather_readings
