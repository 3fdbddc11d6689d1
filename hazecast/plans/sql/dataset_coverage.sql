-- uses: refreshed
SELECT city_id, count(*) AS row_count, min(event_time) AS first_time, max(event_time) AS last_time, event_timezone,
       avg(aqi_score) AS mean_score, max(aqi_score) AS max_score,
       bool_and(list_count([temperature, feels_like, pressure, humidity, wind_speed, wind_deg, clouds]) = 7) AS weather_complete
FROM refreshed
GROUP BY city_id, event_timezone
