-- uses: refreshed
SELECT city_id, event_time, event_timezone, local_date, hour, day, month, weekday, is_weekend, weekday_name,
       event_time_local
FROM refreshed
