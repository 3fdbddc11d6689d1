-- uses: hourly_readings_clean
SELECT city_id, min(event_time) AS first_hour, max(event_time) AS last_hour,
       (epoch_us(last_hour) - epoch_us(first_hour)) // 3600000000 + 1 AS expected_hours, count(*) AS observed_hours,
       expected_hours - observed_hours AS missing_hours
FROM hourly_readings_clean
GROUP BY city_id
