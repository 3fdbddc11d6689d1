SELECT table_name, city_id, count(*) AS row_count, count(*) - count(event_time) AS null_time_rows,
       count(DISTINCT event_time) AS distinct_keys, count(DISTINCT event_time) FILTER (copies > 1) AS repeated_keys,
       row_count - null_time_rows - distinct_keys AS surplus_rows, null_time_rows = 0 AND surplus_rows = 0 AS key_ok
FROM (
    SELECT *, count(*) OVER (PARTITION BY table_name, city_id, event_time) AS copies
    FROM (
        SELECT 'air_readings' AS table_name, city_id, event_time FROM air_readings
        UNION ALL SELECT 'weather_readings', city_id, event_time FROM weather_readings
        UNION ALL SELECT 'stored_features', city_id, event_time FROM stored_features
        UNION ALL SELECT 'prediction_log', city_id, event_time FROM prediction_log
    )
)
GROUP BY table_name, city_id
