SELECT * REPLACE (time_bucket(INTERVAL 1 HOUR, event_time) AS event_time), event_time AS measured_at
FROM $rows
WHERE event_time IS NOT NULL
