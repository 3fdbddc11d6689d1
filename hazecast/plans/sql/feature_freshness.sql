-- uses: latest_observation
SELECT city_id, event_time AS latest_event_time, event_time_local AS latest_event_time_local,
       CASE WHEN event_time IS NOT NULL
            THEN greatest(0, (epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(event_time)) / 60e6)
       END AS age_minutes,
       CASE WHEN age_minutes <= 180 THEN 'fresh' WHEN age_minutes > 180 THEN 'stale' ELSE 'unknown' END AS freshness
FROM latest_observation
