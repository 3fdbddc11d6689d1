-- uses: stored_by_hour=by_hour(stored_features)
WITH missing AS (
    SELECT city_id, event_time
    FROM cities, generate_series(TIMESTAMPTZ '2025-01-31 00:00:00+00', TIMESTAMPTZ '2025-04-01 00:00:00+00',
                                 INTERVAL 1 HOUR) AS expected(event_time)
    EXCEPT SELECT city_id, event_time FROM stored_by_hour
)
SELECT city_id, min(event_time) AS gap_start, max(event_time) AS gap_end, count(*) AS missing_hours
FROM (SELECT *, epoch(event_time) - 3600 * row_number() OVER (PARTITION BY city_id ORDER BY event_time) AS run FROM missing)
GROUP BY city_id, run
