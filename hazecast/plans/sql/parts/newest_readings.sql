-- uses: readings
SELECT * FROM readings
WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY event_time DESC, reading_id DESC) = 1
