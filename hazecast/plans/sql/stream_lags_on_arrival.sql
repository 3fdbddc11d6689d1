-- uses: lag_rolling_features
SELECT *, least(row_number() OVER (PARTITION BY city_id ORDER BY event_time) - 1, 24)::INTEGER AS rows_before
FROM lag_rolling_features
