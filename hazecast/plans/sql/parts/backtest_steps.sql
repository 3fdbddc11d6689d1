-- uses: earlier_series
SELECT * EXCLUDE (series) REPLACE ((rows_before % 72 + 1)::INTEGER AS forecast_horizon), rows_before // 72 AS block,
       first(series) OVER (PARTITION BY city_id, rows_before // 72 ORDER BY event_time) AS start
FROM earlier_series
WHERE rows_before >= 72
