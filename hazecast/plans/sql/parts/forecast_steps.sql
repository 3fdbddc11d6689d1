-- uses: forecast_input_frame, recent_series
SELECT forecast_input_frame.*, 0 AS block, coalesce(series, [100::DOUBLE]) AS start
FROM forecast_input_frame LEFT JOIN recent_series USING (city_id)
