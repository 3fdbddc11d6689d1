-- uses: prediction_table_upsert, recursive_forecast
SELECT * FROM (
    SELECT *, false AS is_new FROM prediction_table_upsert
    UNION ALL BY NAME
    SELECT recursive_forecast.*, primary_pollutant, TIMESTAMPTZ '2025-04-01 00:00:00+00' AS created_at, true AS is_new
    FROM recursive_forecast JOIN forecast_input_frame USING (city_id, forecast_horizon)
)
QUALIFY row_number() OVER (PARTITION BY city_id, event_time ORDER BY is_new DESC, forecast_horizon DESC) = 1
