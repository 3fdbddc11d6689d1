-- uses: scored_items
SELECT newest.*, row_number() OVER (PARTITION BY city_id ORDER BY event_time, item_no)::INTEGER AS forecast_horizon
FROM (
    SELECT * FROM scored_items WHERE endpoint = 'forecast' QUALIFY response_id = max(response_id) OVER (PARTITION BY city_id)
) AS newest
LEFT JOIN cities USING (city_id)
QUALIFY forecast_horizon <= if(coalesce(forecast_hours, 0) = 0, 72, least(greatest(forecast_hours, 1), 72))
