-- uses: scored_items
SELECT *, aqi_score AS aqi_lag_1h, aqi_score AS aqi_rolling_3h, aqi_score AS aqi_rolling_24h, 0::DOUBLE AS aqi_change_rate
FROM scored_items
WHERE endpoint = 'current'
QUALIFY row_number() OVER (PARTITION BY city_id, event_time ORDER BY response_id DESC, item_no DESC) = 1
