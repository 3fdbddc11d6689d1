-- uses: scored_items
SELECT city_id, event_time, response_id, item_no, ow_aqi, aqi_score, aqi_category, primary_pollutant,
       co, nitric_oxide, no2, o3, so2, pm2_5, pm10, nh3
FROM scored_items
WHERE endpoint IN ('current', 'history')
QUALIFY row_number() OVER (PARTITION BY city_id, event_time ORDER BY response_id DESC, item_no DESC) = 1
