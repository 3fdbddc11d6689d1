-- uses: pollution_texts, forecast_weather_texts, current_weather_texts
WITH responses AS (
    SELECT 'pollution' AS feed, *, response_id IN (SELECT response_id FROM pollution_texts) AS has_items
    FROM pollution_bodies
    UNION ALL
    SELECT 'weather', *, response_id IN (SELECT response_id FROM forecast_weather_texts)
                         OR response_id IN (SELECT response_id FROM current_weather_texts)
    FROM weather_bodies WHERE endpoint IN ('current', 'forecast')
)
SELECT feed, response_id, 0 AS item_no, city_id, endpoint,
       CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty_body'
            WHEN body IS NULL THEN 'not_json_object' ELSE 'no_items' END AS reason
FROM responses WHERE NOT has_items
UNION ALL
SELECT 'pollution', response_id, item_no, city_id, endpoint, 'bad_time' FROM pollution_texts WHERE event_time IS NULL
UNION ALL
SELECT 'weather', response_id, item_no, city_id, endpoint, 'bad_time' FROM forecast_weather_texts WHERE event_time IS NULL
