-- uses: predictions, labelled_predictions=labelled(predictions)
SELECT prediction_id, city_id, city, event_time, created_at, predicted_aqi_score, alert_level
FROM labelled_predictions LEFT JOIN cities USING (city_id)
WHERE predicted_aqi_score >= 101
