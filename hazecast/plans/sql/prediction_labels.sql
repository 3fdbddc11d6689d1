-- uses: predictions, labelled_predictions=labelled(predictions)
SELECT prediction_id, city_id, event_time, predicted_aqi_score, predicted_aqi_level, aqi_category, color, alert_severity,
       alert_level, alert_text
FROM labelled_predictions
