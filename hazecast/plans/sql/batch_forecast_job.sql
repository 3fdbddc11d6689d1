-- uses: refreshed_predictions, prediction_table=labelled(refreshed_predictions)
SELECT city_id, event_time, forecast_horizon, predicted_aqi_score, predicted_aqi_level, aqi_category, alert_level,
       primary_pollutant, created_at, is_new
FROM prediction_table
