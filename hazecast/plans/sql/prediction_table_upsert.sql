-- uses: predictions
SELECT city_id, event_time, prediction_id, created_at, forecast_horizon, predicted_aqi_score, primary_pollutant
FROM predictions
QUALIFY prediction_id = max(prediction_id) OVER (PARTITION BY city_id, event_time)
