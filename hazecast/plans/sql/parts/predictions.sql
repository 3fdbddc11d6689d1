SELECT * REPLACE (if(isfinite(predicted_aqi_score), predicted_aqi_score, NULL) AS predicted_aqi_score)
FROM prediction_log
