-- uses: recursive_forecast, forecast_input_frame, models, candidate_selection
-- uses: labelled_forecast=labelled(recursive_forecast), local_forecast=localized(labelled_forecast)
WITH described AS (
    SELECT models.*, best_candidate AS model_name,
           [line FOR line IN candidate_metrics IF line.candidate = best_candidate AND line.rmse = best_rmse][1] AS best
    FROM models JOIN candidate_selection USING (entry_id)
)
SELECT city_id, forecast_horizon, city, predicted.event_time, event_time_local, event_timezone,
       entry_id, model_version, model_name, date_trunc('second', trained_at) AS trained_at, best.rmse AS model_rmse,
       if(isfinite(best.mae), best.mae, NULL) AS model_mae, if(isfinite(best.r2), best.r2, NULL) AS model_r2,
       len(feature_columns)::INTEGER AS feature_count,
       co, nitric_oxide, no2, o3, so2, pm2_5, pm10, nh3,
       temperature, feels_like, pressure, humidity, wind_speed, wind_deg, clouds, hour, day, month, weekday, is_weekend,
       aqi_lag_1h, aqi_rolling_3h, aqi_rolling_24h, aqi_change_rate,
       primary_pollutant, predicted_aqi_score, predicted.aqi_category, alert_level
FROM local_forecast AS predicted
JOIN forecast_input_frame USING (city_id, forecast_horizon, hour, day, month, weekday, is_weekend)
JOIN described USING (city_id, entry_id)
LEFT JOIN cities USING (city_id)
