-- uses: newest_runs
SELECT city_id, created_at AS event_time, count(*)::INTEGER AS horizon_hours,
       list({'event_time': strftime(timezone('UTC', run.event_time), '%Y-%m-%dT%H:%M:%SZ'),
             'forecast_horizon': forecast_horizon, 'predicted_aqi_score': predicted_aqi_score,
             'aqi_category': aqi_category, 'alert_level': alert_level} ORDER BY run.event_time, prediction_id) AS predictions
FROM newest_runs AS run
GROUP BY city_id, created_at
