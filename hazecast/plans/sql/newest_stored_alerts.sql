SELECT row_number() OVER (ORDER BY event_time DESC, alert_id DESC)::INTEGER AS alert_no, alert_id, city_id, city, event_time,
       created_at, if(isfinite(predicted_aqi_score), predicted_aqi_score, NULL) AS predicted_aqi_score, alert_level,
       primary_pollutant
FROM stored_alerts LEFT JOIN cities USING (city_id)
QUALIFY alert_no <= 20
