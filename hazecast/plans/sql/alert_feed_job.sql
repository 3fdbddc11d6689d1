-- uses: prediction_table_upsert, stored_predictions=labelled(prediction_table_upsert)
-- uses: recursive_forecast, fresh_predictions=labelled(recursive_forecast)
WITH searched AS (
    SELECT * FROM stored_predictions QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY event_time DESC) <= 200
),
found AS (
    SELECT * FROM searched WHERE alert_severity > 0
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY event_time DESC) <= 20
),
offers AS (
    SELECT city_id, row_number() OVER (PARTITION BY city_id ORDER BY event_time DESC, alert_id DESC) AS alert_no,
           1 AS source_no, event_time, predicted_aqi_score, alert_level
    FROM stored_alerts
    UNION ALL
    SELECT found.city_id, row_number() OVER (PARTITION BY found.city_id ORDER BY found.event_time), 2, found.event_time,
           prediction_log.predicted_aqi_score, alert_level
    FROM found JOIN prediction_log USING (prediction_id)
    UNION ALL
    SELECT city_id, row_number() OVER (PARTITION BY city_id ORDER BY forecast_horizon), 3, event_time, predicted_aqi_score,
           alert_level
    FROM fresh_predictions WHERE alert_severity > 0
),
served AS (SELECT * FROM offers WHERE alert_no <= 20 QUALIFY source_no = min(source_no) OVER (PARTITION BY city_id))
SELECT city_id, coalesce(alert_no, 0)::INTEGER AS alert_no,
       coalesce(['stored_alerts', 'prediction_feature_group', 'current_forecast'][source_no], 'none') AS alert_source,
       event_time, if(isfinite(predicted_aqi_score), predicted_aqi_score, NULL) AS predicted_aqi_score, alert_level
FROM cities LEFT JOIN served USING (city_id)
