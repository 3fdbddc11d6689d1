-- uses: predictions, labelled_predictions=labelled(predictions)
SELECT city_id, created_at, count(*) AS prediction_rows, count(*) FILTER (predicted_aqi_score >= 101) AS alert_rows,
       count(*) FILTER (alert_level = 'sensitive_groups') AS sensitive_groups_rows,
       count(*) FILTER (alert_level = 'unhealthy') AS unhealthy_rows,
       count(*) FILTER (alert_level = 'very_unhealthy') AS very_unhealthy_rows,
       count(*) FILTER (alert_level = 'hazardous') AS hazardous_rows
FROM labelled_predictions
GROUP BY ALL
