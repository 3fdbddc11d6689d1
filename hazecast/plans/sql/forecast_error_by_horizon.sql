-- uses: prediction_labels, predicted_hours=by_hour(prediction_labels), features, observed_hours=by_hour(features)
WITH observed AS (
    SELECT city_id, event_time, arg_max(aqi_score, measured_at) AS observed_score
    FROM observed_hours WHERE aqi_score IS NOT NULL GROUP BY ALL
)
SELECT forecast_horizon, count(*) AS pair_count, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae, avg(miss) AS bias,
       count(*) FILTER (warned AND happened) AS alert_hits, count(*) FILTER (warned AND NOT happened) AS false_alerts,
       count(*) FILTER (happened AND NOT warned) AS missed_alerts
FROM (
    SELECT prediction_id, predicted_aqi_score - observed_score AS miss, predicted_aqi_score >= 101 AS warned,
           observed_score >= 101 AS happened
    FROM predicted_hours JOIN observed USING (city_id, event_time)
)
JOIN prediction_log USING (prediction_id)
WHERE miss IS NOT NULL
GROUP BY forecast_horizon
