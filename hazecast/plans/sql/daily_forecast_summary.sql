-- uses: newest_runs, local_hours=localized(newest_runs)
SELECT city_id, local_date, count(*) AS hour_count, min(predicted_aqi_score) AS min_score,
       avg(predicted_aqi_score) AS mean_score, max(predicted_aqi_score) AS max_score,
       arg_max(aqi_category, predicted_aqi_score) AS aqi_category
FROM local_hours
WHERE predicted_aqi_score IS NOT NULL
GROUP BY city_id, local_date
