-- uses: refreshed
SELECT city_id, hour AS local_hour, count(aqi_score) AS score_count, avg(aqi_score) AS mean_score,
       min(aqi_score) AS min_score, max(aqi_score) AS max_score
FROM refreshed
GROUP BY ALL
