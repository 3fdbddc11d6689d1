-- uses: features
SELECT city_id, count(aqi_score) AS score_count, avg(aqi_score) AS mean_score, stddev_samp(aqi_score) AS std_score,
       min(aqi_score) AS min_score, quantile_cont(aqi_score, 0.1) AS p10, quantile_cont(aqi_score, 0.25) AS p25,
       quantile_cont(aqi_score, 0.5) AS p50, quantile_cont(aqi_score, 0.75) AS p75, quantile_cont(aqi_score, 0.9) AS p90,
       max(aqi_score) AS max_score
FROM features
GROUP BY city_id
