-- uses: temporal_holdout_split, lag_rolling_features
WITH guesses AS (
    SELECT aqi_score, unnest(['baseline_persistence', 'baseline_moving_average', 'baseline_train_mean']) AS candidate,
           unnest([aqi_lag_1h, aqi_rolling_24h, train_mean]) - aqi_score AS miss
    FROM temporal_holdout_split JOIN lag_rolling_features USING (city_id, event_time, aqi_score),
         (SELECT avg(aqi_score) AS train_mean FROM temporal_holdout_split WHERE split = 'train')
    WHERE split = 'test' AND train_mean IS NOT NULL
)
SELECT candidate, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       CASE WHEN count(*) = 1 THEN 0 WHEN count(DISTINCT aqi_score) = 1 THEN (rmse < 1e-9)::INTEGER
            ELSE 1 - sum(miss * miss) / (count(*) * var_pop(aqi_score)) END AS r2,
       count(*) AS test_rows
FROM guesses
GROUP BY candidate
