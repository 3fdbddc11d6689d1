-- uses: refreshed, feature_values=by_feature(refreshed)
WITH candidates AS (
    SELECT * FROM feature_values
    WHERE feature NOT IN ('nitric_oxide', 'day', 'month', 'is_weekend', 'forecast_horizon')
    QUALIFY feature_no > 15 OR avg((value IS NULL)::INTEGER) OVER (PARTITION BY city_id, feature) <= 0.5
),
correlations AS (
    SELECT city_id, feature, round(corr(value, aqi_score), 9) AS correlation, count(*) AS pair_count
    FROM candidates
    WHERE value IS NOT NULL AND aqi_score IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT value) > 1 AND count(DISTINCT aqi_score) > 1
)
SELECT city_id, row_number() OVER (PARTITION BY city_id ORDER BY abs(correlation) DESC, feature)::INTEGER AS correlation_rank,
       feature, correlation, pair_count
FROM correlations
QUALIFY correlation_rank <= 12
