SELECT * EXCLUDE (previous, mean_3, mean_24),
       coalesce(previous, aqi_score) AS aqi_lag_1h,
       coalesce(mean_3, previous, aqi_score) AS aqi_rolling_3h,
       coalesce(mean_24, previous, aqi_score) AS aqi_rolling_24h,
       coalesce(aqi_score - previous, 0) AS aqi_change_rate
FROM (
    SELECT *,
           lag(aqi_score) OVER history AS previous,
           avg(aqi_score) OVER (history ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS mean_3,
           avg(aqi_score) OVER (history ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS mean_24
    FROM $rows
    WINDOW history AS (PARTITION BY city_id ORDER BY event_time)
)
