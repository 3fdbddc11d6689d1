-- uses: terms, feature_names
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT city_id, block, forecast_horizon, event_time, aqi_score, entry_id, start,
           intercept + sum(weight * coalesce([co, nitric_oxide, no2, o3, so2, pm2_5, pm10, nh3,
               temperature, feels_like, pressure, humidity, wind_speed, wind_deg, clouds, hour, day, month, weekday, is_weekend,
               0, 0, 0, 0, forecast_horizon][feature_no], 0)) AS known_part,
           sum(if(feature = 'aqi_lag_1h', weight, 0)) AS lag_weight,
           sum(if(feature = 'aqi_rolling_3h', weight, 0)) AS short_weight,
           sum(if(feature = 'aqi_rolling_24h', weight, 0)) AS long_weight,
           sum(if(feature = 'aqi_change_rate', weight, 0)) AS change_weight
    FROM $rows JOIN terms USING (city_id) JOIN feature_names USING (feature)
    GROUP BY city_id, block, forecast_horizon, event_time, aqi_score, entry_id, start, intercept
),
progress(city_id, block, forecast_horizon, newest_first) AS (
    SELECT city_id, block, 0, list_reverse(start) FROM steps WHERE forecast_horizon = 1
    UNION ALL
    SELECT steps.city_id, steps.block, steps.forecast_horizon,
           [least(greatest(known_part + lag_weight * newest_first[1] + short_weight * list_avg(newest_first[:3])
                           + long_weight * list_avg(newest_first[:24])
                           + change_weight * coalesce(newest_first[1] - newest_first[2], 0), 0), 500)] || newest_first
    FROM progress JOIN steps ON steps.city_id = progress.city_id AND steps.block = progress.block
                            AND steps.forecast_horizon = progress.forecast_horizon + 1
)
SELECT steps.*, newest_first[1] AS predicted_aqi_score, list_reverse(newest_first[2:]) AS series
FROM steps JOIN progress USING (city_id, block, forecast_horizon)
