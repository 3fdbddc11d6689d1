-- uses: observations
SELECT here.city_id, here.event_time, here.aqi_score,
       coalesce(arg_max(past.aqi_score, past.event_time) FILTER (past.event_time >= here.event_time - INTERVAL 1 HOUR),
                here.aqi_score) AS aqi_lag_1h,
       coalesce(avg(past.aqi_score) FILTER (past.event_time >= here.event_time - INTERVAL 3 HOUR), aqi_lag_1h)
           AS aqi_rolling_3h,
       coalesce(avg(past.aqi_score), aqi_lag_1h) AS aqi_rolling_24h,
       coalesce(here.aqi_score - aqi_lag_1h, 0) AS aqi_change_rate,
       count(past.aqi_score) AS scores_in_24h
FROM observations AS here
LEFT JOIN observations AS past
       ON past.city_id = here.city_id AND past.aqi_score IS NOT NULL
      AND past.event_time >= here.event_time - INTERVAL 24 HOUR AND past.event_time < here.event_time
GROUP BY here.city_id, here.event_time, here.aqi_score
