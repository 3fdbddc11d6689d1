-- uses: history_backfill_job
SELECT city_id, count(event_time) AS rows_inserted, 1441::BIGINT AS expected_hours, 1441 - rows_inserted AS missing_hours,
       count(coalesce(temperature, feels_like, pressure, humidity, wind_speed, wind_deg, clouds)) / count(*)
           AS weather_coverage_fraction,
       if(weather_coverage_fraction >= 0.5, 'cached_hourly_weather',
          'weather_sparse_training_excludes_high_missingness_columns') AS weather_strategy
FROM (SELECT DISTINCT city_id FROM pollution_responses WHERE endpoint = 'history')
LEFT JOIN history_backfill_job USING (city_id)
GROUP BY city_id
