-- uses: features
SELECT city_id, row_number() OVER (PARTITION BY city_id ORDER BY aqi_score DESC, event_time)::INTEGER AS score_rank,
       event_time, aqi_score, aqi_category, primary_pollutant, pm2_5, pm10
FROM features
WHERE aqi_score IS NOT NULL
QUALIFY score_rank <= 10
