-- uses: features
WITH latest AS (SELECT * FROM features QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY event_time DESC) <= 48),
used AS (
    SELECT * FROM latest WHERE aqi_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY event_time DESC) <= 24
)
SELECT city_id, count(aqi_score)::INTEGER AS scores_used,
       if(scores_used = 0, [100::DOUBLE], list(aqi_score ORDER BY event_time)) AS series
FROM (SELECT city_id FROM cities UNION SELECT city_id FROM features) LEFT JOIN used USING (city_id)
GROUP BY city_id
