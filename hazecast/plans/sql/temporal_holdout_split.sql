-- uses: features
SELECT city_id, event_time, aqi_score,
       if(row_number() OVER (ORDER BY event_time, city_id)
              <= least(greatest(1, floor(0.8 * count(*) OVER ())), count(*) OVER () - 1), 'train', 'test') AS split
FROM features
WHERE aqi_score IS NOT NULL
