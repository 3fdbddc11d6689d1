SELECT city_id,
       row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, aqi_category NULLS LAST)::INTEGER AS category_rank,
       aqi_category, count(*) AS row_count
FROM stored_features
GROUP BY city_id, aqi_category
