SELECT city_id,
       row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, primary_pollutant NULLS LAST)::INTEGER AS pollutant_rank,
       primary_pollutant, count(*) AS row_count
FROM stored_features
GROUP BY city_id, primary_pollutant
QUALIFY pollutant_rank <= 10
