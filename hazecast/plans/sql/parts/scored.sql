SELECT *,
       greatest(pm2_5_score, pm10_score, o3_score, co_score, no2_score, so2_score) AS worst,
       coalesce(round_even(worst, 0), CASE WHEN ow_aqi BETWEEN 1 AND 5 THEN [25, 75, 125, 175, 250][ow_aqi] ELSE 0 END)
           AS aqi_score,
       CASE WHEN aqi_score <= 50 THEN 'Good' WHEN aqi_score <= 100 THEN 'Moderate'
            WHEN aqi_score <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN aqi_score <= 200 THEN 'Unhealthy'
            WHEN aqi_score <= 300 THEN 'Very Unhealthy' WHEN aqi_score > 300 THEN 'Hazardous' END AS aqi_category,
       CASE worst WHEN pm2_5_score THEN 'pm2_5' WHEN pm10_score THEN 'pm10' WHEN o3_score THEN 'o3'
                  WHEN co_score THEN 'co' WHEN no2_score THEN 'no2' WHEN so2_score THEN 'so2' ELSE 'unknown'
       END AS primary_pollutant
FROM $rows
