-- uses: newest_runs, features
WITH next_hour AS (
    SELECT *, max(predicted_aqi_score) OVER (PARTITION BY city_id) AS worst_forecast_score
    FROM newest_runs WHERE predicted_aqi_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY event_time, prediction_id) = 1
),
observed AS (SELECT * FROM features QUALIFY event_time = max(event_time) OVER (PARTITION BY city_id))
SELECT city_id, aqi_score AS current_score, predicted_aqi_score AS next_hour_score, worst_forecast_score,
       if(observed.aqi_category <> '', observed.aqi_category, next_hour.aqi_category) AS aqi_category,
       upper(CASE WHEN observed.primary_pollutant <> '' THEN observed.primary_pollutant
                  WHEN next_hour.primary_pollutant <> '' THEN next_hour.primary_pollutant ELSE 'unknown' END)
           AS primary_pollutant,
       CASE WHEN aqi_score IS NULL THEN color WHEN aqi_score <= 50 THEN '#2e7d32' WHEN aqi_score <= 100 THEN '#f9a825'
            WHEN aqi_score <= 150 THEN '#ef6c00' WHEN aqi_score <= 200 THEN '#c62828' WHEN aqi_score <= 300 THEN '#6a1b9a'
            ELSE '#7f1d1d' END AS color
FROM next_hour LEFT JOIN observed USING (city_id)
