-- uses: unscored_features, subscored_features=subscored(unscored_features), scored_features=scored(subscored_features)
SELECT city_id, event_time, stored, score AS aqi_score, primary_pollutant,
       CASE WHEN score <= 50 THEN 'Good' WHEN score <= 100 THEN 'Moderate'
            WHEN score <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN score <= 200 THEN 'Unhealthy'
            WHEN score <= 300 THEN 'Very Unhealthy' WHEN score > 300 THEN 'Hazardous' END AS aqi_category
FROM (SELECT *, coalesce(round_even(worst, 0), trunc(stored.aqi_score), 0) AS score FROM scored_features)
