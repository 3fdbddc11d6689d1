-- uses: readings, subscored_readings=subscored(readings), scored_readings=scored(subscored_readings)
SELECT reading_id, city_id, event_time, aqi_score, aqi_category, primary_pollutant FROM scored_readings
