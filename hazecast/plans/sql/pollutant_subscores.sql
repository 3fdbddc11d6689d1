-- uses: readings, subscored_readings=subscored(readings)
SELECT reading_id, pm2_5_score, pm10_score, o3_score, co_score, no2_score, so2_score FROM subscored_readings
