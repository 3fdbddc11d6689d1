SELECT reading.*, nearest.*
FROM $rows AS reading
LEFT JOIN LATERAL (
    SELECT weather_id, offer.event_time AS weather_time, temperature, feels_like, pressure, humidity, wind_speed, wind_deg, clouds
    FROM $rows_weather AS offer
    WHERE offer.city_id = reading.city_id
      AND abs(epoch_us(offer.event_time) - epoch_us(reading.event_time)) <= 5400000000
    ORDER BY abs(epoch_us(offer.event_time) - epoch_us(reading.event_time)), offer.event_time,
             if(offer.event_time <= reading.event_time, -weather_id, weather_id)
    LIMIT 1
) AS nearest ON true
