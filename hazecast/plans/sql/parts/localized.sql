SELECT given.*,
       coalesce(zone.name, 'UTC') AS event_timezone,
       timezone(event_timezone, given.event_time) AS wall_clock,
       wall_clock::DATE AS local_date,
       hour(wall_clock)::INTEGER AS hour,
       day(wall_clock)::INTEGER AS day,
       month(wall_clock)::INTEGER AS month,
       (isodow(wall_clock) - 1)::INTEGER AS weekday,
       (isodow(wall_clock) > 5)::INTEGER AS is_weekend,
       dayname(wall_clock) AS weekday_name,
       (epoch_us(wall_clock) - epoch_us(given.event_time)) // 60000000 AS offset_minutes,
       strftime(wall_clock, '%Y-%m-%dT%H:%M:%S') || if(offset_minutes < 0, '-', '+')
           || printf('%02d%02d', abs(offset_minutes) // 60, abs(offset_minutes) % 60) AS event_time_local
FROM $rows AS given
LEFT JOIN cities ON cities.city_id = given.city_id
LEFT JOIN pg_timezone_names() AS zone ON zone.name = cities.tz_name
