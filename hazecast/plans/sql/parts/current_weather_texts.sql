-- uses: weather_bodies=bodies(weather_responses)
SELECT *, body ->> ['$.main.temp', '$.main.feels_like', '$.main.pressure', '$.main.humidity',
                    '$.wind.speed', '$.wind.deg', '$.clouds.all'] AS texts,
       NOT coalesce(regexp_full_match(body ->> '$.dt', '[0-9]{1,10}'), false) AS time_assumed
FROM weather_bodies
WHERE endpoint = 'current' AND coalesce(body ->> '$.dt', body ->> '$.main', body ->> '$.wind', body ->> '$.clouds') IS NOT NULL
