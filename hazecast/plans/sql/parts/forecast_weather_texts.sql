-- uses: weather_bodies=bodies(weather_responses), weather_items=items(weather_bodies)
SELECT *, item ->> ['$.main.temp', '$.main.feels_like', '$.main.pressure', '$.main.humidity',
                    '$.wind.speed', '$.wind.deg', '$.clouds.all'] AS texts
FROM weather_items
WHERE endpoint = 'forecast'
