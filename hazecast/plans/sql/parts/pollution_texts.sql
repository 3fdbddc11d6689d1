-- uses: pollution_bodies=bodies(pollution_responses), pollution_items=items(pollution_bodies)
SELECT *, item ->> ['$.components.co', '$.components.no', '$.components.no2', '$.components.o3', '$.components.so2',
                    '$.components.pm2_5', '$.components.pm10', '$.components.nh3'] AS texts
FROM pollution_items
