SELECT pollutant, unnest(lows)::DOUBLE AS low, unnest(highs)::DOUBLE AS high,
       unnest([0, 51, 101, 151, 201, 301, 401][:len(lows)])::DOUBLE AS low_score,
       unnest(if(len(lows) = 6, [50, 100, 150, 200, 300, 500], [50, 100, 150, 200, 300, 400, 500][:len(lows)]))::DOUBLE
           AS high_score
FROM (VALUES
    ('pm2_5', [0, 9.1, 35.5, 55.5, 125.5, 225.5], [9.0, 35.4, 55.4, 125.4, 225.4, 325.4]),
    ('pm10', [0, 55, 155, 255, 355, 425], [54, 154, 254, 354, 424, 604]),
    ('o3', [0, 0.055, 0.071, 0.086, 0.106], [0.054, 0.070, 0.085, 0.105, 0.200]),
    ('co', [0, 4.5, 9.5, 12.5, 15.5, 30.5, 40.5], [4.4, 9.4, 12.4, 15.4, 30.4, 40.4, 50.4]),
    ('no2', [0, 54, 101, 361, 650, 1250, 1650], [53, 100, 360, 649, 1249, 1649, 2049]),
    ('so2', [0, 36, 76, 186, 305, 605, 805], [35, 75, 185, 304, 604, 804, 1004])
) AS scales(pollutant, lows, highs)
