-- uses: readings, bands
WITH amounts AS (
    SELECT city_id, unnest(['pm2_5', 'pm10', 'o3', 'co', 'no2', 'so2']) AS pollutant,
           unnest([pm2_5, pm10, o3 * 24.45 / 48.00 / 1000, co * 24.45 / 28.01 / 1000,
                   no2 * 24.45 / 46.0055, so2 * 24.45 / 64.066]) AS amount
    FROM readings
)
SELECT city_id, amounts.pollutant, count(low) AS scored_values, count(*) - count(amount) AS missing_values,
       count(*) FILTER (amount < 0) AS negative_values,
       count(*) FILTER (low IS NULL AND amount BETWEEN 0 AND top) AS gap_values,
       count(*) FILTER (amount > top) AS over_range_values
FROM amounts
JOIN (SELECT pollutant, max(high) AS top FROM bands GROUP BY pollutant) USING (pollutant)
LEFT JOIN bands ON bands.pollutant = amounts.pollutant AND amount BETWEEN low AND high
GROUP BY ALL
