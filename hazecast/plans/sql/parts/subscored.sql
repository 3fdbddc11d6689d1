-- uses: bands
SELECT given.*,
       (SELECT least((high_score - low_score) / (high - low) * (pm2_5 - low) + low_score, 500) FROM bands
        WHERE pollutant = 'pm2_5' AND pm2_5 BETWEEN low AND high) AS pm2_5_score,
       (SELECT least((high_score - low_score) / (high - low) * (pm10 - low) + low_score, 500) FROM bands
        WHERE pollutant = 'pm10' AND pm10 BETWEEN low AND high) AS pm10_score,
       (SELECT least((high_score - low_score) / (high - low) * (o3 * 24.45 / 48.00 / 1000 - low) + low_score, 500) FROM bands
        WHERE pollutant = 'o3' AND o3 * 24.45 / 48.00 / 1000 BETWEEN low AND high) AS o3_score,
       (SELECT least((high_score - low_score) / (high - low) * (co * 24.45 / 28.01 / 1000 - low) + low_score, 500) FROM bands
        WHERE pollutant = 'co' AND co * 24.45 / 28.01 / 1000 BETWEEN low AND high) AS co_score,
       (SELECT least((high_score - low_score) / (high - low) * (no2 * 24.45 / 46.0055 - low) + low_score, 500) FROM bands
        WHERE pollutant = 'no2' AND no2 * 24.45 / 46.0055 BETWEEN low AND high) AS no2_score,
       (SELECT least((high_score - low_score) / (high - low) * (so2 * 24.45 / 64.066 - low) + low_score, 500) FROM bands
        WHERE pollutant = 'so2' AND so2 * 24.45 / 64.066 BETWEEN low AND high) AS so2_score
FROM $rows AS given
