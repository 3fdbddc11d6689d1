-- uses: refreshed, feature_values=by_feature(refreshed)
SELECT feature, count(city_id) - count(value) AS missing_rows,
       if(count(city_id) = 0, 1, missing_rows / count(city_id)) AS missing_fraction, missing_fraction > 0.5 AS excluded
FROM feature_names LEFT JOIN feature_values USING (feature, feature_no)
WHERE feature_no BETWEEN 9 AND 15
GROUP BY feature
