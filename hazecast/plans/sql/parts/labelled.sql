SELECT * EXCLUDE (score) REPLACE (score AS predicted_aqi_score),
       CASE WHEN score <= 50 THEN 1 WHEN score <= 100 THEN 2 WHEN score <= 150 THEN 3 WHEN score <= 200 THEN 4
            WHEN score <= 300 THEN 5 WHEN score > 300 THEN 6 END AS predicted_aqi_level,
       CASE WHEN score <= 50 THEN 'Good' WHEN score <= 100 THEN 'Moderate'
            WHEN score <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN score <= 200 THEN 'Unhealthy'
            WHEN score <= 300 THEN 'Very Unhealthy' WHEN score > 300 THEN 'Hazardous' END AS aqi_category,
       ['#2e7d32', '#f9a825', '#ef6c00', '#c62828', '#6a1b9a', '#7f1d1d'][predicted_aqi_level] AS color,
       CASE WHEN score >= 301 THEN 4 WHEN score >= 201 THEN 3 WHEN score >= 151 THEN 2 WHEN score >= 101 THEN 1 ELSE 0
       END AS alert_severity,
       ['normal', 'sensitive_groups', 'unhealthy', 'very_unhealthy', 'hazardous'][alert_severity + 1] AS alert_level,
       ['No alert', 'Sensitive group alert', 'Health alert', 'Serious health alert',
        'Emergency hazardous alert'][alert_severity + 1] AS alert_text
FROM (SELECT *, if(predicted_aqi_score IS NULL, NULL, least(greatest(predicted_aqi_score, 0), 500)) AS score FROM $rows)
