-- uses: newest_runs
SELECT city_id, count(*) FILTER (alert_severity > 0) AS alert_hours, arg_max(alert_level, alert_severity) AS worst_level,
       arg_max(alert_text, alert_severity) AS alert_text,
       coalesce(list(event_time ORDER BY event_time) FILTER (alert_severity > 0), [])[:8] AS first_alert_times
FROM newest_runs
GROUP BY city_id
