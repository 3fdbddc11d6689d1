-- uses: nested_runs, local_runs=localized(nested_runs), serving_version_choice
SELECT city_id, strftime(timezone('UTC', event_time), '%Y-%m-%dT%H:%M:%SZ') AS generated_at,
       event_time_local AS generated_at_local, event_timezone, horizon_hours, model_version, predictions
FROM local_runs LEFT JOIN serving_version_choice USING (city_id)
