-- uses: serving_version_choice, model_schema_check
SELECT cities.city_id,
       coalesce(city <> '' AND tz_name <> '' AND isfinite(lat) AND lat <> 0 AND isfinite(lon) AND lon <> 0, false)
           AS settings_ok,
       coalesce(tz_name IN (SELECT name FROM pg_timezone_names()), false) AS zone_known,
       coalesce(verdict, 'model_registry_unavailable') AS model_status,
       settings_ok AND model_status = 'ok' AS is_ready
FROM cities JOIN serving_version_choice USING (city_id) LEFT JOIN model_schema_check USING (entry_id)
