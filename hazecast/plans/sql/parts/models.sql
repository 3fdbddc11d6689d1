-- uses: serving_version_choice, model_schema_check
SELECT model_versions.*, model_version
FROM model_versions JOIN serving_version_choice USING (entry_id) JOIN model_schema_check USING (entry_id)
WHERE verdict = 'ok'
