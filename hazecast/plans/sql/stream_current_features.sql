-- uses: hourly_feature_job
SELECT * FROM hourly_feature_job
