-- uses: hourly
-- uses: hourly_weather, hourly_matched=matched(hourly), hourly_local=localized(hourly_matched), hourly_rows=feature_row(hourly_local)
SELECT * FROM hourly_rows
