-- uses: history_hours, past=lagged(history_hours), past_weather=weather_window_hourly
-- uses: past_matched=matched(past), past_local=localized(past_matched), past_rows=feature_row(past_local)
SELECT * FROM past_rows
