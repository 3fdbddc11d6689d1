-- uses: earlier_series, earlier_lags=next_lags(earlier_series)
SELECT * EXCLUDE (earlier, series) REPLACE (1 AS forecast_horizon) FROM earlier_lags WHERE aqi_score IS NOT NULL
