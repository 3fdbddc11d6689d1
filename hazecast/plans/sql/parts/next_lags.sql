SELECT *, series[-1] AS aqi_lag_1h, list_avg(list_reverse(series)[:3]) AS aqi_rolling_3h,
       list_avg(list_reverse(series)[:24]) AS aqi_rolling_24h, coalesce(series[-1] - series[-2], 0) AS aqi_change_rate
FROM $rows
