-- uses: refreshed
SELECT * EXCLUDE (aqi_lag_1h, aqi_rolling_3h, aqi_rolling_24h, aqi_change_rate),
       row_number() OVER history - 1 AS rows_before,
       list(aqi_score) OVER (history ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING) AS earlier,
       if(list_count(earlier) > 0,
          list_reverse(list_reverse([score FOR score IN earlier IF score IS NOT NULL])[:24]), [100::DOUBLE]) AS series
FROM refreshed
WINDOW history AS (PARTITION BY city_id ORDER BY event_time)
