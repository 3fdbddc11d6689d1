-- uses: backtest_steps, rolled_backtest=rolled(backtest_steps)
SELECT forecast_horizon, count(*) AS pair_count, sqrt(avg((predicted_aqi_score - aqi_score) ** 2)) AS rmse,
       avg(abs(predicted_aqi_score - aqi_score)) AS mae, sqrt(avg((start[-1] - aqi_score) ** 2)) AS persistence_rmse
FROM rolled_backtest
WHERE aqi_score IS NOT NULL
GROUP BY forecast_horizon
