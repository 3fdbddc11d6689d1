-- uses: observations, relagged=lagged(observations), redated=localized(relagged)
SELECT *, 0 AS forecast_horizon FROM redated
