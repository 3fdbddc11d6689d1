"""Lag features computed from the history available to a forecast: a short array of scores, oldest first."""

from hazecast.functions.numbers import array_mean

LOOKBACK_ROWS = 48
SERIES_LENGTH = 24
SHORT_LENGTH = 3
NEUTRAL_SCORE = 100


def tail(values: str, count: int) -> str:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return f"slice({values}, greatest(size({values}) - {count} + 1, 1), {count})"


def initial_series(scores: str) -> str:
    """Return the last 24 ``scores``, falling back to a single neutral score if there are none."""
    return f"if(size({scores}) > 0, {tail(scores, SERIES_LENGTH)}, array({NEUTRAL_SCORE}D))"


def series_lags(series: str) -> dict[str, str]:
    """Build the four lag features for the hour following a non-empty ``series``."""
    last_score = f"element_at({series}, -1)"
    return {
        "aqi_lag_1h": last_score,
        "aqi_rolling_3h": array_mean(tail(series, SHORT_LENGTH)),
        "aqi_rolling_24h": array_mean(tail(series, SERIES_LENGTH)),
        "aqi_change_rate": f"coalesce({last_score} - try_element_at({series}, -2), 0D)",
    }
