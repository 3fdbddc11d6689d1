"""Lag features over time-based rather than row-based windows.

A sliding range window would be quadratic in a city's polling rate and sort the whole city in one task. Instead, rows are
bucketed into one-hour slots, or one-minute slots for bursty cities. An N-hour window then combines three partial
aggregates: the preceding rows in the current slot (``own``), the full slots before it (``whole``), and the remainder of
the slot N hours earlier (``rest``). ``own`` and ``rest`` are running totals within a slot; ``whole`` uses per-slot totals.
"""

from itertools import product

from pyspark.sql import DataFrame

from hazecast.functions.clock import HOUR, MICROS_PER_SECOND, MINUTE
from hazecast.functions.series import SERIES_LENGTH, SHORT_LENGTH
from hazecast.operators.city_sets import find_bursty_cities
from hazecast.operators.frames import summarize, with_columns
from hazecast.operators.lags import with_lag_defaults
from hazecast.schemas import KEY_COLUMNS, LAGS

_SPANS = (SHORT_LENGTH, SERIES_LENGTH)
_TOTALS = ("sum", "count")


def compute_time_based_lags(features: DataFrame) -> DataFrame:
    """Compute lag features over the 1, 3 and 24 hours before each row, and count the scores in those 24 hours."""
    bucketed = _with_time_slots(features.selectExpr(*KEY_COLUMNS, "aqi_score"))
    partial_totals = _with_partial_slot_totals(bucketed).join(
        _aggregate_full_slots(bucketed), ["city_id", "slot"]
    )
    is_recent = f"unix_micros(event_time) - unix_micros(previous_time) <= {HOUR * MICROS_PER_SECOND}"
    lagged = partial_totals.selectExpr(
        *KEY_COLUMNS,
        "aqi_score",
        f"coalesce(own_last, if({is_recent}, previous_score, NULL)) AS aqi_lag_1h",
        *(
            f"try_divide({_sum_partial_totals('sum', hours)}, {_sum_partial_totals('count', hours)}) AS aqi_rolling_{hours}h"
            for hours in _SPANS
        ),
        f"{_sum_partial_totals('count', SERIES_LENGTH)} AS scores_in_24h",
    )
    return with_lag_defaults(lagged).selectExpr(
        *KEY_COLUMNS, "aqi_score", *LAGS, "scores_in_24h"
    )


def _with_time_slots(df: DataFrame) -> DataFrame:
    """Add ``slot``, the start of the row's slot in epoch seconds, and ``phase``, its offset into the slot in microseconds."""
    flagged = find_bursty_cities(df, HOUR).marked(df, "bursty")
    slot_start = f"unix_seconds(event_time) - pmod(unix_seconds(event_time), if(bursty, {MINUTE}, {HOUR}))"
    bucketed = flagged.selectExpr(*df.columns, f"{slot_start} AS slot")
    return bucketed.selectExpr(
        "*", f"unix_micros(event_time) - slot * {MICROS_PER_SECOND} AS phase"
    )


def _sum_partial_totals(agg_func: str, hours: int) -> str:
    return f"(coalesce(rest_{agg_func}_{hours}, 0) + coalesce(whole_{agg_func}_{hours}, 0) + coalesce(own_{agg_func}, 0))"


def _over_preceding_slots(aggregate: str, seconds: int) -> str:
    return f"{aggregate} OVER (PARTITION BY city_id ORDER BY slot RANGE BETWEEN {seconds} PRECEDING AND 1 PRECEDING)"


def _aggregate_full_slots(df: DataFrame) -> DataFrame:
    """For each city and slot, compute the last score of the preceding hour and the totals of each window's full slots."""
    slot_totals = summarize(
        df,
        ["city_id", "slot"],
        slot_sum="sum(aqi_score)",
        slot_count="count(aqi_score)",
        last_time="max(event_time) FILTER (WHERE aqi_score IS NOT NULL)",
        last_score="max_by(aqi_score, event_time) FILTER (WHERE aqi_score IS NOT NULL)",
    )
    window_exprs = {
        "previous_time": _over_preceding_slots("last(last_time, true)", HOUR),
        "previous_score": _over_preceding_slots("last(last_score, true)", HOUR),
    }
    for agg_func, hours in product(_TOTALS, _SPANS):
        window_exprs[f"whole_{agg_func}_{hours}"] = _over_preceding_slots(
            f"sum(slot_{agg_func})", hours * HOUR - 1
        )
    return with_columns(slot_totals, window_exprs).selectExpr(
        "city_id", "slot", *window_exprs
    )


def _with_partial_slot_totals(df: DataFrame) -> DataFrame:
    """Add the ``own`` and ``rest`` partial aggregates. For ``rest``, every score is replicated 3 and 24 hours ahead."""
    exploded = df.selectExpr(
        "*", f"explode(array(0, {SHORT_LENGTH}, {SERIES_LENGTH})) AS shift"
    )
    shifted = with_columns(
        exploded.filter("shift = 0 OR aqi_score IS NOT NULL"),
        {"slot": f"slot + shift * {HOUR}"},
    )
    preceding_window = "OVER (PARTITION BY city_id, slot ORDER BY phase RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    remaining_window = "OVER (PARTITION BY city_id, slot ORDER BY phase DESC)"
    window_exprs = {
        "own_last": f"last(if(shift = 0, aqi_score, NULL), true) {preceding_window}"
    }
    for agg_func in _TOTALS:
        window_exprs[f"own_{agg_func}"] = (
            f"{agg_func}(if(shift = 0, aqi_score, NULL)) {preceding_window}"
        )
    for agg_func, hours in product(_TOTALS, _SPANS):
        window_exprs[f"rest_{agg_func}_{hours}"] = (
            f"{agg_func}(if(shift = {hours}, aqi_score, NULL)) {remaining_window}"
        )
    return with_columns(shifted, window_exprs).filter("shift = 0")
