"""Exact, skew-tolerant row windows over each city's history.

A window partitioned by city alone would sort a skewed city in a single task, so cities with more rows than
``spark.hazecast.maxGroupRows`` are split into consecutive slices of about that size. Slice boundaries are based on
per-minute row counts, so they adapt to bursts. Each slice gets a copy of the preceding minutes that its lookback needs,
and these overlap rows are dropped afterwards. Other cities are one slice each, and are shuffled only for the window.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from hazecast.functions.clock import MINUTE, period_number
from hazecast.operators.city_sets import CitySet, find_skewed_cities
from hazecast.operators.frames import summarize, with_columns
from hazecast.session import materialize_lookup, max_group_rows


def with_history_columns(
    df: DataFrame,
    expressions: Mapping[str, str],
    lookback: int,
    crowded: CitySet | None = None,
) -> DataFrame:
    """Add window expressions over each city's rows in time order. ``df`` must have one row per city and timestamp.

    Args:
        expressions: SQL templates by column name. ``{history}`` is replaced with the window's partitioning and
            ordering, and ``{position}`` with the one-based row number within the city.
        lookback: The maximum number of preceding rows that the expressions read.
        crowded: The skewed cities to slice, if already known.
    """
    crowded = crowded or find_skewed_cities(df)
    if not crowded.count:
        window_spec = "PARTITION BY city_id ORDER BY event_time"
        return _apply_window_expressions(
            df, expressions, window_spec, f"bigint(row_number() OVER ({window_spec}))"
        )

    window_spec = "PARTITION BY _city_slice ORDER BY event_time"
    position = f"(coalesce(min(_rows_before) OVER ({window_spec}), 0) + row_number() OVER ({window_spec}))"
    windowed = _apply_window_expressions(
        _assign_overlapping_slices(df, crowded, lookback),
        expressions,
        window_spec,
        position,
    )
    return windowed.filter("NOT _borrowed").drop(
        "_city_slice", "_borrowed", "_rows_before"
    )


def with_position(df: DataFrame, crowded: CitySet | None = None) -> DataFrame:
    """Add a ``position`` column that numbers each city's rows from 1 in time order."""
    return with_history_columns(
        df, {"position": "{position}"}, lookback=0, crowded=crowded
    )


def _apply_window_expressions(
    df: DataFrame, expressions: Mapping[str, str], window_spec: str, position: str
) -> DataFrame:
    return with_columns(
        df,
        {
            name: template.format(history=window_spec, position=position)
            for name, template in expressions.items()
        },
    )


def _assign_overlapping_slices(
    df: DataFrame, crowded: CitySet, lookback: int
) -> DataFrame:
    """Assign each row to a ``_city_slice`` and replicate it, flagged ``_borrowed``, to later slices that need it."""
    by_minute = crowded.inside(df).selectExpr(
        "*", f"{period_number('event_time', MINUTE)} AS _minute"
    )
    sliced = by_minute.join(
        materialize_lookup(_build_slice_plan(by_minute, lookback)),
        ["city_id", "_minute"],
        "left",
    ).selectExpr(
        *df.columns,
        "_rows_before",
        "posexplode(coalesce(_slices, array(0L))) AS (_copy, _slice)",
    )
    unsliced = crowded.outside(df).selectExpr(
        "*", "0L AS _rows_before", "0 AS _copy", "0L AS _slice"
    )
    # A single struct key prevents Spark from reusing an existing partitioning by city alone.
    return sliced.unionByName(unsliced).selectExpr(
        *df.columns,
        "_rows_before",
        "struct(city_id, _slice) AS _city_slice",
        "_copy > 0 AS _borrowed",
    )


def _build_slice_plan(by_minute: DataFrame, lookback: int) -> DataFrame:
    """Compute the row offset and target slices for each minute of a skewed city, listing its own slice first."""
    slice_size = max_group_rows(by_minute.sparkSession)
    minute_counts = summarize(
        by_minute, ["city_id", "_minute"], minute_rows="count(*)"
    ).selectExpr(
        "*",
        "sum(minute_rows) OVER (PARTITION BY city_id ORDER BY _minute) AS rows_through",
    )
    primary_slice = f"array((rows_through - minute_rows) DIV {slice_size})"
    overlap_slices = f"sequence(rows_through DIV {slice_size}, (rows_through + {lookback - 1}) DIV {slice_size})"
    slices = (
        f"array_union({primary_slice}, {overlap_slices})" if lookback else primary_slice
    )
    return minute_counts.selectExpr(
        "city_id",
        "_minute",
        "rows_through - minute_rows AS _rows_before",
        f"{slices} AS _slices",
    )
