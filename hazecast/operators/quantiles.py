"""Exact, linearly interpolated quantiles for groups of any size.

A group's values are collected and sorted in memory only if it is known to be small enough. Larger groups are first
aggregated into a fine-grained histogram, and only the bins that contain a target rank are sorted.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from hazecast.functions.numbers import double_literal
from hazecast.operators.city_sets import CitySet, find_skewed_cities
from hazecast.operators.frames import melt, summarize, with_columns
from hazecast.session import broadcast_if_small


def value_cells(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a histogram of ``value`` per group, with each bin's minimum (``lowest``) and count (``tally``).

    ``below`` is the cumulative count of the group's lower bins, and ``total`` is the count for the whole group.
    """
    partition_keys = ", ".join(keys)
    return summarize(
        _with_histogram_bin(values),
        [*keys, "cell"],
        lowest="min(value)",
        tally="count(*)",
    ).selectExpr(
        "*",
        f"sum(tally) OVER (PARTITION BY {partition_keys} ORDER BY cell) - tally AS below",
        f"sum(tally) OVER (PARTITION BY {partition_keys}) AS total",
    )


def exact_quantiles(
    values: DataFrame, keys: Sequence[str], fractions: Sequence[float], max_groups: int
) -> DataFrame:
    """Compute a ``quantiles`` array of ``value`` per group. ``max_groups`` is an upper bound on the group count."""
    target_bins = broadcast_if_small(
        _find_quantile_bins(values, keys, fractions),
        rows=max_groups * 2 * len(fractions),
    )
    candidates = _with_histogram_bin(values).join(target_bins, [*keys, "cell"])
    value_counts = summarize(
        candidates, [*keys, "cell", "below_cell", "total", "value"], tally="count(*)"
    )
    cumulative_count = (
        f"sum(tally) OVER (PARTITION BY {', '.join(keys)}, cell ORDER BY value)"
    )
    ranked = value_counts.selectExpr(
        "*", f"below_cell + {cumulative_count} - tally AS below"
    )
    quantiles = _quantiles(
        fractions,
        "total",
        lambda rank: f"max(value) FILTER (WHERE {_contains_rank(rank)})",
    )
    return summarize(ranked, [*keys, "total"], quantiles=quantiles).drop("total")


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the median of each column over the whole DataFrame. Columns with no non-null values are omitted."""
    medians = exact_quantiles(melt(df, [], columns), ["column_no"], [0.5], len(columns))
    return {columns[row["column_no"]]: row["quantiles"][0] for row in medians.collect()}


def city_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[float],
    crowded: CitySet | None = None,
    **aggregates: str,
) -> DataFrame:
    """Return one row per city with ``aggregates`` and, for each column, a ``<column>_quantiles`` array or null."""
    crowded = crowded or find_skewed_cities(df)
    unskewed_quantiles = _quantiles_by_sorting(
        crowded.outside(df), columns, fractions, aggregates
    )
    if not crowded.count:
        return unskewed_quantiles
    return unskewed_quantiles.unionByName(
        _quantiles_by_histogram(
            crowded.inside(df), columns, fractions, aggregates, crowded.count
        )
    )


def _quantiles_by_sorting(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[float],
    aggregates: dict[str, str],
) -> DataFrame:
    sorted_arrays = {
        f"{name}_quantiles": f"sort_array(collect_list({name}))" for name in columns
    }
    quantile_exprs = {
        values: f"if(size({values}) > 0, {_quantiles(fractions, f'size({values})', partial(_element_at_rank, values))}, NULL)"
        for values in sorted_arrays
    }
    # Repartition first: partially aggregated lists would be no smaller than the rows, and are slower to shuffle.
    return with_columns(
        summarize(
            df.repartition("city_id"), ["city_id"], **aggregates, **sorted_arrays
        ),
        quantile_exprs,
    )


def _quantiles_by_histogram(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[float],
    aggregates: dict[str, str],
    city_count: int,
) -> DataFrame:
    values = melt(df, ["city_id"], columns)
    by_column = exact_quantiles(
        values, ["city_id", "column_no"], fractions, city_count * len(columns)
    )
    pivot_exprs = {
        f"{name}_quantiles": f"max(quantiles) FILTER (WHERE column_no = {index})"
        for index, name in enumerate(columns)
    }
    city_stats = (
        summarize(df, ["city_id"], **aggregates)
        if aggregates
        else df.select("city_id").distinct()
    )
    return city_stats.join(
        summarize(by_column, ["city_id"], **pivot_exprs), "city_id", "left"
    )


def _find_quantile_bins(
    values: DataFrame, keys: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Find the bins that contain the floor or ceiling rank of each quantile position."""
    ranks = (
        f"{round_fn}({_position(fraction, 'total')})"
        for fraction in fractions
        for round_fn in ("floor", "ceil")
    )
    target_bins = value_cells(values, keys).filter(
        " OR ".join(map(_contains_rank, ranks))
    )
    return target_bins.selectExpr(*keys, "cell", "below AS below_cell", "total")


def _with_histogram_bin(values: DataFrame) -> DataFrame:
    """Assign non-null values to order-preserving bins, which are 0.001 wide around 1 and 0.17 wide around 1,000."""
    bin_expr = "floor(signum(value) * sqrt(sqrt(abs(value))) * 4096)"
    return values.filter("value IS NOT NULL").selectExpr("*", f"{bin_expr} AS cell")


def _quantiles(
    fractions: Sequence[float], count: str, value_at: Callable[[str], str]
) -> str:
    """Build a SQL array of the quantiles of ``count`` values. ``value_at`` maps a zero-based rank to its value."""

    def interpolate(fraction: float) -> str:
        position = _position(fraction, count)
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        weight = f"({position} - floor({position}))"
        return f"if({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"

    return f"array({', '.join(map(interpolate, fractions))})"


def _position(fraction: float, count: str) -> str:
    return f"{double_literal(fraction)} * ({count} - 1)"


def _element_at_rank(values: str, rank: str) -> str:
    return f"get({values}, int({rank}))"


def _contains_rank(rank: str) -> str:
    """Build a SQL predicate for whether ``rank`` is in a row's rank range, ``[below, below + tally)``."""
    return f"({rank} >= below AND {rank} < below + tally)"
