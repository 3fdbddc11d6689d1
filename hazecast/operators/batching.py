"""Split a table into consecutive batches in arrival order."""

from itertools import pairwise

from pyspark.sql import DataFrame

from hazecast.functions.numbers import double_literal


def split_into_batches(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` disjoint batches of similar size, ordered by the non-null integer ``arrival_col``."""
    if num_batches < 2:
        return [df]
    fractions = ", ".join(
        double_literal(index / num_batches) for index in range(1, num_batches)
    )
    bounds = df.selectExpr(
        f"percentile_approx({arrival_col}, array({fractions}), 100)"
    ).first()[0] or [0] * (num_batches - 1)
    range_filters = (
        f"{arrival_col} > {low}L AND {arrival_col} <= {high}L"
        for low, high in pairwise(bounds)
    )
    return [
        df.filter(condition)
        for condition in (
            f"{arrival_col} <= {bounds[0]}L",
            *range_filters,
            f"{arrival_col} > {bounds[-1]}L",
        )
    ]
