"""Top-N rows per group, computed without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int,
    rank_column: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order_by``, numbered from 1 in ``rank_column`` if given.

    Spark plans this as a window group limit, so each input task emits at most ``limit`` rows per group.
    """
    column = rank_column or "_rank"
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {column}",
    )
    top_rows = ranked.filter(f"{column} <= {limit}")
    return top_rows if rank_column else top_rows.drop(column)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``order_by`` values."""
    return top_n_per_group(df, keys, ", ".join(f"{name} DESC" for name in order_by), 1)


def get_latest_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` rows for each city."""
    return top_n_per_group(df, ["city_id"], "event_time DESC", limit)
