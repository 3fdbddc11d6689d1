"""Chronological train/test split and holdout metrics."""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row

from hazecast.operators.frames import melt, melted_name, summarize
from hazecast.session import max_group_rows

_HISTOGRAM_BITS = 10
_EXTENT = {
    "size": "count(*)",
    "min_micros": "min(micros)",
    "max_micros": "max(micros)",
    "min_city_id": "min(city_id)",
    "max_city_id": "max(city_id)",
}


def train_size(count_expr: str) -> str:
    """Return a SQL expression for the training row count: 80%, rounded down so the holdout is never empty."""
    return f"({count_expr} * 4 DIV 5)"


@dataclass(frozen=True)
class Holdout:
    """An 80/20 train/test split of all cities' labelled rows, ordered by time and city."""

    rows: int
    train_rows: int
    is_train: str

    @property
    def test_rows(self) -> int:
        return self.rows - self.train_rows

    @classmethod
    def of(cls, labelled: DataFrame) -> "Holdout":
        """Find the last training key without a global sort, and express ``is_train`` as a simple filter predicate."""
        keys_df = labelled.selectExpr("unix_micros(event_time) AS micros", "city_id")
        key_stats = summarize(keys_df, [], **_EXTENT).first()
        train_rows = key_stats["size"] * 4 // 5
        if not train_rows:
            return cls(key_stats["size"], 0, "false")
        micros, city_id = _find_key_at_rank(keys_df, key_stats, train_rows)
        time_expr = "unix_micros(event_time)"
        return cls(
            key_stats["size"],
            train_rows,
            f"({time_expr} < {micros}L OR ({time_expr} = {micros}L AND city_id <= {city_id}L))",
        )


def _find_key_at_rank(keys_df: DataFrame, key_stats: Row, rank: int) -> tuple[int, int]:
    """Find the key at ``rank``, narrowing the range with histograms of about 1,000 bins until it is small enough to sort."""
    while key_stats["size"] > max_group_rows(keys_df.sparkSession):
        spans = {
            name: key_stats[f"max_{name}"] - key_stats[f"min_{name}"]
            for name in ("micros", "city_id")
        }
        column = next((name for name, span in spans.items() if span), None)
        if column is None:
            return key_stats["min_micros"], key_stats["min_city_id"]
        bin_expr = f"shiftright({column}, {max(0, spans[column].bit_length() - _HISTOGRAM_BITS)})"
        histogram = summarize(
            keys_df.selectExpr("*", f"{bin_expr} AS bin"), ["bin"], **_EXTENT
        ).collect()
        key_stats, rank = _find_bin_for_rank(sorted(histogram), rank)
        keys_df = keys_df.filter(f"{bin_expr} = {key_stats['bin']}L")
    return tuple(keys_df.orderBy("micros", "city_id").offset(rank - 1).first())


def _find_bin_for_rank(histogram: Sequence[Row], rank: int) -> tuple[Row, int]:
    """Return the bin containing the key at ``rank``, and the key's rank within that bin."""
    cumulative_counts = [0, *accumulate(bin_stats["size"] for bin_stats in histogram)]
    bin_index = bisect_left(cumulative_counts, rank) - 1
    return histogram[bin_index], rank - cumulative_counts[bin_index]


def regression_metrics(
    test_df: DataFrame, predictions: Mapping[str, str], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute RMSE, MAE and R² of each named prediction against ``aqi_score`` in one pass, overall or by ``group_keys``.

    R² is 0 for a single row. If the label is constant, it is 1 for exact predictions and 0 otherwise.
    """
    stats = summarize(
        melt(test_df, [*group_keys, "aqi_score"], list(predictions.values())),
        [*group_keys, "column_no"],
        mse="avg(pow(value - aqi_score, 2))",
        mae="avg(abs(value - aqi_score))",
        variance="var_pop(aqi_score)",
        constant="min(aqi_score) = max(aqi_score)",
        test_rows="count(*)",
    )
    return stats.selectExpr(
        *group_keys,
        f"{melted_name(list(predictions))} AS candidate",
        "sqrt(mse) AS rmse",
        "mae",
        """CASE WHEN test_rows = 1 THEN 0D
                WHEN constant THEN double(sqrt(mse) < 1e-9)
                ELSE 1 - try_divide(mse, variance)
           END AS r2""",
        "test_rows",
    )


def baseline_predictions(train_mean: str) -> dict[str, str]:
    """Return SQL expressions for the three naive baselines that a fitted model must outperform."""
    return {
        "baseline_persistence": "aqi_lag_1h",
        "baseline_moving_average": "aqi_rolling_24h",
        "baseline_train_mean": train_mean,
    }
