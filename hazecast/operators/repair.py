"""Detection of stored feature rows that the current scoring and lag rules would change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazecast.operators.frames import summarize, with_columns
from hazecast.operators.lags import with_lags
from hazecast.operators.scoring import with_scores
from hazecast.schemas import LAGS, SCORE_COLUMNS

CHANGE_FLAGS = ("score_changed", "category_changed", "primary_changed", "lags_changed")
ANY_CHANGE = " OR ".join(CHANGE_FLAGS)
LAG_DECIMALS = 8


def _lag_differs(name: str) -> str:
    """Build a SQL predicate for whether a recomputed lag differs from its stored value.

    Decimal rounding is slow, so only values that are close but not equal are rounded.
    """
    stored = f"_stored.{name}"
    return f"""CASE WHEN {stored} = {name} THEN false
                    WHEN abs({stored} - {name}) < 1e-{LAG_DECIMALS - 1}
                    THEN bround({stored}, {LAG_DECIMALS}) <> bround({name}, {LAG_DECIMALS})
                    ELSE true END"""


def recompute_scores_and_lags(features: DataFrame) -> DataFrame:
    """Recompute every row's score and lags, and add the four ``CHANGE_FLAGS`` columns.

    A row with no scorable pollutant keeps the integer part of its stored score. A stored null always counts as changed.
    """
    with_stored = features.selectExpr(
        "*", f"struct({', '.join((*SCORE_COLUMNS, *LAGS))}) AS _stored"
    )
    recomputed = with_lags(
        with_scores(with_stored, fallback="coalesce(aqi_score - aqi_score % 1, 0D)")
    )
    flags = {
        "score_changed": "rint(_stored.aqi_score) IS DISTINCT FROM aqi_score",
        "category_changed": "_stored.aqi_category IS DISTINCT FROM aqi_category",
        "primary_changed": "_stored.primary_pollutant IS DISTINCT FROM primary_pollutant",
        "lags_changed": " OR ".join(map(_lag_differs, LAGS)),
    }
    return with_columns(recomputed, flags).drop("_stored")


def repair_counts(flagged: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count total, changed and corrected rows in the output of ``recompute_scores_and_lags``, overall or by ``keys``."""
    return summarize(
        flagged,
        keys,
        row_count="count(*)",
        rows_written=f"count_if({ANY_CHANGE})",
        corrected_score_rows="count_if(score_changed)",
        corrected_primary_rows="count_if(primary_changed)",
    )
