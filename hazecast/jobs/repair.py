"""Score repair: recompute stored scores and lags with the current rules, and write back only the changed rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators.calendar import with_calendar
from hazecast.operators.repair import (
    ANY_CHANGE,
    CHANGE_FLAGS,
    repair_counts,
    recompute_scores_and_lags,
)
from hazecast.session import run_concurrently, materialize
from hazecast.sinks.tables import KeyedTable
from hazecast.sources.inputs import read_table


@dataclass(frozen=True)
class RepairRun:
    """Result of a repair run: row counts, and the ``changed`` rows with their new values and change flags."""

    rows_read: int
    rows_written: int
    corrected_score_rows: int
    corrected_primary_rows: int
    changed: DataFrame


def run(spark: SparkSession, feature_table: str, cities_table: str) -> RepairRun:
    """Repair the keyed table at ``feature_table``. Nothing is written if no rows change."""
    table = KeyedTable(spark, feature_table)
    stored_df = table.read()
    repaired_df = with_calendar(
        recompute_scores_and_lags(stored_df).filter(ANY_CHANGE),
        read_table(spark, "cities", cities_table),
    )
    changed_df = materialize(repaired_df.drop("event_timezone", "local_date"))
    rows_read, counts = run_concurrently(
        spark, stored_df.count, repair_counts(changed_df).drop("row_count").first
    )
    if counts["rows_written"]:
        table.upsert(changed_df.drop(*CHANGE_FLAGS))
    return RepairRun(rows_read, *counts, changed_df)
