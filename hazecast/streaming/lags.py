"""Streaming lag feature jobs. Both reuse the sliced batch windows to spread skewed cities across tasks."""

from pyspark.sql import DataFrame

from hazecast.functions.clock import DAY, period_number
from hazecast.functions.series import SERIES_LENGTH
from hazecast.operators.city_sets import CitySet, find_skewed_cities
from hazecast.operators.features import deduplicate_by_timestamp
from hazecast.operators.frames import summarize, union_all
from hazecast.operators.lags import over_preceding, with_lags
from hazecast.operators.ranking import keep_last, get_latest_rows
from hazecast.operators.scoring import with_scores
from hazecast.schemas import KEY_COLUMNS, LAGS
from hazecast.session import materialize_lookup, run_concurrently, materialize
from hazecast.sinks.tables import AppendTable, KeyedTable
from hazecast.streaming.base import MergingStreamJob

_DAY_START = (
    f"timestamp_seconds({period_number('event_time', DAY)} * {DAY}) AS day_start"
)
_LAGS_STRUCT = f"struct({', '.join(LAGS)})"
_CITY_DAY_KEY = ["city_id", "day_start"]
_SCORED_READING_COLUMNS = (*KEY_COLUMNS, "reading_id", "aqi_score")


class LagsOnArrival(MergingStreamJob):
    """Compute lags for feature rows that arrive in event-time order, and append each row exactly once.

    The only state between micro-batches is each city's last 24 scores, stored in the job's keyed table. Results are
    written to a separate table.
    """

    table_name = "recent_scores"
    keys = ("city_id",)
    day_of = None

    @property
    def output(self) -> AppendTable:
        return AppendTable(self.spark, self.warehouse.path("lagged_features"))

    def rows(self) -> DataFrame:
        return self.feed("stored_features").selectExpr(*KEY_COLUMNS, "aqi_score")

    def result(self) -> DataFrame:
        return self.output.read()

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the output before updating history, so a retried batch either sees the old history or is skipped."""
        combined_df = self._with_history(batch_df.selectExpr("*", "true AS arrived"))
        rows_before_expr = f"int({over_preceding('count(*)', SERIES_LENGTH)})"
        lagged_df = with_lags(
            combined_df, find_skewed_cities(batch_df), rows_before=rows_before_expr
        ).filter("arrived")
        self.output.append(
            lagged_df.selectExpr(*KEY_COLUMNS, "aqi_score", *LAGS, "rows_before"),
            f"batch-{batch_id}",
        )
        latest_df = get_latest_rows(combined_df, SERIES_LENGTH)
        self.table.upsert(
            summarize(
                latest_df,
                ["city_id"],
                scores="collect_list(struct(event_time, aqi_score))",
            )
        )

    def _with_history(self, batch_df: DataFrame) -> DataFrame:
        if not self.table.exists():
            return batch_df
        earliest_df = summarize(batch_df, ["city_id"], earliest="min(event_time)")
        history_df = (
            self.table.read()
            .join(earliest_df, "city_id")
            .selectExpr("city_id", "earliest", "inline(scores)")
        )
        return union_all(
            [batch_df, history_df.filter("event_time < earliest").drop("earliest")]
        )


class LateRowRepair(MergingStreamJob):
    """Score readings that may arrive out of order, and recompute the lags of the affected stored rows.

    Row counts per city and day let the job read only the days containing the 24 rows on either side of an incoming
    reading, regardless of how late the reading is or how little history its city has.
    """

    table_name = "repaired_scores"

    @property
    def day_counts(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            self.warehouse.path("repaired_score_days"),
            _CITY_DAY_KEY,
            day_of=None,
        )

    def rows(self) -> DataFrame:
        return with_scores(self.feed("air_readings")).selectExpr(
            *_SCORED_READING_COLUMNS
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert new and corrected rows together, so the table's lags are consistent after every write.

        Only the counts for days in the batch change, and those days are always read. Retries are therefore
        idempotent, whichever of the two tables was written before the job stopped.
        """
        incoming_df = materialize(deduplicate_by_timestamp(batch_df, ["reading_id"]))
        if self.table.exists():
            stored_df = self._surroundings(incoming_df).selectExpr(
                *_SCORED_READING_COLUMNS, f"{_LAGS_STRUCT} AS stored_lags"
            )
            merged_df = materialize(
                keep_last(
                    union_all([stored_df, incoming_df]),
                    KEY_COLUMNS,
                    ["reading_id", "stored_lags"],
                )
            )
            changed_df = _get_changed_rows(merged_df)
        else:
            merged_df, changed_df = incoming_df, with_lags(incoming_df)
        run_concurrently(
            self.spark,
            lambda: self.table.upsert(changed_df),
            lambda: self.day_counts.upsert(_counted(merged_df)),
        )

    def _surroundings(self, incoming_df: DataFrame) -> DataFrame:
        """Read all stored rows for the incoming cities and days, plus the nearby days needed to recompute lags."""
        self.day_counts.start_from(_counted(self.table.read()))
        incoming_days_df = incoming_df.selectExpr(
            "city_id", _DAY_START, "true AS has_arrivals"
        ).distinct()
        cities = CitySet.of(incoming_df.select("city_id").distinct())
        affected_days_df = materialize_lookup(
            _find_affected_days(
                cities.inside(self.day_counts.read()).join(
                    incoming_days_df, _CITY_DAY_KEY, "full"
                )
            )
        )
        stored_df = cities.inside(
            self.table.read_around(
                affected_days_df.withColumnRenamed("day_start", "event_time")
            )
        )
        return stored_df.selectExpr("*", _DAY_START).join(
            affected_days_df, _CITY_DAY_KEY, "left_semi"
        )


def _counted(complete_days_df: DataFrame) -> DataFrame:
    return summarize(
        complete_days_df.selectExpr("city_id", _DAY_START),
        _CITY_DAY_KEY,
        day_rows="count(*)",
    )


def _find_affected_days(days_df: DataFrame) -> DataFrame:
    """Return each city's stored days that are fewer than 24 rows away from a day with incoming rows."""
    window_spec = "PARTITION BY city_id ORDER BY day_start"
    cumulative_df = days_df.selectExpr(
        "*", f"coalesce(sum(day_rows) OVER ({window_spec}), 0) AS through"
    )
    offsets_df = cumulative_df.selectExpr(
        "*", "through - coalesce(day_rows, 0) AS before"
    )
    prev_gap_expr = (
        f"before - max(if(has_arrivals, through, NULL)) OVER ({window_spec})"
    )
    next_gap_expr = (
        f"min(if(has_arrivals, before, NULL)) OVER ({window_spec} DESC) - through"
    )
    gaps_df = offsets_df.selectExpr(
        *_CITY_DAY_KEY,
        "day_rows",
        f"least({prev_gap_expr}, {next_gap_expr}) AS rows_between",
    )
    return gaps_df.filter(f"day_rows > 0 AND rows_between < {SERIES_LENGTH}").select(
        *_CITY_DAY_KEY
    )


def _get_changed_rows(merged_df: DataFrame) -> DataFrame:
    """Return the new rows left after deduplication, plus any of the 24 rows after each whose lags changed.

    All other rows serve only as input to the lag windows.
    """
    is_new = "stored_lags IS NULL"
    lagged_df = with_lags(
        merged_df, follows_new=over_preceding(f"max({is_new})", SERIES_LENGTH)
    )
    lags_changed = f"{_LAGS_STRUCT} IS DISTINCT FROM stored_lags"
    return lagged_df.filter(f"{is_new} OR (follows_new AND {lags_changed})").selectExpr(
        *_SCORED_READING_COLUMNS, *LAGS
    )
