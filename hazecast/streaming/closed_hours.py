"""Finalized hourly readings for consumers that can't handle updates or retractions."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from hazecast.functions.clock import HOUR
from hazecast.session import cached, run_concurrently
from hazecast.sinks.tables import AppendTable
from hazecast.sinks.versions import VersionLog
from hazecast.streaming.ingest import HourlyLastReading, bucket_by_hour

# Readings can arrive up to four days late.
DEFAULT_LATENESS = timedelta(days=5)
MAX_LEAD = timedelta(days=1)

_INITIAL_WATERMARK = int(datetime.min.replace(tzinfo=UTC).timestamp())


class ClosedHours(HourlyLastReading):
    """Appends the last reading per city and hour to ``closed`` once event time is ``lateness`` past the window end.

    Each reading is either assigned to its hourly window or rejected to ``set_aside`` with a reason: 'no_time',
    'too_late' if its window is closed, or 'ahead_of_arrival' if its event time is over a day after it was received.
    Those future-dated readings never advance the watermark, so one bad clock can't close every window.

    The job tracks its own watermark per batch, because Spark's watermarking drops late rows without exposing them.
    """

    table_name = "pending_hours"

    def __init__(self, *args, lateness: timedelta = DEFAULT_LATENESS, **kwargs):
        super().__init__(*args, **kwargs)
        self.lateness = lateness
        self.closed = AppendTable(self.spark, self.warehouse.path("closed_hours"))
        self.set_aside = AppendTable(
            self.spark, self.warehouse.path("unplaced_readings")
        )
        self._watermarks = VersionLog(
            self.spark, self.warehouse.path("closed_hours_watermark")
        )

    def rows(self) -> DataFrame:
        return self.feed("air_readings")

    def result(self) -> DataFrame:
        """Return the last reading of every closed and open window, distinguished by ``is_closed``."""
        watermark = self._watermark(self._watermarks.latest_version())
        open_windows_df = self._hours_from(watermark).selectExpr(
            "*", "false AS is_closed"
        )
        return (
            self.closed.read()
            .selectExpr("*", "true AS is_closed")
            .unionByName(open_windows_df)
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. The watermark is committed last, so a replay is classified identically or skipped."""
        if self._watermarks.latest_version() > batch_id:
            return
        watermark = self._watermark(batch_id)
        batch_name = f"batch-{batch_id}"
        reason_expr = f"""
            CASE WHEN event_time IS NULL THEN 'no_time'
                 WHEN unix_seconds(event_time) - unix_seconds(received_at) > {MAX_LEAD.total_seconds()}
                      THEN 'ahead_of_arrival'
                 WHEN unix_seconds(event_time) < {watermark} THEN 'too_late'
            END"""
        with cached(batch.selectExpr("*", f"{reason_expr} AS reason")) as classified_df:
            valid_df = classified_df.filter("reason IS NULL")
            (max_event_time,), *_ = run_concurrently(
                self.spark,
                valid_df.selectExpr(
                    f"coalesce(max(unix_seconds(event_time)), {watermark})"
                ).first,
                lambda: self.table.upsert(bucket_by_hour(valid_df)),
                lambda: self.set_aside.append(
                    classified_df.filter("reason IS NOT NULL"), batch_name
                ),
            )
        new_watermark = max(
            watermark,
            int(max_event_time - self.lateness.total_seconds()) // HOUR * HOUR,
        )
        self.closed.append(
            self._hours_from(watermark).filter(
                f"window_start < timestamp_seconds({new_watermark})"
            ),
            batch_name,
        )
        self._watermarks.publish(batch_id + 1, {"closed_before": new_watermark})

    def _watermark(self, num_batches: int) -> int:
        """Return the watermark in epoch seconds after ``num_batches`` batches. All earlier windows are closed."""
        return (
            self._watermarks.read(num_batches)["closed_before"]
            if num_batches
            else _INITIAL_WATERMARK
        )

    def _hours_from(self, start_seconds: int) -> DataFrame:
        days = self.table.days()
        start_date = datetime.fromtimestamp(start_seconds, UTC).date()
        windows_df = self.table.read_days(
            [day for day in days if day >= start_date] or days[-1:]
        )
        return windows_df.filter(f"unix_seconds(window_start) >= {start_seconds}")
