"""Streaming upserts that keep the latest record per key, regardless of arrival order."""

from pyspark.sql import DataFrame

from hazecast.functions.clock import floor_hour
from hazecast.jobs.common import set_aside
from hazecast.operators.scoring import with_scores
from hazecast.schemas import KEY_COLUMNS, POLLUTANTS, SCORE_COLUMNS
from hazecast.session import cached, run_concurrently, ensure_min_partitions
from hazecast.sources.payloads import parse_pollution, pollution_rows
from hazecast.streaming.base import MergingStreamJob


class PayloadIngest(MergingStreamJob):
    """Parse pollution responses into scored readings keyed by city and time, and quarantine invalid responses."""

    table_name = "ingested_air"
    order = ("response_id", "item_no")

    def rows(self) -> DataFrame:
        return self.feed("pollution_responses").filter(
            "endpoint IN ('current', 'history')"
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_pollution(ensure_min_partitions(batch_df))) as parsed_df:
            scored_df = with_scores(pollution_rows(parsed_df))
            readings_df = scored_df.selectExpr(
                *KEY_COLUMNS, *self.order, "ow_aqi", *SCORE_COLUMNS, *POLLUTANTS
            )
            run_concurrently(
                self.spark,
                lambda: self.table.upsert(readings_df),
                lambda: set_aside(self.warehouse, parsed_df),
            )


def bucket_by_hour(readings_df: DataFrame) -> DataFrame:
    """Assign each timestamped reading to its one-hour UTC tumbling window."""
    return readings_df.selectExpr(
        "city_id",
        f"{floor_hour('event_time')} AS window_start",
        f"{floor_hour('event_time')} + INTERVAL '1' HOUR AS window_end",
        "event_time AS measured_at",
        "reading_id",
        "ow_aqi",
        *POLLUTANTS,
    )


class HourlyLastReading(MergingStreamJob):
    """Maintain the latest reading for each city and UTC hour."""

    table_name = "hourly_readings"
    keys = ("city_id", "window_start")
    order = ("measured_at", "reading_id")
    day_of = "window_start"

    def rows(self) -> DataFrame:
        return bucket_by_hour(
            self.feed("air_readings").filter("event_time IS NOT NULL")
        )


class LatestRecord(MergingStreamJob):
    """Maintain the latest scored reading for each city."""

    table_name = "latest_readings"
    keys = ("city_id",)
    order = ("event_time", "reading_id")
    day_of = None

    def rows(self) -> DataFrame:
        scored_df = with_scores(
            self.feed("air_readings").filter("event_time IS NOT NULL")
        )
        return scored_df.selectExpr(
            *KEY_COLUMNS,
            "reading_id",
            *SCORE_COLUMNS,
            *POLLUTANTS,
            "received_at AS updated_at",
        )
