"""Streaming join of pollution readings with weather observations."""

from pyspark.sql import DataFrame

from hazecast.operators.frames import union_all
from hazecast.operators.matching import (
    filter_by_buckets,
    match_feeds,
    get_affected_buckets,
)
from hazecast.schemas import KEY_COLUMNS, WEATHER
from hazecast.session import run_concurrently
from hazecast.sinks.tables import KeyedTable
from hazecast.streaming.base import MergingStreamJob

_READING_COLUMNS = ("reading_id", *KEY_COLUMNS)
_WEATHER_ROW_COLUMNS = ("weather_id", *KEY_COLUMNS, *WEATHER)


class WeatherMatch(MergingStreamJob):
    """Join each reading to the weather observation nearest in time, regardless of which arrives first.

    A stream-stream join would drop data behind its watermark and could not retract a match. Instead, this job
    persists weather in a table and rematches nearby stored readings when new weather arrives.
    """

    table_name = "matched_readings"
    keys = ("reading_id",)

    def rows(self) -> DataFrame:
        readings_df = self.feed("air_readings")
        weather_df = self.feed("weather_readings")
        combined_df = union_all(
            [
                readings_df.selectExpr(*_READING_COLUMNS),
                weather_df.selectExpr(*_WEATHER_ROW_COLUMNS),
            ]
        )
        return combined_df.filter("event_time IS NOT NULL")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        matches_table = self.table
        weather_table = KeyedTable(
            self.spark,
            self.warehouse.path("seen_weather"),
            keys=["weather_id"],
            order=["event_time"],
        )
        readings_df = batch_df.filter("reading_id IS NOT NULL").selectExpr(
            *_READING_COLUMNS
        )
        weather_df = new_weather_df = batch_df.filter(
            "weather_id IS NOT NULL"
        ).selectExpr(*_WEATHER_ROW_COLUMNS)
        days = matches_table.days_of(get_affected_buckets(batch_df))
        if matches_table.exists():
            affected_df = filter_by_buckets(
                matches_table.read_days(days).selectExpr(*_READING_COLUMNS),
                get_affected_buckets(new_weather_df),
            )
            readings_df = readings_df.unionByName(affected_df)
        if weather_table.exists():
            weather_df = weather_df.unionByName(weather_table.read_days(days, margin=1))
        run_concurrently(
            self.spark,
            lambda: matches_table.upsert(
                match_feeds(readings_df, weather_df), within=days
            ),
            lambda: weather_table.upsert(new_weather_df),
        )
