"""Streaming version of the hourly ingestion job."""

from pyspark.sql import DataFrame

from hazecast.jobs.common import set_aside
from hazecast.operators.features import build_features_without_history
from hazecast.operators.frames import union_all
from hazecast.operators.matching import (
    find_dense_cities,
    filter_by_buckets,
    get_affected_buckets,
)
from hazecast.session import (
    cached,
    run_concurrently,
    materialize,
    ensure_min_partitions,
)
from hazecast.sinks.tables import KeyedTable
from hazecast.sources import payloads
from hazecast.sources.inputs import Inputs
from hazecast.streaming.base import MergingStreamJob


class CurrentFeatures(MergingStreamJob):
    """Incrementally builds the hourly job's feature rows from current pollution and weather responses.

    A reading and its matching weather may arrive in different batches, and either may be updated later. Both are
    therefore stored in their own tables, and each batch recomputes the features for the time buckets it affects. Any
    source features in the output folder are imported first, because the stream's table replaces them.
    """

    table_name = "features"

    def rows(self) -> DataFrame:
        feeds = (
            self.feed(f"{name}_responses").selectExpr("*", f"'{name}' AS service")
            for name in ("pollution", "weather")
        )
        return union_all(feeds).filter("endpoint = 'current'")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        if not self.table.exists():
            Inputs(self.spark, self.warehouse.folder).take_over("stored_features")
        readings_table = KeyedTable(
            self.spark,
            self.warehouse.path("current_air"),
            order=["response_id", "item_no"],
        )
        weather_table = KeyedTable(
            self.spark, self.warehouse.path("current_weather"), order=["response_id"]
        )
        affected_buckets = self._store_observations(
            ensure_min_partitions(batch), readings_table, weather_table
        )
        days = self.table.days_of(affected_buckets)
        readings_df = readings_table.read_days(days)
        weather_df = weather_table.read_days(days, margin=1)
        dense_cities = find_dense_cities(readings_df, weather_df)
        features_df = build_features_without_history(
            filter_by_buckets(readings_df, affected_buckets),
            weather_df,
            self.cities(),
            dense_cities,
        )
        self.table.upsert(features_df, within=days)

    def _store_observations(
        self, batch: DataFrame, readings_table: KeyedTable, weather_table: KeyedTable
    ) -> DataFrame:
        """Parse a batch into both tables, quarantine invalid responses, and return the affected time buckets."""
        with (
            cached(
                payloads.parse_pollution(batch.filter("service = 'pollution'"))
            ) as parsed_pollution_df,
            cached(
                payloads.parse_current_weather(batch.filter("service = 'weather'"))
            ) as parsed_weather_df,
        ):
            new_readings_df = payloads.pollution_rows(parsed_pollution_df)
            new_weather_df = payloads.extract_current_weather(parsed_weather_df)
            affected_buckets, *_ = run_concurrently(
                self.spark,
                lambda: materialize(
                    get_affected_buckets(union_all([new_readings_df, new_weather_df]))
                ),
                lambda: readings_table.upsert(new_readings_df),
                lambda: weather_table.upsert(new_weather_df),
                lambda: set_aside(
                    self.warehouse, parsed_pollution_df, parsed_weather_df
                ),
            )
        return affected_buckets
