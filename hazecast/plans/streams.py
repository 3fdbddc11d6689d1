"""Queries that replay whole input tables through a streaming job and return its output table.

Each input table is replayed in three batches, and the job is stopped and resumed between them.
"""

from pyspark.sql import DataFrame, SparkSession

from hazecast.session import new_scratch_path
from hazecast.sources.inputs import Inputs
from hazecast.streaming.alerts import PredictionAlerts
from hazecast.streaming.base import StreamJob
from hazecast.streaming.closed_hours import ClosedHours
from hazecast.streaming.features import CurrentFeatures
from hazecast.streaming.ingest import HourlyLastReading, LatestRecord, PayloadIngest
from hazecast.streaming.lags import LagsOnArrival, LateRowRepair
from hazecast.streaming.replay import replay
from hazecast.streaming.weather import WeatherMatch

_EVENT_TIME_ORDER = "coalesce(unix_micros(event_time), 0)"


def _run_replay(
    job_class: type[StreamJob], inputs: Inputs, **order_by_source: str
) -> DataFrame:
    scratch_path = new_scratch_path(inputs.spark, "stream")
    job = job_class(
        inputs.spark,
        f"{scratch_path}/landing",
        f"{scratch_path}/output",
        inputs.path("cities"),
    )
    return replay(job, inputs, order_by_source)


def stream_current_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature rows of the hourly ingest incrementally, as responses arrive.

    Late-arriving weather is still joined to its reading, so the final table matches the output of
    ``runs.hourly_feature_job``.
    """
    inputs = Inputs(spark, folder)
    return _run_replay(
        CurrentFeatures,
        inputs,
        pollution_responses="response_id",
        weather_responses="response_id",
    )


def stream_payload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a stream of pollution responses into scored readings keyed by city and time.

    Both current and history responses are included. The item with the highest response id is kept regardless of
    arrival order, and malformed payloads are quarantined without stopping the stream.
    """
    return _run_replay(
        PayloadIngest, Inputs(spark, folder), pollution_responses="response_id"
    )


def stream_hourly_last_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest reading for each city and hour from the readings stream.

    A reading updates its UTC hour no matter how late it arrives, and the most recent hours are visible immediately.
    """
    return _run_replay(
        HourlyLastReading, Inputs(spark, folder), air_readings="reading_id"
    )


def stream_closed_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Append the latest reading for each city and hour as final once the five-day watermark has passed that hour.

    Readings are replayed in arrival order. ``is_closed`` is false for the hours that are still open at the end.
    Readings outside any open hour are written to a separate table; see ``streaming.closed_hours``.
    """
    return _run_replay(ClosedHours, Inputs(spark, folder), air_readings="reading_id")


def stream_latest_record(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest scored record for each city from the readings stream.

    A late reading with an older event time never overwrites a newer one. ``updated_at`` is when the reading was received.
    """
    return _run_replay(LatestRecord, Inputs(spark, folder), air_readings="reading_id")


def stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for every unhealthy predicted hour as predictions arrive.

    A score of 101 or more produces exactly one alert, with the city's name, even across restarts.
    """
    return _run_replay(
        PredictionAlerts, Inputs(spark, folder), prediction_log="prediction_id"
    )


def stream_lags_on_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the true lag features of every feature row as it arrives.

    Rows arrive in event-time order and are never updated. ``rows_before`` counts the available preceding rows, up to 24.
    """
    return _run_replay(
        LagsOnArrival, Inputs(spark, folder), stored_features=_EVENT_TIME_ORDER
    )


def stream_late_row_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain scores and lags by city and time, recomputing them as late and corrected readings arrive.

    Such a reading also changes the lags of up to 24 subsequent rows for its city, which are rewritten with it.
    """
    return _run_replay(LateRowRepair, Inputs(spark, folder), air_readings="reading_id")


def stream_weather_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match every timestamped air reading to the nearest weather reading across two streams.

    Uses the same rules as ``features.nearest_weather_match``. The result doesn't depend on which stream is ahead.
    """
    return _run_replay(
        WeatherMatch,
        Inputs(spark, folder),
        air_readings="reading_id",
        weather_readings="weather_id",
    )
