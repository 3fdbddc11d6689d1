"""Nearest-timestamp join of readings with weather.

Both sides are unioned and sorted within (city, time bucket) partitions, and each reading is compared with the previous
and next weather rows, which avoids a range join. A bucket spans three hours. For dense cities, where that would be too
large for one task, a bucket spans one minute and gets a copy of the nearest weather row before and after it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazecast.functions.clock import MICROS_PER_SECOND, MINUTE, period_number
from hazecast.operators.city_sets import CitySet, find_bursty_cities
from hazecast.operators.frames import summarize, union_all
from hazecast.schemas import KEY_COLUMNS, WEATHER

TOLERANCE_MINUTES = 90
TOLERANCE_SECONDS = TOLERANCE_MINUTES * MINUTE
BUCKET_SECONDS = 2 * TOLERANCE_SECONDS

# A reading's own bucket, and the two buckets that cover every reading within the tolerance of a weather row.
_EVENT_BUCKET = period_number("event_time", BUCKET_SECONDS)
_CANDIDATE_BUCKETS = f"""array({period_number("event_time", BUCKET_SECONDS, -TOLERANCE_SECONDS)},
                             {period_number("event_time", BUCKET_SECONDS, TOLERANCE_SECONDS)})"""
_EVENT_MINUTE = period_number("event_time", MINUTE)


def get_affected_buckets(df: DataFrame) -> DataFrame:
    """Return the city and start time of each bucket in which ``df`` can change a match. No bucket spans two days."""
    buckets = df.selectExpr("city_id", f"explode({_CANDIDATE_BUCKETS}) AS bucket")
    return buckets.selectExpr(
        "city_id", f"timestamp_seconds(bucket * {BUCKET_SECONDS}) AS event_time"
    ).distinct()


def filter_by_buckets(readings: DataFrame, buckets: DataFrame) -> DataFrame:
    """Filter readings to the buckets returned by ``get_affected_buckets``."""
    bucketed_readings, target_buckets = (
        df.selectExpr("*", f"{_EVENT_BUCKET} AS _bucket") for df in (readings, buckets)
    )
    return bucketed_readings.join(
        target_buckets, ["city_id", "_bucket"], "left_semi"
    ).selectExpr(*readings.columns)


def find_dense_cities(
    readings: DataFrame, weather: DataFrame, skewed_cities: CitySet | None = None
) -> CitySet:
    """Find the cities with a three-hour bucket that has too many rows for one task."""
    return find_bursty_cities(
        readings.selectExpr(*KEY_COLUMNS).union(weather.selectExpr(*KEY_COLUMNS)),
        BUCKET_SECONDS,
        skewed_cities,
    )


def with_nearest_weather(
    readings: DataFrame,
    weather: DataFrame,
    dense_cities: CitySet,
    columns: Sequence[str] = WEATHER,
    arrival: str = "0",
) -> DataFrame:
    """Add ``columns`` from the city's nearest weather row within 90 minutes, or nulls. Ties go to the earlier row.

    Among weather rows with the same timestamp, the last by ``arrival`` is used if that timestamp is at or before the
    reading, otherwise the first. Columns of the same name in ``readings`` are replaced. ``dense_cities`` only affects
    partitioning.
    """
    reading_columns = [name for name in readings.columns if name not in columns]
    bucketed_readings = dense_cities.marked(readings, "_dense").selectExpr(
        *reading_columns, f"if(_dense, {_EVENT_MINUTE}, {_EVENT_BUCKET}) AS _bucket"
    )
    candidates = weather.filter("event_time IS NOT NULL").selectExpr(
        *KEY_COLUMNS,
        f"{arrival} AS _arrival",
        f"struct(event_time AS _time, {', '.join(columns)}) AS _offer",
    )
    window_clause = "IGNORE NULLS OVER (PARTITION BY city_id, _bucket ORDER BY event_time, _arrival NULLS LAST)"
    neighbours = union_all(
        [bucketed_readings, _bucket_weather_candidates(candidates, dense_cities)]
    ).selectExpr(
        *reading_columns,
        "_offer",
        f"lag(_offer) {window_clause} AS _before",
        f"lead(_offer) {window_clause} AS _after",
    )
    previous_gap = "unix_micros(event_time) - unix_micros(_before._time)"
    next_gap = "unix_micros(_after._time) - unix_micros(event_time)"
    tolerance_micros = TOLERANCE_SECONDS * MICROS_PER_SECOND
    nearest = f"CASE WHEN {previous_gap} <= least({next_gap}, {tolerance_micros}) THEN _before WHEN {next_gap} <= {tolerance_micros} THEN _after END"
    matched = neighbours.filter("_offer IS NULL").selectExpr(
        *reading_columns, f"{nearest} AS _match"
    )
    return matched.selectExpr(
        *reading_columns, *(f"_match.{name} AS {name}" for name in columns)
    )


def _bucket_weather_candidates(
    candidates: DataFrame, dense_cities: CitySet
) -> DataFrame:
    """Replicate each weather row to every ``_bucket`` in which it could be a reading's nearest match."""
    bucket_expr = (
        f"explode(if(_dense, array({_EVENT_MINUTE}), {_CANDIDATE_BUCKETS})) AS _bucket"
    )
    bucketed = dense_cities.marked(candidates, "_dense").selectExpr(
        *candidates.columns, bucket_expr
    )
    return (
        bucketed.unionByName(
            _replicate_boundary_candidates(dense_cities.inside(candidates))
        )
        if dense_cities.count
        else bucketed
    )


def _replicate_boundary_candidates(candidates: DataFrame) -> DataFrame:
    """Replicate each minute's first row to earlier minute buckets and its last row to later ones.

    Replication extends to the nearest minute that has weather, capped at the tolerance.
    """
    row_struct = "struct(event_time, _arrival, _offer)"
    sort_key = "struct(event_time, _arrival)"
    minute_boundaries = summarize(
        candidates.selectExpr("*", f"{_EVENT_MINUTE} AS minute_no"),
        ["city_id", "minute_no"],
        earliest=f"min_by({row_struct}, {sort_key})",
        latest=f"max_by({row_struct}, {sort_key})",
    )
    window_clause = "OVER (PARTITION BY city_id ORDER BY minute_no)"
    bucket_ranges = minute_boundaries.selectExpr(
        "*",
        f"greatest(lag(minute_no) {window_clause}, minute_no - {TOLERANCE_MINUTES}) AS back_to",
        f"least(lead(minute_no) {window_clause}, minute_no + {TOLERANCE_MINUTES}) AS on_to",
    )
    backward = bucket_ranges.selectExpr(
        "city_id", "earliest.*", "explode(sequence(back_to, minute_no - 1)) AS _bucket"
    )
    forward = bucket_ranges.selectExpr(
        "city_id", "latest.*", "explode(sequence(minute_no + 1, on_to)) AS _bucket"
    )
    return backward.unionByName(forward)


def match_feeds(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Return one row per reading id in the raw feeds, with the id, time and values of its nearest weather row.

    Any number of duplicates and corrections may share a city and timestamp, so only the first and last weather row per
    timestamp are candidates. Each distinct reading timestamp is matched once and joined back to its readings.
    """
    weather_struct = f"struct(weather_id, {', '.join(WEATHER)})"
    boundary_rows = summarize(
        weather.filter("event_time IS NOT NULL"),
        KEY_COLUMNS,
        oldest=f"min_by({weather_struct}, weather_id)",
        newest=f"max_by({weather_struct}, weather_id)",
    )
    candidates = boundary_rows.selectExpr(
        *KEY_COLUMNS,
        "event_time AS weather_time",
        "inline(if(oldest.weather_id = newest.weather_id, array(newest), array(oldest, newest)))",
    )
    columns = ("weather_id", "weather_time", *WEATHER)
    reading_keys = (
        readings.filter("event_time IS NOT NULL").selectExpr(*KEY_COLUMNS).distinct()
    )
    matches = with_nearest_weather(
        reading_keys,
        candidates,
        find_dense_cities(readings, weather),
        columns,
        arrival="weather_id",
    )
    distinct_readings = readings.selectExpr("reading_id", *KEY_COLUMNS).distinct()
    return distinct_readings.join(matches, list(KEY_COLUMNS), "left").selectExpr(
        "reading_id", *KEY_COLUMNS, *columns
    )
