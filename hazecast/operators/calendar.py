"""City time zone lookup and calendar features in local time."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions import clock
from hazecast.functions.numbers import string_literals
from hazecast.operators.frames import with_columns

# IANA names missing from the JVM's list of available zone IDs.
_UNLISTED_ZONES = ("EST", "HST", "MST", "ROC", "GMT+0", "GMT-0")


@cache
def _zone_names(spark: SparkSession) -> tuple[str, ...]:
    """Return the IANA names in the time zone database that Spark uses for conversions."""
    zone_ids = (
        getattr(spark._jvm, "java.time.ZoneId")
        .getAvailableZoneIds()
        .toString()
        .strip("[]")
        .split(", ")
    )
    return (
        *sorted(name for name in zone_ids if not name.startswith("SystemV/")),
        *_UNLISTED_ZONES,
    )


def is_known_zone(spark: SparkSession, zone_expr: str) -> str:
    """Return a SQL predicate that checks whether ``zone_expr`` exactly matches an IANA zone name; never null."""
    return f"coalesce({zone_expr} IN ({string_literals(_zone_names(spark))}), false)"


def city_zones(cities: DataFrame, *columns: str) -> DataFrame:
    """Select ``city_id``, ``columns`` and ``event_timezone`` for each city, defaulting to UTC for unknown zones."""
    is_known = is_known_zone(cities.sparkSession, "tz_name")
    return cities.selectExpr(
        "city_id", *columns, f"if({is_known}, tz_name, 'UTC') AS event_timezone"
    )


def with_zone(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``event_timezone``, defaulting to UTC for cities missing from ``cities``.

    The city table grows with the data, so there is no broadcast hint: Spark broadcasts it only while it is small.
    """
    joined = df.join(city_zones(cities), "city_id", "left")
    return joined.selectExpr(
        *df.columns, "coalesce(event_timezone, 'UTC') AS event_timezone"
    )


def with_local_calendar(df: DataFrame) -> DataFrame:
    """Set ``local_date`` and the five calendar features. Requires an ``event_timezone`` column."""
    offset = clock.zone_offset("event_time", "event_timezone")
    localized = df.selectExpr(
        "*", f"{clock.to_local_timestamp('event_time', offset)} AS _local"
    )
    with_date = with_columns(
        localized, {"local_date": "date(_local)", "hour": "hour(_local)"}
    ).drop("_local")
    return with_columns(
        with_date,
        {
            "day": "day(local_date)",
            "month": "month(local_date)",
            "weekday": "weekday(local_date)",
            "is_weekend": "int(weekday(local_date) >= 5)",
        },
    )


def with_calendar(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Set ``event_timezone``, ``local_date`` and the five calendar features, with Monday as weekday 0."""
    return with_local_calendar(with_zone(df, cities))


def with_local_text(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add ``<time_col>_local``: the timestamp formatted in the row's ``event_timezone``, with the UTC offset at that time."""
    with_offset = df.selectExpr(
        "*", f"{clock.zone_offset(time_col, 'event_timezone')} AS _offset"
    )
    return with_offset.selectExpr(
        *df.columns,
        f"{clock.format_local_timestamp(time_col, '_offset')} AS {time_col}_local",
    )
