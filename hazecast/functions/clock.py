"""Timestamp arithmetic, parsing and formatting, independent of the session and system time zones."""

from datetime import datetime

from hazecast.functions.numbers import string_literals
from hazecast.settings import HourWindow, as_utc

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)?\z"
)
_LENGTH_WITHOUT_ZONE = len("2025-01-31 00:00:00")


def timestamp_literal(value: datetime) -> str:
    """Format a datetime as a TIMESTAMP literal."""
    return f"TIMESTAMP '{as_utc(value).isoformat()}'"


def in_window(timestamp: str, window: HourWindow) -> str:
    """Check whether ``timestamp`` is in the window, using a predicate that can be pushed down to Parquet scans."""
    return f"{timestamp} >= {timestamp_literal(window.start)} AND {timestamp} <= {timestamp_literal(window.end)}"


def period_number(timestamp: str, period_seconds: int, offset_seconds: int = 0) -> str:
    """Return the number of whole periods from the epoch to ``timestamp`` plus ``offset_seconds``."""
    return f"floor((unix_seconds({timestamp}) + {offset_seconds}) / {period_seconds})"


def hour_start(epoch_hour: str) -> str:
    """Convert hours since the epoch to the timestamp at the start of that hour."""
    return f"timestamp_seconds(({epoch_hour}) * {HOUR})"


def floor_hour(timestamp: str) -> str:
    """Truncate ``timestamp`` to the UTC hour."""
    return hour_start(period_number(timestamp, HOUR))


def utc_date(timestamp: str) -> str:
    """Return the UTC date of ``timestamp``."""
    return f"date_from_unix_date(int({period_number(timestamp, DAY)}))"


def zone_offset(timestamp: str, zone: str) -> str:
    """Return the UTC offset of ``zone`` at ``timestamp`` in seconds. The JVM only accepts ROC as Asia/Taipei."""
    local_timestamp = (
        f"from_utc_timestamp({timestamp}, if({zone} = 'ROC', 'Asia/Taipei', {zone}))"
    )
    return f"(unix_seconds({local_timestamp}) - unix_seconds({timestamp}))"


def to_local_timestamp(timestamp: str, offset: str = "0") -> str:
    """Convert to local time at a UTC offset of ``offset`` seconds, as a TIMESTAMP_NTZ with second precision."""
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + (unix_seconds({timestamp}) + {offset}) * INTERVAL '1' SECOND)"


def format_utc_timestamp(timestamp: str) -> str:
    """Format ``timestamp`` in UTC, e.g. ``2025-03-30T20:00:00Z``."""
    return f"concat(replace(string({to_local_timestamp(timestamp)}), ' ', 'T'), 'Z')"


def format_local_timestamp(timestamp: str, offset: str) -> str:
    """Format ``timestamp`` as local time with its UTC offset, e.g. ``2025-03-31T01:30:00+0530``."""
    offset_hhmm = (
        f"abs({offset}) DIV {HOUR} * 100 + abs({offset}) % {HOUR} DIV {MINUTE}"
    )
    return f"""concat(replace(string({to_local_timestamp(timestamp, offset)}), ' ', 'T'),
                      if({offset} < 0, '-', '+'), lpad(string({offset_hhmm}), 4, '0'))"""


def weekday_name(weekday: str) -> str:
    """Return the English name for a weekday index (Monday = 0)."""
    return f"array({string_literals(WEEKDAY_NAMES)})[{weekday}]"


def parse_time(text: str) -> str:
    """Parse a timestamp with an optional ``Z`` or offset such as ``+05:30`` (default UTC); null if invalid."""
    text_with_zone = (
        f"if(length({text}) = {_LENGTH_WITHOUT_ZONE}, concat({text}, 'Z'), {text})"
    )
    return f"if({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({text_with_zone} AS timestamp), NULL)"


def age_minutes(timestamp: str, as_of: datetime) -> str:
    """Return the minutes from ``timestamp`` to ``as_of``; 0 if it is after ``as_of``, null if it is null."""
    elapsed = f"(unix_micros({timestamp_literal(as_of)}) - unix_micros({timestamp})) / {MINUTE * MICROS_PER_SECOND}"
    return f"if({timestamp} > {timestamp_literal(as_of)}, 0D, {elapsed})"
