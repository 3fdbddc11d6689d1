"""Limits and time windows that jobs take as arguments."""

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

MAX_HORIZON = 72
DEFAULT_ALERT_LIMIT = 20
MAX_ALERT_LIMIT = 500
BACKFILL_DAYS = 60


def clamp_horizon(hours: int | None) -> int:
    """Clamp the forecast horizon to between 1 and 72 hours. ``None`` and 0 select the maximum."""
    return max(1, min(int(hours or MAX_HORIZON), MAX_HORIZON))


def clamp_limit(limit: int) -> int:
    """Clamp the number of alerts to list to between 1 and 500."""
    return max(1, min(int(limit), MAX_ALERT_LIMIT))


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. A naive datetime is interpreted as UTC, never as system local time."""
    return (
        timestamp.replace(tzinfo=timezone.utc)
        if timestamp.tzinfo is None
        else timestamp.astimezone(timezone.utc)
    )


@dataclass(frozen=True)
class HourWindow:
    """A range of whole UTC hours from ``start`` to ``end``, both inclusive."""

    start: datetime
    end: datetime

    @classmethod
    def ending(cls, end: datetime, days: int = BACKFILL_DAYS) -> "HourWindow":
        """Return a window of ``days`` days ending at ``end`` truncated to the hour."""
        if days < 1:
            raise ValueError(f"A window spans at least one day, not {days}.")
        last_hour = as_utc(end).replace(minute=0, second=0, microsecond=0)
        return cls(last_hour - timedelta(days=days), last_hour)

    @property
    def hours(self) -> int:
        return (self.end - self.start) // timedelta(hours=1) + 1
