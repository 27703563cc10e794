"""A job's as-of time, passed explicitly so that reruns are reproducible."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from time import monotonic
from zoneinfo import ZoneInfo

BUSINESS_ZONE = "Asia/Ho_Chi_Minh"


@dataclass(frozen=True)
class Clock:
    """An instant and the business time zone that defines day and month boundaries.

    ``now`` is stored as naive UTC, like every stored timestamp; timezone-aware values are converted.
    """

    now: datetime
    zone: str = BUSINESS_ZONE

    def __post_init__(self) -> None:
        if self.now.tzinfo is not None:
            object.__setattr__(self, "now", _naive_utc(self.now))

    @property
    def today(self) -> date:
        return self.now.replace(tzinfo=UTC).astimezone(ZoneInfo(self.zone)).date()

    @property
    def first_of_month(self) -> date:
        return self.today.replace(day=1)

    @property
    def month_start(self) -> datetime:
        """Local midnight on the first of this month, in UTC."""
        return _naive_utc(
            datetime.combine(self.first_of_month, time(), ZoneInfo(self.zone))
        )

    def ticking(self) -> Callable[[], Clock]:
        """Return a factory for clocks advanced from this one by the time elapsed since this call."""
        start_time = monotonic()
        return lambda: Clock(
            self.now + timedelta(seconds=monotonic() - start_time), self.zone
        )


def _naive_utc(timestamp: datetime) -> datetime:
    return timestamp.astimezone(UTC).replace(tzinfo=None)


# Timestamp of the current extract, and the default clock for jobs called from Python.
EXTRACT_CLOCK = Clock(datetime(2024, 3, 15, 3))
