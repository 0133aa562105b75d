"""Date and timestamp helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    from_utc_timestamp,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    year,
)

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS = 1_000_000

SLOT_SECONDS = 30
GRAINS = ("minute", "hour", "day", "month", "year")

_FIXED_GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(dt: date | datetime) -> datetime:
    """Convert to a UTC datetime, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(dt, datetime):
        dt = datetime(dt.year, dt.month, dt.day)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def epoch_micros(dt: date | datetime) -> int:
    """Convert a date or datetime to microseconds since the epoch."""
    return (as_utc(dt) - _EPOCH) // timedelta(microseconds=1)


def period_of(dt: date | datetime, seconds: int) -> int:
    """Return the equivalent of :func:`period_index` for a Python date or datetime."""
    return epoch_micros(dt) // (seconds * MICROS)


def instant(dt: date | datetime) -> Column:
    """Convert a date or datetime to a timestamp literal."""
    return timestamp_micros(lit(epoch_micros(dt)))


def period_index(ts: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the epoch."""
    return floor(unix_seconds(ts) / seconds)


def period_start(ts: Column | str, seconds: int) -> Column:
    """Return the start of the fixed-length period containing ``ts``."""
    return timestamp_seconds(period_index(ts, seconds) * seconds)


def date_of_day(day_index: Column) -> Column:
    """Convert days since the epoch to a date."""
    return date_from_unix_date(day_index.cast("int"))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_of_day(period_index(ts, DAY))


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return pmod(period_index(ts, HOUR), 24).cast("int")


def grain_start(ts: Column | str, grain: str) -> Column:
    """Truncate ``ts`` to the start of its UTC minute, hour, day, month or year."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    if grain in _FIXED_GRAINS:
        return period_start(ts, _FIXED_GRAINS[grain])
    return timestamp_seconds(unix_date(trunc(utc_date(ts), grain)).cast("long") * DAY)


def calendar_keys(ts: Column | str, zone: str = "UTC") -> dict[str, Column]:
    """Return the year, month, day, hour and minute of ``ts`` in the time zone ``zone``."""
    local_ts = ts if zone == "UTC" else from_utc_timestamp(ts, zone)
    local_date = utc_date(local_ts)
    return {
        "year": year(local_date),
        "month": month(local_date),
        "day": dayofmonth(local_date),
        "hour": hour_of_day(local_ts),
        "minute": pmod(period_index(local_ts, MINUTE), 60).cast("int"),
    }
