"""Time arithmetic in UTC.

All calculations use epoch microseconds, so results do not depend on the session time zone or on
daylight saving time.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(moment: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    return to_micros((moment if moment.tzinfo else moment.replace(tzinfo=UTC)) - EPOCH)


def from_epoch_micros(count: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=count)


def instant(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_micros(moment)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds(duration_micros: Column) -> Column:
    """Convert microseconds to fractional seconds."""
    return duration_micros / to_micros(SECOND)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def whole_seconds(duration_micros: Column) -> Column:
    """Convert microseconds to whole seconds, rounding down."""
    return floor_div(duration_micros, to_micros(SECOND))


def slot(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned time slot of size `width` that contains `timestamp`."""
    return floor_div(F.unix_micros(timestamp), to_micros(width))


def ceil_slot_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the first slot that starts at or after `timestamp`."""
    return -floor_div(-F.unix_micros(timestamp), to_micros(width))


def slot_start(slot_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the slot at `slot_index`."""
    return F.timestamp_micros(slot_index.cast("long") * to_micros(width))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(slot(timestamp, DAY).cast("int"))


def is_late_arrival(
    event_time: Column | str, arrival_time: Column | str, max_delay: timedelta
) -> Column:
    """Check whether a record arrived more than `max_delay` after its event time."""
    return micros_between(event_time, arrival_time) > to_micros(max_delay)
