"""Column expressions for five-field UTC cron schedules, so each row can have its own schedule."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from dataproof.functions.binding import bind
from dataproof.functions.time import DAY, MINUTE, epoch_micros, to_micros, slot_start

# Inclusive bounds of each field. Sunday is weekday 0 or 7.
_FIELD_BOUNDS = {
    "minutes": (0, 59),
    "hours": (0, 23),
    "days": (1, 31),
    "months": (1, 12),
    "weekdays": (0, 7),
}
# One item of a comma-separated list: a number, or a wildcard or range with an optional step.
_ITEM_PATTERN = r"\A(?:([0-9]+)|(?:\*|([0-9]+)-([0-9]+))(?:/([0-9]+))?)\z"
_MINUTES_PER_DAY = DAY // MINUTE


def parse_schedule(cron: Column) -> Column:
    """Parse `cron` into a struct of allowed values per field, or null if it is invalid."""
    fields = F.split(F.trim(cron), " +")
    bounds = F.lit([list(pair) for pair in _FIELD_BOUNDS.values()])

    def build_schedule(parsed: Column) -> Column:
        is_valid = (F.size(fields) == len(_FIELD_BOUNDS)) & F.forall(
            parsed, F.isnotnull
        )
        either_day = ~(fields[2].startswith("*") | fields[4].startswith("*"))
        named_fields = (
            parsed[index].alias(name) for index, name in enumerate(_FIELD_BOUNDS)
        )
        return F.when(is_valid, F.struct(*named_fields, either_day.alias("either_day")))

    return bind(F.zip_with(fields, bounds, _parse_field), build_schedule)


def latest_fire_time(cron: Column, since: datetime, until: datetime) -> Column:
    """Return the latest fire time between `since` and `until` inclusive, or null if none."""
    first, last = _minute_range(since, until)

    def get_latest_minute(schedule: Column) -> Column:
        # All fire times on the last scheduled day may be after `until`, so check the last two.
        recent_days = F.slice(F.reverse(_scheduled_days(schedule, first, last)), 1, 2)
        return F.array_max(_scheduled_minutes(schedule, recent_days, first, last))

    return slot_start(bind(parse_schedule(cron), get_latest_minute), MINUTE)


def fire_times(schedule: Column, since: datetime, until: datetime) -> Column:
    """Return the sorted fire times of a parsed `schedule` between `since` and `until` inclusive."""
    first, last = _minute_range(since, until)
    minutes = _scheduled_minutes(
        schedule, _scheduled_days(schedule, first, last), first, last
    )
    return F.transform(minutes, lambda minute: slot_start(minute, MINUTE))


def _parse_field(field: Column, bounds: Column) -> Column:
    """Parse a comma-separated field into sorted distinct values, or null if any item is invalid."""
    items = F.transform(
        F.split(field, ","), lambda item: _parse_item(item, bounds[0], bounds[1])
    )
    return F.sort_array(F.array_distinct(F.flatten(items)))


def _parse_item(item: Column, lower: Column, upper: Column) -> Column:
    number, start, end, step = (
        F.regexp_extract(item, _ITEM_PATTERN, group).try_cast("double")
        for group in (1, 2, 3, 4)
    )
    first = F.coalesce(number, start, lower)
    last = F.coalesce(number, end, upper)
    stride = F.least(F.coalesce(step, F.lit(1)), upper + 1)
    is_valid = (
        item.rlike(_ITEM_PATTERN)
        & first.between(lower, last)
        & (last <= upper)
        & (stride > 0)
    )
    return F.when(
        is_valid, F.sequence(first.cast("int"), last.cast("int"), stride.cast("int"))
    )


def _minute_range(since: datetime, until: datetime) -> tuple[int, int]:
    """Return the first and last minute boundaries in the interval, as minutes since the epoch."""
    return -(-epoch_micros(since) // to_micros(MINUTE)), epoch_micros(
        until
    ) // to_micros(MINUTE)


def _scheduled_days(schedule: Column, first_minute: int, last_minute: int) -> Column:
    def is_scheduled(day: Column) -> Column:
        date = F.date_from_unix_date(day)
        dom_match = F.array_contains(schedule["days"], F.dayofmonth(date))
        dow_match = F.array_contains(
            schedule["weekdays"], F.dayofweek(date) - 1
        ) | F.array_contains(schedule["weekdays"], F.weekday(date) + 1)
        day_match = F.when(schedule["either_day"], dom_match | dow_match).otherwise(
            dom_match & dow_match
        )
        return F.array_contains(schedule["months"], F.month(date)) & day_match

    first_day = first_minute // _MINUTES_PER_DAY
    last_day = last_minute // _MINUTES_PER_DAY
    return F.filter(
        F.sequence(F.lit(first_day), F.lit(max(first_day, last_day))), is_scheduled
    )


def _scheduled_minutes(
    schedule: Column, days: Column, first_minute: int, last_minute: int
) -> Column:
    def expand_units(units: Column, factor: int, offsets: Column) -> Column:
        return F.flatten(
            F.transform(
                units,
                lambda unit: F.transform(
                    offsets, lambda offset: unit * factor + offset
                ),
            )
        )

    hours = expand_units(days.cast("array<long>"), 24, schedule["hours"])
    minutes = expand_units(hours, 60, schedule["minutes"])
    return F.filter(minutes, lambda minute: minute.between(first_minute, last_minute))
