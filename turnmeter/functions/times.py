"""Time arithmetic on ``timestamp_ntz`` values in UTC.

Spark's ``timestampdiff``, ``date_trunc`` and ``unix_millis`` depend on the session time zone
and shift around daylight-saving transitions, so these helpers use intervals instead.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)
_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)\z"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def time_literal(dt: datetime) -> Column:
    return F.expr(f"timestamp_ntz'{as_utc(dt).isoformat()}'")


def day_literal(day: date) -> Column:
    return F.expr(f"date'{day.isoformat()}'")


def interval(duration: timedelta) -> Column:
    return F.expr(f"interval {duration // MICROSECOND} microseconds")


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``."""
    return F.call_function("div", end - start, interval(unit))


def since_epoch(ts: Column, unit: timedelta) -> Column:
    return elapsed(time_literal(_EPOCH), ts, unit)


def from_epoch(count: Column, unit: timedelta) -> Column:
    return time_literal(_EPOCH) + interval(unit) * count


def time_bucket(ts: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing ``ts``."""
    return elapsed(time_literal(datetime.min), ts, width)


def bucket_start(ts: Column, width: timedelta) -> Column:
    return time_literal(datetime.min) + interval(width) * time_bucket(ts, width)


def day_of(ts: Column | str = "ts") -> Column:
    return (F.col(ts) if isinstance(ts, str) else ts).cast("date")


def clamp_timestamp(ts: Column) -> Column:
    """Clamp a timestamp to years 1 to 9999, the range supported by Python and most other readers."""
    min_ts = time_literal(datetime.min)
    max_ts = time_literal(datetime.max)
    return F.when(ts.isNotNull(), F.greatest(F.least(ts, max_ts), min_ts))


def partition_date(ts: Column | str = "ts") -> Column:
    """Return a row's partition date, clamping out-of-range timestamps to the first or last supported day."""
    return day_of(clamp_timestamp(F.col(ts) if isinstance(ts, str) else ts))


def week_start(ts: Column | str = "ts") -> Column:
    """Return the Monday of the week containing ``ts``."""
    return F.trunc(day_of(ts), "week")


def non_negative_elapsed_ms(start: Column, end: Column) -> Column:
    """Return milliseconds from ``start`` to ``end``: 0 if ``end`` is earlier, null if either is null."""
    return F.when(end < start, 0).otherwise(elapsed(start, end, MILLISECOND))


def parse_utc_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.fraction]Z``, truncating to microseconds; null if invalid."""
    return F.when(
        text.rlike(_DATETIME_PATTERN + r"(\.\d+)?Z\z"), text.try_cast("timestamp_ntz")
    )


def parse_zoned_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.mmm]`` followed by ``Z`` or a UTC offset; null if invalid."""
    return F.when(
        text.rlike(_DATETIME_PATTERN + r"(\.\d{3})?" + _TIMEZONE_PATTERN),
        _zoned_to_utc(text),
    )


def parse_epoch_millis(text: Column) -> Column:
    """Parse a string of 1 to 13 digits as epoch milliseconds; null if invalid."""
    return F.when(
        text.rlike(r"\A\d{1,13}\z"), from_epoch(text.try_cast("bigint"), MILLISECOND)
    )


def parse_any_time(text: Column) -> Column:
    """Parse epoch milliseconds or an ISO date or timestamp, assuming UTC if no zone is given; null if invalid."""
    return (
        F.when(~text.rlike(r"\A(?!0000)\d{4}-"), parse_epoch_millis(text))
        .when(text.rlike(_TIMEZONE_PATTERN), _zoned_to_utc(text))
        .otherwise(text.try_cast("timestamp_ntz"))
    )


def _zoned_to_utc(text: Column) -> Column:
    """Convert a zoned timestamp string to UTC and clamp it, since the offset can push it out of range."""
    return clamp_timestamp(
        from_epoch(F.unix_micros(text.try_cast("timestamp_ltz")), MICROSECOND)
    )
