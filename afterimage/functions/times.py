"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

Spark's `date_trunc`, `date_format` and `timestampdiff` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. These helpers are independent of that setting.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def lookback_start(as_of: Column | date, days: int) -> Column:
    """Return the start of the day `days` days before `as_of`."""
    if days < 0:
        raise ValueError(f"the lookback must not be negative, got {days} days")
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of.isoformat())
    return F.date_sub(F.to_date(as_of_col), days).cast("timestamp_ntz")


def month_start(time: Column | str) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(F.to_date(time), "month")


def explode_date_range(start_date: Column | date, end_date: Column | date) -> Column:
    """Generate one row per day from `start_date` to `end_date`, inclusive."""
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def epoch_micros(time: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return (seconds_between(timestamp_ntz_lit(EPOCH), time) * 1_000_000).cast("long")


def text_to_the_second(time: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DD HH:MM:SS`, truncating fractional seconds."""
    return F.substring_index(time.cast("string"), ".", 1)


def truncate_to_second(time: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return time - F.make_dt_interval(
        secs=F.pmod(F.extract(F.lit("SECOND"), time), F.lit(1))
    )
