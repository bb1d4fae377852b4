"""Date and time functions for ``timestamp_ntz`` values that represent UTC.

``date_trunc``, ``unix_timestamp`` and ``from_utc_timestamp`` are avoided because they depend
on the session time zone.
"""

from datetime import datetime, timezone
from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonetrail.functions.columns import ColumnOrName, as_column

# Time zone used for local times in the published marts.
MART_TIME_ZONE = "Australia/Sydney"

SECONDS_PER_HOUR = 3600


def day_of(ts: ColumnOrName) -> Column:
    """Return the UTC date."""
    return as_column(ts).cast("date")


def week_of(ts: ColumnOrName) -> Column:
    """Return the Monday of the UTC week as a date."""
    return F.trunc(day_of(ts), "week")


def month_of(ts: ColumnOrName) -> Column:
    """Return the first day of the UTC month as a date."""
    return F.trunc(day_of(ts), "month")


def hour_of(ts: ColumnOrName) -> Column:
    """Truncate the timestamp to the start of the UTC hour."""
    return day_of(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))


def time_bucket(ts: ColumnOrName, seconds: int) -> Column:
    """Return the index of the timestamp's bucket, for fixed-width buckets of ``seconds``."""
    elapsed = (as_column(ts) - utc_literal(datetime.min)).cast("long")
    return F.floor(elapsed / seconds)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference ``end - start`` in seconds, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast("double")


def utc_literal(dt: datetime | None = None) -> Column:
    """Return a UTC timestamp literal, defaulting to now. A naive ``dt`` is treated as UTC."""
    dt = dt or datetime.now(timezone.utc)
    if dt.tzinfo:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def local_time(ts: ColumnOrName, time_zone: Column) -> Column:
    """Convert UTC to local time, accounting for DST. Returns null if either input is null."""
    return F.convert_timezone(F.lit("UTC"), time_zone, as_column(ts))


def is_iana_time_zone(name: ColumnOrName) -> Column:
    """Check for an exact match with an IANA time zone name. Intended for the city list."""
    return F.array_contains(F.split(F.lit(_iana_names()), " "), as_column(name))


def usable_time_zone(name: ColumnOrName) -> Column:
    """Return the name if it is an IANA time zone that the JVM supports, otherwise null."""
    probe_ts = F.try_make_timestamp(*map(F.lit, (2000, 1, 1, 0, 0, 0)), as_column(name))
    return F.when(is_iana_time_zone(name) & probe_ts.isNotNull(), as_column(name))


@cache
def _iana_names() -> str:
    # Some systems add a "localtime" link to the host's time zone in the zoneinfo directory.
    return " ".join(sorted(available_timezones() - {"localtime"}))
