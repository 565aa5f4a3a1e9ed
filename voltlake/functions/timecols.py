"""Time column expressions that give the same answer in any session time zone.

All grouping and joining happens on UTC instants.  Spark's ``date_trunc`` and
``to_date`` follow the session zone, so hour and day buckets are computed
from epoch microseconds instead; local wall-clock time is derived from the
instant with an explicit zone.  Every expression here is a built-in Catalyst
expression and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltlake.vocabulary import LOCAL_ZONE

MICROS_PER_HOUR = 3_600_000_000
SECONDS_PER_DAY = 86_400

# ISO-8601 instants as the feeds write them: minutes, optional seconds and
# milliseconds, then a UTC designator or offset.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss][.SSS]XXX"

# The instants in UTC with seconds among them, which a cast reads the same way and much faster.
_UTC_INSTANT = r"^[1-9]\d{3}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?Z\z"


def _ntz_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_floor(c: Column | str) -> Column:
    """Floor an instant to its UTC hour."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of an instant."""
    days = F.floor(F.unix_seconds(_col(c)) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_wall_clock(c: Column | str) -> Column:
    """The instant's UTC wall-clock reading as a timestamp without zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), _ntz_epoch())


def local_time(c: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time in ``zone`` at an instant, daylight saving included.

    Returns ``timestamp_ntz``; two instants an hour apart may share a local
    time when daylight saving ends, so the result is for reading, never a key.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(c))


def utc_offset_hours(c: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Whole-hour offset of ``zone`` from UTC at an instant (2 or 3 for Helsinki)."""
    offset_micros = F.timestamp_diff("MICROSECOND", utc_wall_clock(c), local_time(c, zone))
    return (offset_micros / F.lit(MICROS_PER_HOUR)).cast("int")


def parse_instant(c: Column | str) -> Column:
    """Parse ISO-8601 text such as ``2024-01-01T00:00:00.000Z`` to an instant.

    Text that does not parse gives NULL, so callers can flag it instead of
    failing the whole job.
    """
    text = _col(c)
    other = F.try_to_timestamp(F.trim(text), F.lit(ISO_INSTANT_PATTERN))
    return F.when(text.rlike(_UTC_INSTANT), text.try_cast("timestamp")).otherwise(other)


def hours_between(first: Column | str, last: Column | str) -> Column:
    """Array of every UTC hour from ``first`` to ``last`` inclusive (both hour-aligned)."""
    return F.sequence(_col(first), _col(last), F.expr("INTERVAL 1 HOUR"))
