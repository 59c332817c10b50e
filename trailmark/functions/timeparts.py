"""UTC calendar parts of timestamps, independent of the session time zone.

All dates, hours and weeks in reports are UTC.  Spark's ``to_date`` and
``hour`` follow ``spark.sql.session.timeZone``; these helpers work on the
epoch microseconds instead, so a job gives the same answer in any session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _floor_div(micros: Column, unit: int) -> Column:
    return (micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)


def epoch_day(ts: Column) -> Column:
    """Whole UTC days since 1970-01-01."""
    return _floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(epoch_day(ts))


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.pmod(_floor_div(F.unix_micros(ts), MICROS_PER_HOUR), F.lit(24)).cast("int")


def iso_weekday(ts: Column) -> Column:
    """1 for Monday to 7 for Sunday, in UTC (1970-01-01 was a Thursday)."""
    return (F.pmod(epoch_day(ts) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def utc_week_start(ts: Column) -> Column:
    """Monday of the UTC week holding the timestamp."""
    day = epoch_day(ts)
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    unit = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit)))


def payload_instant(text: Column) -> Column:
    """Read a zone-less ``yyyy-MM-dd HH:mm:ss.SSS`` payload time as a UTC instant.

    Malformed text gives NULL.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss.SSS Z"))


def millis_between(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later`` (negative if reversed)."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    # Truncate toward zero, as a whole-millisecond difference reads.
    return F.when(diff >= 0, F.floor(diff / 1000)).otherwise(F.ceil(diff / 1000)).cast("long")
