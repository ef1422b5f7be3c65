"""Daily cutoff arithmetic over the typed ``etl_hour`` / ``etl_minutes`` text of mirrors."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_NOW = "2024-04-01 00:00:00"
# Timestamps count microseconds in 64 bits, so they end about this many days from today.
DAYS_OF_TIME = 105_000_000


def now_literal(now) -> Column:
    """A naive-UTC ``TIMESTAMP_NTZ`` literal from text or a naive datetime, free of session zone."""
    if isinstance(now, Column):
        return now
    if isinstance(now, datetime):
        now = now.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(now)).cast("timestamp_ntz")


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def typed_int(c: Column) -> Column:
    """An integer when the trimmed text is an optional sign and ASCII digits, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast("long"))


def cutoff_offset(etl_hour: Column, etl_minutes: Column) -> Column:
    """Minutes from midnight to the cutoff, unchecked; NULL when a field is not an integer."""
    h, m = typed_int(etl_hour), typed_int(etl_minutes)
    return F.when((F.abs(h) < 10 ** 15) & (F.abs(m) < 10 ** 17), h * 60 + m)


def cutoff_before(now: Column, offset: Column) -> Column:
    """Latest daily cutoff strictly before ``now``, ``offset`` minutes after midnight.

    ``t`` is midnight of now's date plus the offset, so 90 minutes roll over and hour 30 lands
    tomorrow; the cutoff is ``t`` minus a day when ``t >= now``.  At ``now`` exactly equal to
    today's cutoff, yesterday's applies.  NULL when the offset is NULL or the time lies outside
    the range of timestamps.
    """
    days = F.floor(F.when(F.abs(offset) < 1440 * DAYS_OF_TIME, offset) / 1440).cast("int")
    t = F.timestamp_add("MINUTE", F.pmod(offset, F.lit(1440)), F.timestamp_add("DAY", days, now.cast("date").cast("timestamp_ntz")))
    return F.timestamp_add("DAY", -(t >= now).cast("int"), t)


def previous_cutoff(now: Column, etl_hour: Column, etl_minutes: Column) -> Column:
    """Latest daily cutoff strictly before ``now``, of the hour and minutes as typed."""
    return cutoff_before(now, cutoff_offset(etl_hour, etl_minutes))


def minute_of_day(etl_hour: Column, etl_minutes: Column) -> Column:
    """``(60*h + m) mod 1440`` for integer fields, NULL otherwise."""
    h, m = typed_int(etl_hour), typed_int(etl_minutes)
    return F.pmod(F.try_add(F.try_multiply(h, F.lit(60)), m), F.lit(1440)).cast("int")


def field_problem(c: Column, max_value: int) -> Column:
    """Why a cutoff field would be refused at registration: blank, not_integer or out_of_range."""
    return (
        F.when(c.isNull() | c.rlike(r"\A\s*\z"), F.lit("blank"))
        .when(~c.rlike(r"\A[0-9]{1,2}\z"), F.lit("not_integer"))
        .when(c.cast("int") > max_value, F.lit("out_of_range"))
    )


def schedule_ok(etl_hour: Column, etl_minutes: Column) -> Column:
    """True when both fields are one or two ASCII digits within 0-23 and 0-59."""
    return field_problem(etl_hour, 23).isNull() & field_problem(etl_minutes, 59).isNull()
