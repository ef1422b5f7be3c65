"""Refresh stamps: UTC start times written as ``yyyy-MM-dd HH:mm:ss`` text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid stamp: 4-digit year, 1-2 digit month and day, white space, 1-2 digit h:m:s, nothing else.
STAMP_PATTERN = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\s+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def parse_stamp(stamp: Column) -> Column:
    """The stamp as ``TIMESTAMP_NTZ`` when it is valid and names a real calendar time, else NULL."""

    def part(i):
        return F.regexp_extract(stamp, STAMP_PATTERN, i).cast("int")

    real = (part(4) <= 23) & (part(5) <= 59) & (part(6) <= 59)
    ts = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    return F.when(stamp.rlike(STAMP_PATTERN) & real, ts)


def format_stamp(ts: Column) -> Column:
    """A time truncated to whole seconds, as stamp text; casts keep it free of the session zone."""
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)
