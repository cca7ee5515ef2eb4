"""Show times and business days.

Show times arrive as text 'yyyy-M-d H:m:s' (fields may be unpadded). They are
read as wall-clock ``timestamp_ntz`` values from the extracted fields, so the
result never depends on the session time zone, and impossible dates such as
June 31 read as null instead of failing the job. A business day runs from
06:00:00 to 05:59:59 the next morning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHOW_TIME_FIELDS = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"
DAY_START_HOUR = 6


def parse_show_time(text: Column | str) -> Column:
    """timestamp_ntz of the text, or null when it is null, empty or no real time.

    One regex test checks the shape; the six fields are then cut out with
    plain ``substring_index`` calls, which cost far less than one regex
    extraction per field.
    """
    t = F.col(text) if isinstance(text, str) else text
    cut = F.substring_index
    day, clock = cut(t, " ", 1), cut(t, " ", -1)
    fields = [
        cut(day, "-", 1), cut(cut(day, "-", 2), "-", -1), cut(day, "-", -1),
        cut(clock, ":", 1), cut(cut(clock, ":", 2), ":", -1), cut(clock, ":", -1),
    ]
    part = [f.try_cast("int") for f in fields]
    ts = F.try_make_timestamp_ntz(*part)
    # make_timestamp rolls second 60 into the next minute; a clock never shows it.
    return F.when(t.rlike(SHOW_TIME_FIELDS) & (part[5] < 60), ts)


def business_day(ts: Column | str, day_start_hour: int = DAY_START_HOUR) -> Column:
    """Date of the business day a wall-clock time belongs to."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.timestamp_add("HOUR", F.lit(-day_start_hour), t))


def show_hour(ts: Column | str) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(t)
