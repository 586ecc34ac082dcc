"""Time expressions over zoneless clock readings.

Report times are local clock readings with a separate zone name, so they are kept as
``timestamp_ntz``: no daylight-saving shift ever applies to a duration or a time of day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted time text: 'YYYY-MM-DD HH:MM:SS' with an optional fraction.
DATETIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_datetime_text(c: Column | str) -> Column:
    """True when the text is a real date-time of the accepted shape ('2019-02-31 ...' is not)."""
    text = _col(c)
    return F.coalesce(
        text.rlike(DATETIME_TEXT_PATTERN) & text.try_cast("timestamp_ntz").isNotNull(), F.lit(False)
    )


def parse_timestamp(c: Column | str) -> Column:
    """Text to a zoneless timestamp; null for text that ``is_datetime_text`` rejects."""
    text = _col(c)
    return F.when(is_datetime_text(text), text.try_cast("timestamp_ntz"))


def second_of_day(ts: Column | str) -> Column:
    """Seconds since midnight, 0-86399."""
    t = _col(ts)
    return (F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)).cast("int")


def day_of_week(ts: Column | str) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(_col(ts)).cast("int")


def clock_text(ts: Column | str) -> Column:
    """Time of day as 'HH:MM:SS', any fraction dropped."""
    return F.substring(_col(ts).cast("string"), 12, 8)


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """End minus start in seconds, negative when the end comes first."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(1e6)


def date_of(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return _col(ts).cast("date")


def date_to_timestamp(d: Column | str) -> Column:
    """Midnight of a date, zoneless."""
    return _col(d).cast("timestamp_ntz")
