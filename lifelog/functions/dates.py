"""Date and time expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epochs beyond this many milliseconds either side of 1970 fall outside the
# nanosecond timestamp range (1677-09-21 .. 2262-04-11) and read as unknown.
EPOCH_MS_LIMIT = 9_223_372_036_854



def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


# Full English day and month names, Sunday first as dayofweek() counts.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]

_LOCAL_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
_LOCAL_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def epoch_ms_to_ts(ms: Column | str, sentinels: tuple[int, ...] = (0,)) -> Column:
    """UTC epoch milliseconds -> ``timestamp_ntz``.

    Sentinel values and values outside the representable range become NULL.
    The arithmetic is on a zone-less epoch, so no session zone shifts it.
    """
    ms = F.col(ms) if isinstance(ms, str) else ms
    bad = (ms < -EPOCH_MS_LIMIT) | (ms > EPOCH_MS_LIMIT)
    if sentinels:
        bad = bad | ms.isin(*sentinels)
    return F.when(~bad, F.timestamp_add("MILLISECOND", ms, _epoch()))


def parse_local_ts(text: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS[.fff]' -> ``timestamp_ntz``; anything else -> NULL."""
    return F.when(text.rlike(_LOCAL_TS), text.try_cast("timestamp_ntz"))


def parse_local_date(text: Column) -> Column:
    """'YYYY-MM-DD' -> date; anything else, including impossible dates -> NULL."""
    return F.when(text.rlike(_LOCAL_DATE), text.try_cast("date"))


def minute_label(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM' of a zone-less time, seconds truncated."""
    return F.substring(ts.cast("string"), 1, 16)


def sunday_weekday(day: Column) -> Column:
    """Day of the week with Sunday 0 .. Saturday 6."""
    return (F.dayofweek(day) - 1).cast("long")


def day_name(day: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.dayofweek(day))


def month_name(day: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(day))


def month_label(day: Column) -> Column:
    """'January-2024'."""
    return F.concat_ws("-", month_name(day), F.year(day).cast("string"))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def iso_week(day: Column) -> Column:
    return F.weekofyear(day).cast("int")


def iso_year(day: Column) -> Column:
    """ISO-8601 week-numbering year: the year of the week's Thursday."""
    return F.year(F.date_add(day, 3 - F.weekday(day))).cast("int")
