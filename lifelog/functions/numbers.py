"""Exact integer rounding and duration formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_div(value: Column, divisor: int) -> Column:
    """``value / divisor`` rounded to a whole number, exact halves to even.

    Integer arithmetic only, so it is exact for every bigint.
    """
    q = ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")
    rem2 = F.pmod(value, F.lit(divisor)) * 2
    return (F.when(rem2 > divisor, q + 1)
            .when(rem2 < divisor, q)
            .otherwise(q + F.pmod(q, F.lit(2))))


def one_decimal_hours(ms: Column) -> Column:
    """Milliseconds as hours rounded to one decimal, as a double.

    Rounds the double ``ms / 3.6e6`` by its exact binary value, exact ties to
    even (so 483 minutes give 8.1 although 8.05 is written). With ``k`` the
    tenths below the value, the sign of ``10x - (k + 0.5)`` decides; it is
    computed as ``(8x - (k + 0.5)) + 2x``, whose first step is exact.
    """
    x = ms.cast("double") / F.lit(3_600_000.0)
    k = ((ms - F.pmod(ms, F.lit(360_000))) / F.lit(360_000)).cast("long")
    r = (F.lit(8.0) * x - (k.cast("double") + F.lit(0.5))) + F.lit(2.0) * x
    step = F.when(r > 0, F.lit(1)).when(r < 0, F.lit(0)).otherwise(F.pmod(k, F.lit(2)))
    return (k + step).cast("double") / F.lit(10.0)


def clock_text(ms: Column) -> Column:
    """Duration text '[N day(s), ]H:MM:SS[.ffffff]'.

    Days are whole 24-hour periods counted down (floor), as in
    ``str(datetime.timedelta)``; a fractional second adds six digits.
    """
    day_ms = 86_400_000
    days = ((ms - F.pmod(ms, F.lit(day_ms))) / F.lit(day_ms)).cast("long")
    rest = F.pmod(ms, F.lit(day_ms))
    hours = (rest / 3_600_000).cast("long")
    minutes = (F.pmod(rest, F.lit(3_600_000)) / 60_000).cast("long")
    seconds = (F.pmod(rest, F.lit(60_000)) / 1000).cast("long")
    micros = F.pmod(rest, F.lit(1000)) * 1000
    clock = F.format_string("%d:%02d:%02d", hours, minutes, seconds)
    clock = F.when(micros != 0, F.concat(clock, F.format_string(".%06d", micros))).otherwise(clock)
    prefix = F.format_string("%d %s, ", days,
                             F.when(F.abs(days) == 1, F.lit("day")).otherwise(F.lit("days")))
    return F.when(days != 0, F.concat(prefix, clock)).otherwise(clock)
