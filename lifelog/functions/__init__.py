"""Column expressions shared by the jobs. All are native Spark expressions."""

from lifelog.functions.dates import (day_name, epoch_ms_to_ts, iso_week, iso_year, minute_label,
                                     month_label, month_name, month_start, parse_local_date,
                                     parse_local_ts, sunday_weekday)
from lifelog.functions.numbers import clock_text, one_decimal_hours, round_half_even_div
from lifelog.functions.text import composed, normalized_name

__all__ = [
    "day_name", "epoch_ms_to_ts", "iso_week", "iso_year", "minute_label", "month_label",
    "month_name", "month_start", "parse_local_date", "parse_local_ts", "sunday_weekday",
    "clock_text", "one_decimal_hours", "round_half_even_div", "composed", "normalized_name",
]
