"""Column expressions checked against Python's own rounding and formatting."""

import datetime as dt

from pyspark.sql import functions as F

from lifelog.functions import (clock_text, epoch_ms_to_ts, one_decimal_hours, parse_local_ts,
                               round_half_even_div)
from lifelog.functions.text import normalize_text


def _values(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_one_decimal_hours_matches_python_round(spark):
    # Every whole minute of two days, plus half-second steps around ties.
    values = [m * 60_000 for m in range(0, 2 * 1440)] + list(range(0, 36_000_000, 30_500))
    got = _values(spark, values, one_decimal_hours)
    want = [round(v / 3_600_000, 1) for v in values]
    assert got == want
    assert dict(zip(values, got))[483 * 60_000] == 8.1
    assert dict(zip(values, got))[363 * 60_000] == 6.0


def test_round_half_even_div_matches_python(spark):
    values = list(range(-5000, 5000, 7)) + [26_130_000, 1500, 2500, 500]
    for divisor in (1000, 60_000, 3_600_000):
        assert _values(spark, values, lambda c: round_half_even_div(c, divisor)) == \
            [round(v / divisor) for v in values]


def test_clock_text_matches_timedelta(spark):
    values = [0, 29_430_000, 12_540_000, 86_400_000, 90_061_001, 2 * 86_400_000 + 5, 999]
    want = [str(dt.timedelta(milliseconds=v)) for v in values]
    assert _values(spark, values, clock_text) == want


def test_epoch_sentinels_and_range(spark):
    values = [0, -1, 1_704_067_200_123, 9_223_372_036_854, 9_223_372_036_855, -9_223_372_036_855]
    got = _values(spark, values, epoch_ms_to_ts)
    assert got[0] is None and got[4] is None and got[5] is None
    assert got[1] == dt.datetime(1969, 12, 31, 23, 59, 59, 999000)
    assert got[2] == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)


def test_epoch_independent_of_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = _values(spark, [1_704_067_200_000], epoch_ms_to_ts)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2024, 1, 1)]


def test_parse_local_ts(spark):
    texts = ["2024-01-02T03:04:05.123", "2024-01-02T03:04:05", "n/a", "2024-02-30T01:00:00",
             "2024-01-02 03:04:05", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_local_ts(F.col("t"))).collect()]
    assert got[:2] == [dt.datetime(2024, 1, 2, 3, 4, 5, 123000), dt.datetime(2024, 1, 2, 3, 4, 5)]
    assert got[2:] == [None, None, None, None]


def test_normalize_text():
    assert normalize_text("  Reading ") == "reading"
    assert normalize_text("READING") == "reading"
    assert normalize_text("Café") == "café"
    assert normalize_text(None) is None


def test_rounding_on_random_durations(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    samples = []

    @settings(max_examples=300, database=None, deadline=None)
    @given(st.integers(min_value=0, max_value=50 * 3_600_000))
    def collect(ms):
        samples.append(ms)

    collect()
    df = spark.createDataFrame([(v,) for v in samples], "v bigint")
    got = df.select(one_decimal_hours(F.col("v")), round_half_even_div(F.col("v"), 60_000),
                    clock_text(F.col("v"))).collect()
    for ms, (hours, minutes, text) in zip(samples, got):
        assert hours == round(ms / 3_600_000, 1)
        assert minutes == round(ms / 60_000)
        assert text == str(dt.timedelta(milliseconds=ms))
