"""Column functions against hand-picked edge cases and against Python's own behaviour."""

import hashlib
import math
import re
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.functions import (
    array_median,
    duration_hours,
    hour_of_day,
    month_of_year,
    presence_flag,
    rows_to_json,
    utc_text,
)
from larkspur.operators.cleaning import exclude_tagged, filter_compound
from larkspur.operators.payloads import chunk_kept


def one_column(spark, values, data_type):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("c", data_type)]))


def test_presence_flag_follows_truthiness(spark):
    cases = [
        (T.DoubleType(), [None, 0.0, -0.0, float("nan"), 2.5], [0, 0, 0, 1, 1]),
        (T.StringType(), [None, "", " ", "0"], [0, 0, 1, 1]),
        (T.ArrayType(T.StringType()), [None, [], [None], ["a"]], [0, 0, 1, 1]),
        (T.IntegerType(), [None, 0, 2], [0, 0, 1]),
        (T.BooleanType(), [None, False, True], [0, 0, 1]),
        (T.TimestampType(), [None, datetime(1970, 1, 1, tzinfo=timezone.utc)], [0, 1]),
    ]
    for data_type, values, expected in cases:
        df = one_column(spark, values, data_type)
        got = [r[0] for r in df.select(presence_flag(F.col("c"), data_type)).collect()]
        assert got == expected, data_type


def test_array_median_cases(spark):
    values = [[3.0, 1.0, 2.0], [4.0, 1.0, 2.0, 3.0], [], [1.0, None], None, [float("nan"), 1.0], [5.0]]
    df = one_column(spark, values, T.ArrayType(T.DoubleType()))
    got = [r[0] for r in df.select(array_median(F.col("c"))).collect()]
    assert got[0] == 2.0 and got[1] == 2.5 and got[6] == 5.0
    assert math.isnan(got[2]) and math.isnan(got[5])
    assert got[3] is None and got[4] is None


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=32), min_size=1, max_size=9))
def test_array_median_matches_python(spark, values):
    import statistics

    import numpy as np

    got = one_column(spark, [values], T.ArrayType(T.DoubleType())).select(array_median(F.col("c"))).first()[0]
    assert got == pytest.approx(float(np.float32(statistics.median(values))), rel=1e-6, abs=1e-30)


def python_bits(text):
    try:
        value = int(text, 2)
    except (TypeError, ValueError):
        return None
    return str(value) if abs(value).bit_length() <= 63 else None


def python_safe_key(text):
    if re.match(r"^[a-zA-Z0-9]*$", text):
        return text
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def test_duration_hours_cuts_fractions(spark):
    rows = [
        (datetime(2025, 1, 1, 0, 0, 0, 900000, tzinfo=timezone.utc), datetime(2025, 1, 1, 0, 0, 1, 100000, tzinfo=timezone.utc)),
        (None, datetime(2025, 1, 1, tzinfo=timezone.utc)),
        (datetime(2025, 1, 1, 2, tzinfo=timezone.utc), datetime(2025, 1, 1, 1, tzinfo=timezone.utc)),
    ]
    df = spark.createDataFrame(rows, "s timestamp, e timestamp")
    got = [r[0] for r in df.select(duration_hours(F.col("s"), F.col("e"))).collect()]
    assert got == [1 / 3600, 0.0, -1.0]


def test_time_parts_are_utc_in_any_session_zone(spark):
    df = spark.createDataFrame(
        [(datetime(2025, 3, 31, 23, 30, tzinfo=timezone.utc),), (None,)], "t timestamp"
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = df.select(hour_of_day(F.col("t")), month_of_year(F.col("t")), utc_text(F.col("t"))).collect()
            assert [tuple(r) for r in got] == [(23, 3, "2025-03-31 23:30:00"), (0, 0, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_utc_text_fraction(spark):
    df = spark.createDataFrame(
        [(datetime(2025, 1, 1, 3, 4, 5, tzinfo=timezone.utc),), (datetime(2025, 1, 1, 3, 4, 5, 120000, tzinfo=timezone.utc),)],
        "t timestamp",
    )
    assert [r[0] for r in df.select(utc_text(F.col("t"))).collect()] == [
        "2025-01-01 03:04:05", "2025-01-01 03:04:05.120000",
    ]


def test_chunk_verdicts(spark):
    # Made-up payload bodies for the test.
    values = [b"", b"null", b'{"detail":"Not Found"}', b"\xff", b"null ", b"NULL", b'{"a":1}']
    df = one_column(spark, [bytearray(v) for v in values], T.BinaryType())
    assert [r[0] for r in df.select(chunk_kept(F.col("c"))).collect()] == [False, False, False, True, True, True, True]


def test_rows_to_json_keeps_nulls(spark):
    import json

    df = spark.createDataFrame(
        [(None, float("nan"), datetime(2025, 1, 1, 3, 4, 5, 120000, tzinfo=timezone.utc), ["a", None])],
        "a string, b double, t timestamp, l array<string>",
    )
    text = df.select(rows_to_json(df)).first()[0]
    assert json.loads(text) == {"a": None, "b": None, "t": "2025-01-01 03:04:05.120000", "l": ["a", None]}


def test_exclude_tagged_is_three_valued(spark):
    df = one_column(spark, [["a"], [], ["blocked"], ["a", None], None, ["Blocked"]], T.ArrayType(T.StringType()))
    kept = [r[0] for r in exclude_tagged(df, "c", "blocked").collect()]
    assert kept == [["a"], [], ["Blocked"]]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_filter_compound_never_raises(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = [("priority", None), ("150.5", "click"), ("150.5", "error"), ("150.5", None), ("100", "click"),
                ("n/a", "click"), ("PRIORITY", "click"), (" 1.2e3 ", "error "), ("1,234.00", "view")]
        df = spark.createDataFrame(rows, "score_text string, kind string")
        kept = [tuple(r) for r in filter_compound(df).collect()]
        assert kept == [("priority", None), ("150.5", "click"), (" 1.2e3 ", "error ")]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_utc_text_survives_zone_change_and_old_dates(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        df = spark.createDataFrame(
            [(datetime(2025, 3, 31, 23, 30, 1, 5, tzinfo=timezone.utc),), (datetime(1969, 12, 31, 23, 59, 59, tzinfo=timezone.utc),)],
            "t timestamp",
        ).select(utc_text(F.col("t")).alias("text"))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert [r.text for r in df.collect()] == ["2025-03-31 23:30:01.000005", "1969-12-31 23:59:59"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_profile_counts_instants_not_local_text(spark):
    from larkspur.operators.quality import profile_columns

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 05:30 and 06:30 UTC are both 01:30 local on the night clocks go back.
        df = spark.createDataFrame(
            [(datetime(2025, 11, 2, 5, 30, tzinfo=timezone.utc),), (datetime(2025, 11, 2, 6, 30, tzinfo=timezone.utc),)],
            "t timestamp",
        )
        assert profile_columns(df).first().distinct_values == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
