"""Exact-arithmetic and text helpers."""

import datetime as dt

from pyspark.sql import functions as F

from starhouse.functions.core import (
    capitalize_first,
    full_name,
    iavg,
    idiv,
    match_key,
    money_text,
    months_between_dates,
    percent_text,
    share_decimal,
    years_between_dates,
)


def test_idiv_truncates_toward_zero_and_guards_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (7, -2), (5, 0), (None, 3), (3, None)], "a bigint, b bigint")
    got = [r.q for r in df.select(idiv("a", "b").alias("q")).collect()]
    assert got == [3, -3, -3, None, None, None]


def test_iavg_is_truncated_integer_mean(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x bigint")
    assert df.agg(iavg("x").alias("m")).collect()[0].m == 1
    neg = spark.createDataFrame([(-1,), (-2,)], "x bigint")
    assert neg.agg(iavg("x").alias("m")).collect()[0].m == -1
    empty = spark.createDataFrame([(None,)], "x bigint")
    assert empty.agg(iavg("x").alias("m")).collect()[0].m is None


def test_calendar_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2001, 1, 31), dt.date(2001, 2, 1)), (dt.date(2018, 12, 31), dt.date(2019, 1, 1)),
                                (dt.date(2000, 1, 31), dt.date(2001, 1, 1))], "a date, b date")
    rows = df.select(months_between_dates("a", "b").alias("m"), years_between_dates("a", "b").alias("y")).collect()
    assert [(r.m, r.y) for r in rows] == [(1, 0), (1, 1), (12, 1)]


def test_percent_text_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 800), (800, 800), (1, 8), (1, 3), (2, 3), (1, 0), (None, 5), (-1, 8),
                                (123456, 100)], "x bigint, t bigint")
    got = [r.p for r in df.select(percent_text("x", "t").alias("p")).collect()]
    assert got == ["0.13%", "100.00%", "12.50%", "33.33%", "66.67%", None, None, "-12.50%", "123,456.00%"]


def test_share_decimal(spark):
    df = spark.createDataFrame([(1, 8), (1, 0)], "x bigint, t bigint")
    got = [r.s for r in df.select(share_decimal("x", "t").alias("s")).collect()]
    assert [None if g is None else str(g) for g in got] == ["12.50", None]


def test_text_helpers(spark):
    df = spark.createDataFrame([(" mary ANN ", "x"), ("", "y"), (None, "z")], "a string, b string")
    rows = df.select(capitalize_first("a").alias("c"), full_name("a", "b").alias("n"),
                     match_key(F.lit(" ab  ")).alias("k"), money_text(F.lit(-5)).alias("m")).collect()
    assert [r.c for r in rows] == ["Mary ann", "", None]
    assert rows[2].n is None
    assert rows[0].k == " AB"
    assert rows[0].m == "$ -5"
