"""Column helpers: dates, month names, display texts and grading."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import (
    add_days,
    days_in_month,
    format_delta,
    format_money,
    format_pct,
    format_report_date,
    grade,
    join_ordered,
    month_name,
    ne,
    parse_date,
    parse_date_or_null,
    pct,
)


def test_parse_dates(spark):
    df = spark.createDataFrame(
        [("3/7/2024",), ("03/07/2024",), ("2/29/2024",), ("2/30/2024",), ("13/01/2024",), ("TBD",), (None,)],
        "t string",
    )
    got = [r.d for r in df.select(parse_date_or_null("t").alias("d")).collect()]
    assert got == [dt.date(2024, 3, 7), dt.date(2024, 3, 7), dt.date(2024, 2, 29), None, None, None, None]
    with pytest.raises(Exception):
        df.select(parse_date("t")).collect()


def test_calendar_helpers(spark):
    df = spark.createDataFrame([(2024, 2), (2023, 2), (2024, 12), (2024, 13)], "y int, m int")
    rows = df.select(
        days_in_month(F.col("y"), F.when(F.col("m") <= 12, F.col("m"))).alias("n"),
        month_name("m").alias("name"),
    ).collect()
    assert [(r.n, r.name) for r in rows] == [(29, "February"), (28, "February"), (31, "December"), (None, None)]
    one = spark.range(1).select(
        add_days(F.lit(dt.date(2024, 2, 28)), 7).alias("d"),
        format_report_date(F.lit(dt.date(2024, 2, 5))).alias("t"),
    ).collect()[0]
    assert (one.d, one.t) == (dt.date(2024, 3, 6), "February 05, 2024")


def test_display_texts(spark):
    df = spark.createDataFrame(
        [(1234.5, 1234.5), (-3.0, -3.0), (0.0, 0.0), (None, None)], "m double, p double"
    )
    rows = df.select(
        format_money("m").alias("money"), format_delta("m").alias("delta"), format_pct("p").alias("pct")
    ).collect()
    assert [(r.money, r.delta) for r in rows] == [
        ("$1,234.50", "$+1,234.50"), ("$-3.00", "$-3.00"), ("$0.00", "$+0.00"), (None, None)]
    assert rows[0].pct == "1234.5%"
    halves = spark.createDataFrame([(62.5,), (63.5,)], "x double").select(format_pct("x", 0).alias("t"))
    assert [r.t for r in halves.collect()] == ["62%", "64%"]


def test_grade_boundaries(spark):
    df = spark.createDataFrame([(90.0,), (89.999,), (75.0,), (74.9,), (None,)], "v double")
    got = [r.g for r in df.select(grade(F.col("v"), F.lit(90.0), F.lit(75.0)).alias("g")).collect()]
    assert got == ["PASS", "REVIEW", "REVIEW", "FAIL", "FAIL"]


def test_scopes_keep_nulls_and_rates_skip_nan(spark):
    df = spark.createDataFrame([("Not Applicable", "Yes"), (None, None), ("Categorized", "No")], "s string, r string")
    row = df.agg(
        F.count_if(ne("s", "Not Applicable")).alias("in_scope"),
        pct(F.col("r") == "Yes", ne("s", "Not Applicable")).alias("rate"),
        pct(F.col("r") == "Yes", F.lit(False)).alias("empty"),
    ).collect()[0]
    assert (row.in_scope, row.rate, row.empty) == (2, 0.0, None)


def test_join_ordered_follows_the_given_order(spark):
    df = spark.createDataFrame([("b", 2), ("a", 3), ("c", 1), (None, 0)], "name string, k int")
    assert df.select(join_ordered("name", "k").alias("s")).collect()[0].s == "c, b, a"
    assert df.where("k > 9").select(join_ordered("name", "k").alias("s")).collect()[0].s is None
