"""Scalar functions on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.functions import (
    cents_total,
    clean_customer_name,
    clean_phone,
    flatten_line_feeds,
    is_blank,
    parse_day_first_date,
    plain_decimal_value,
    round_cents,
    trim_spaces,
    upper_key,
    utc_day,
)
from ledgerlake.operators import normalize_col_name


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_normalize_col_name():
    assert normalize_col_name("Customer ID") == "customer_id"
    assert normalize_col_name("Postal Code") == "postal_code"
    assert normalize_col_name("Sub-Category") == "sub_category"
    assert normalize_col_name("Price per product") == "price_per_product"
    assert normalize_col_name("  Row  ID ") == "row__id"
    assert normalize_col_name("email") == "email"


def test_clean_customer_name(spark):
    cases = {
        "Gary567 Hansen": "Gary Hansen",
        "--Zoë  @O'Neil-": "Zoë O'Neil",
        "Jo-Ann_Lee Jr.": "Jo-AnnLee Jr",
        "123": "",
        "1 -Ann": "-Ann",
        "ANNA\tBELL": "ANNA BELL",
        "Ann’s": "Anns",
        "Lína": "Lina",
        None: None,
    }
    df = one_column(spark, list(cases)).select("v", clean_customer_name(F.col("v")).alias("c"))
    got = {r.v: r.c for r in df.collect()}
    assert got == cases


def test_clean_phone(spark):
    cases = {
        "#ERROR!": None,
        "-6181": None,
        None: None,
        "-12.5": "-12.5",
        "555-0100": "555-0100",
        "#error!": "#error!",
        "-": "-",
    }
    df = one_column(spark, list(cases)).select("v", clean_phone(F.col("v")).alias("c"))
    assert {r.v: r.c for r in df.collect()} == cases


def test_trim_only_spaces_and_upper(spark):
    df = one_column(spark, ["  a b  ", "\ta\t", " ß ", None]).select(
        trim_spaces(F.col("v")).alias("t"), upper_key(trim_spaces(F.col("v"))).alias("u")
    )
    rows = [(r.t, r.u) for r in df.collect()]
    assert rows == [("a b", "A B"), ("\ta\t", "\tA\t"), ("ß", "SS"), (None, None)]


def test_flatten_line_feeds_keeps_carriage_returns(spark):
    df = one_column(spark, ["1 Main\nSt", "a\r\nb", None]).select(flatten_line_feeds(F.col("v")).alias("f"))
    assert [r.f for r in df.collect()] == ["1 Main St", "a\r b", None]


def test_is_blank_never_null(spark):
    df = one_column(spark, [None, "", " ", "\t", "x"]).select(is_blank(F.col("v")).alias("b"))
    assert [r.b for r in df.collect()] == [True, True, False, False, False]


def test_parse_day_first_date(spark):
    cases = {
        "1/2/2016": dt.date(2016, 2, 1),
        "01/02/2016": dt.date(2016, 2, 1),
        "29/2/2016": dt.date(2016, 2, 29),
        "31/2/2016": None,
        "29/2/2015": None,
        "2016-02-01": None,
        "1/2/16": None,
        "": None,
        " 1/2/2016": None,
        "001/2/2016": None,
        "1/2/20160": None,
        None: None,
    }
    df = one_column(spark, list(cases)).select("v", parse_day_first_date(F.col("v")).alias("d"))
    assert {r.v: r.d for r in df.collect()} == cases


def test_round_cents_uses_shortest_decimal(spark):
    cases = {
        63.691: 63.69,
        -14.923: -14.92,
        102.19: 102.19,
        0.0: 0.0,
        -16438.0: -16438.0,
        1.005: 1.01,
        0.125: 0.13,
        -0.125: -0.13,
        1.7349999999999999: 1.73,
    }
    df = one_column(spark, list(cases), "v double").select("v", round_cents(F.col("v")).alias("r"))
    assert {r.v: r.r for r in df.collect()} == cases


def test_cents_total_rounds_once(spark):
    df = spark.createDataFrame([("a", 0.004), ("a", 0.004), ("a", 0.004), ("b", None), ("c", 1.7349999999999999)], "k string, p double")
    got = {r.k: r.t for r in df.groupBy("k").agg(cents_total(F.col("p")).alias("t")).collect()}
    assert got == {"a": 0.01, "b": None, "c": 1.73}


def test_plain_decimal_value(spark):
    cases = {"12.5": 12.5, "20.00": 20.0, "100": 100.0, "-3": -3.0, "$15.00": None, "1,299.00": None, "N/A": None, "": None, None: None, ".5": None}
    df = one_column(spark, list(cases)).select("v", plain_decimal_value(F.col("v")).alias("n"))
    assert {r.v: r.n for r in df.collect()} == cases


def test_utc_day_ignores_session_zone(spark):
    ts = dt.datetime(2016, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        first = df.select(utc_day(F.col("t"))).first()[0]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        second = df.select(utc_day(F.col("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert first == second == dt.date(2016, 1, 1)
