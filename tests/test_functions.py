"""Known answers for the shared column expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from equiframe.functions import columns as C


def _one_col(spark, values, schema="v string"):
    return spark.createDataFrame([(v,) for v in values], schema)


def test_percent_text_to_fraction(spark):
    df = _one_col(spark, ["7.25%", "-0.5%", "-", None, " 1,250.5% ", "N/A"])
    got = [r[0] for r in df.select(C.parse_percent_col("v")).collect()]
    assert got == [0.0725, -0.005, None, None, 12.505, None]


def test_percent_rounds_half_up_on_the_written_value(spark):
    df = _one_col(spark, ["0.005%", "-0.005%", "1.00005%"])
    got = [r[0] for r in df.select(C.parse_percent_col("v")).collect()]
    assert got == [0.0001, -0.0001, 0.01]


def test_range_text_to_low_and_high(spark):
    df = _one_col(spark, ["10.5 - 20.25", "5", None, "abc - 7"])
    lo, hi = C.parse_range_cols("v")
    got = [(r[0], r[1]) for r in df.select(lo, hi).collect()]
    assert got == [(Decimal("10.50"), Decimal("20.25")), (Decimal("5.00"), None), (None, None),
                   (None, Decimal("7.00"))]


def test_millions_to_whole_units(spark):
    df = spark.createDataFrame([(8.2,), (0.0000004,), (None,)], "v double")
    got = [r[0] for r in df.select(C.scale_millions_col("v")).collect()]
    assert got == [8_200_000, 0, None]


def test_yes_no(spark):
    df = _one_col(spark, ["YES", "no", "y", None, "Yes"])
    got = [r[0] for r in df.select(C.yes_no_col("v")).collect()]
    assert got == [True, False, None, None, True]


def test_slash_dates_month_first_then_day_first(spark):
    df = _one_col(spark, ["1/2/2024", "13/2/2024", "1/2/2024 8:30:00", "2/29/2023"])
    got = [r[0] for r in df.select(
        C.parse_timestamp_col("v", C.SLASH_TIMESTAMP_FORMATS)).collect()]
    assert got == [dt.datetime(2024, 1, 2), dt.datetime(2024, 2, 13), None, None]


def test_iso_timestamps(spark):
    df = _one_col(spark, ["2024-03-05 14:07:09", "2024-03-05", "2024-03-05T14:07:09", "05.03.2024"])
    got = [r[0] for r in df.select(C.parse_timestamp_col("v")).collect()]
    assert got == [dt.datetime(2024, 3, 5, 14, 7, 9), dt.datetime(2024, 3, 5),
                   dt.datetime(2024, 3, 5, 14, 7, 9), None]


def test_load_key_and_session_midnight(spark):
    df = _one_col(spark, ["20240614", "2024-06-14", None])
    got = df.select(C.load_key_col("v").alias("k")).select("k", C.session_ts_col("k")).collect()
    assert [tuple(r) for r in got] == [(20240614, dt.datetime(2024, 6, 14)), (None, None), (None, None)]


def test_surrogate_key_is_md5_of_text(spark):
    import hashlib
    df = _one_col(spark, ["AAPL"])
    got = df.select(C.surrogate_key_col("v"), C.surrogate_key_col("v", F.lit(None))).first()
    assert got[0] == hashlib.md5(b"AAPL").hexdigest()
    assert got[1] == hashlib.md5(b"AAPL-_null_").hexdigest()


def test_url_domain(spark):
    df = _one_col(spark, ["https://www.Example.com/a/b", "http://news.site.org", "ftp://x.com/a", None])
    got = [r[0] for r in df.select(C.url_domain_col("v")).collect()]
    assert got == ["Example.com", "news.site.org", "", None]


def test_shapes_keep_null(spark):
    df = spark.createDataFrame([(v,) for v in [-1.0, 0.0, 0.5, 1.0, 3.0, None]], "v double")
    got = df.select(C.clamp_col("v", 0, 1), C.ramp_col("v", 0, 2), C.ramp_col("v", 0, 2, falling=True),
                    C.tent_col("v", 1.0, 2.0)).collect()
    assert [tuple(r) for r in got] == [
        (0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 1.0, 0.5), (0.5, 0.25, 0.75, 0.75),
        (1.0, 0.5, 0.5, 1.0), (1.0, 1.0, 0.0, 0.0), (None, None, None, None)]


def test_band_labels_cut_strictly_below(spark):
    df = spark.createDataFrame([(v,) for v in [-0.1, 0.0, 0.1, 0.2, None]], "v double")
    col = C.band_label_col("v", [0.0, 0.2], ["low", "mid", "high"], null_label="none")
    assert [r[0] for r in df.select(col).collect()] == ["low", "mid", "mid", "high", "none"]


def test_weighted_sum_propagates_null(spark):
    df = spark.createDataFrame([(0.5, 1.0), (None, 1.0)], "a double, b double")
    got = [r[0] for r in df.select(C.weighted_sum_col([(0.4, "a"), (0.6, "b")])).collect()]
    assert got[0] == 0.8 and got[1] is None


def test_fill_defaults(spark):
    df = spark.createDataFrame([(None, 2.0), (1.0, 3.0)], "a double, b double")
    got = C.fill_defaults(df, {"a": F.col("b")}).collect()
    assert [r["a"] for r in got] == [2.0, 1.0]


def test_calendar_weekends_and_length(spark):
    from equiframe.operators.facts import date_dimension

    cal = date_dimension(spark)
    assert cal.count() == 11322
    flags = {r.desc_iso_date: r.flag_weekend for r in cal.filter(
        "desc_iso_date between '2024-01-05' and '2024-01-07'").collect()}
    assert flags == {"2024-01-05": False, "2024-01-06": True, "2024-01-07": True}
