"""Golden cases for the column expressions, worked by hand."""

import pytest
from pyspark.sql import functions as F

from learnpulse.functions import (
    composite_key,
    day_bucket,
    decode_id_list,
    encode_id_list,
    field_count,
    ip_to_long,
    percent_text,
    region_field,
    safe_ratio,
    split_composite_key,
    strict_int,
    strip_numbering,
)


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_strip_numbering(spark):
    cases = {
        "1234aaa.qweqweqwe.": "aaaqweqweqwe",
        "12.a.1": "a1",
        ".a.1": ".a1",
        "..a": ".a",
        "1.2": "2",
        "abc": "abc",
        "": "",
        "٣4a.b": "٣4ab",
        "9 9.x": " 9x",
    }
    df = one_col(spark, list(cases)).select("v", strip_numbering("v").alias("out"))
    assert {r.v: r.out for r in df.collect()} == cases


def test_percent_text_rounds_half_to_even_and_groups(spark):
    cases = {0.125: "12%", 0.375: "38%", 0.0: "0%", 12.5: "1,250%", 1.0: "100%", 0.505: "50%", -0.125: "-12%"}
    df = one_col(spark, list(cases), "v double").select("v", percent_text("v").alias("out"))
    assert {r.v: r.out for r in df.collect()} == cases


def test_safe_ratio_never_null(spark):
    df = spark.createDataFrame([(3, 4), (3, 0), (3, None), (0, 5)], "a long, b long")
    out = [r.r for r in df.select(safe_ratio("a", "b").alias("r")).collect()]
    assert out == [0.75, 0.0, 0.0, 0.0]


def test_strict_int(spark):
    cases = {
        "12": 12,
        "+12": 12,
        "-5": -5,
        "0012": 12,
        " 12": None,
        "12 ": None,
        "u12": None,
        "": None,
        "null": None,
        "2147483647": 2147483647,
        "2147483648": None,
        "١٢": None,
        "12\n": None,
    }
    df = one_col(spark, list(cases)).select("v", strict_int("v").alias("out"))
    assert {r.v: r.out for r in df.collect()} == cases


def test_quiz_line_field_count(spark):
    t = "\t"
    cases = {
        t.join(["1", "2", "3", "q", "1", "t"]): 6,
        t.join(["1", "2", "3", "q", "1", "t"]) + t + t: 6,
        t.join(["1", "2", "3", "", "1", "t"]): 6,
        t.join(["1", "2", "3", "q", "1", ""]): 5,
        t.join(["1", "2", "3", "q", "1", "t", "x"]): 7,
        "": 1,
        t.join(["1", "2", "3", "q", "1", "t\r"]): 6,
    }
    df = one_col(spark, list(cases)).select("v", field_count("v").alias("n"))
    assert {r.v: r.n for r in df.collect()} == cases


def test_ip_to_long(spark):
    cases = {
        "1.0.0.0": 16777216,
        "1.1.0.255": 16843007,
        "255.255.255.255": 4294967295,
        "001.002.003.004": 16909060,
        "1.1.1": None,
        "1.0.0.256": None,
        " 1.0.0.1": None,
        "1.0.0.1 ": None,
        "": None,
        "unknown": None,
        "::1": None,
        "-1.0.0.1": None,
        None: None,
    }
    df = one_col(spark, list(cases)).select("v", ip_to_long("v").alias("n"))
    assert {r.v: r.n for r in df.collect()} == cases


def test_region_field(spark):
    cases = {"A|0|Prov|City|Isp": "Prov", "0|0|0|0|0": "0", "A|B": "", "A||C|D|E": "C", "Ä|0|東京|x|y": "東京"}
    df = one_col(spark, list(cases)).select("v", region_field("v").alias("p"))
    assert {r.v: r.p for r in df.collect()} == cases


def test_day_bucket_utc_midnight_belongs_to_new_day(spark):
    df = spark.createDataFrame([(1772323200000,), (1772323199999,), (0,)], "ms long")
    out = [r.d for r in df.select(day_bucket("ms", "UTC").alias("d")).collect()]
    assert out == ["20260301", "20260228", "19700101"]


def test_composite_key_round_trip(spark):
    df = spark.createDataFrame([(1, 2, 3), (-5, 12, 1207), (0, -1, 2147483647)], "u int, c int, p int")
    labelled = df.select("u", "c", "p", composite_key("u", "c", "p").alias("label"))
    back = labelled.select("u", "c", "p", "label", *split_composite_key("label", 3))
    for r in back.collect():
        assert tuple(r)[4:] == (r.u, r.c, r.p)
    assert labelled.where(F.col("u") == -5).first().label == "-5_12_1207"


@pytest.mark.parametrize("text", ["a,b", "", ",a", "a,,b", "a,", "x"])
def test_id_list_round_trip(spark, text):
    df = one_col(spark, [text]).select(decode_id_list("v").alias("ids"))
    r = df.select("ids", encode_id_list("ids").alias("back")).first()
    assert r.back == text
    assert len(r.ids) == text.count(",") + 1
