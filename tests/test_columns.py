"""Column functions on hand-written edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from marketflow.functions import columns as C


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_bar_date_accepts_day_text_only(spark):
    df = one_col(spark, ["2024-01-05", "2024-01-05 00:00:00", "2024-02-30", "2024-1-5", "NaT", None,
                          "2024-01-05 00:00:01", " 2024-01-05"], "t string")
    got = [r[0] for r in df.select(C.bar_date("t")).collect()]
    d = dt.date(2024, 1, 5)
    assert got == [d, d, None, None, None, None, None, None]


def test_post_time_epoch_digits_and_text(spark):
    cases = {
        "1717200000": dt.datetime(2024, 6, 1),
        "2024-06-01 01:02:03": dt.datetime(2024, 6, 1, 1, 2, 3),
        "2024-6-1 1:2:3": dt.datetime(2024, 6, 1, 1, 2, 3),
        "253402300799": dt.datetime(9999, 12, 31, 23, 59, 59),
        "253402300800": None,
        "-1": None,
        "1.5": None,
        "1717200000000": None,
        "2024-06-01": None,
        "2024-06-01T01:02:03": None,
        "2024-02-30 00:00:00": None,
        "": None,
        None: None,
    }
    df = one_col(spark, list(cases), "t string")
    got = {r[0]: r[1] for r in df.select("t", C.post_time("t")).collect()}
    assert got == cases


def test_post_time_t_form_when_allowed(spark):
    df = one_col(spark, ["2024-06-01T01:02:03", "1717200000"], "t string")
    got = [r[0] for r in df.select(C.post_time("t", allow_t=True, allow_digits=False)).collect()]
    assert got == [dt.datetime(2024, 6, 1, 1, 2, 3), None]


def test_epoch_seconds_truncates_and_bounds(spark):
    df = one_col(spark, [1717200000.9, float("nan"), None, 1717200000000.0, -1.0], "x double")
    got = [r[0] for r in df.select(C.epoch_seconds("x")).collect()]
    assert got == [dt.datetime(2024, 6, 1), None, None, None, dt.datetime(1969, 12, 31, 23, 59, 59)]


def test_apostrophes_ascii_only(spark):
    df = one_col(spark, ["It's Bo’s"], "t string")
    assert df.select(C.strip_ascii_apostrophes("t")).first()[0] == "Its Bo’s"


def test_vendor_spelling(spark):
    df = one_col(spark, ["AAA", "BRK.B", "X.Y", "GEV"], "t string")
    assert [r[0] for r in df.select(C.vendor_spelling("t")).collect()] == ["AAA", "BRK-B", "X-Y", "GEV"]


def test_text_measures(spark):
    df = one_col(spark, ["10.5", "", "None", "abc", "123.0", None], "t string")
    got = [tuple(r) for r in df.select(C.text_to_double("t"), C.text_to_long("t")).collect()]
    assert got == [(10.5, 10), (None, None), (None, None), (None, None), (123.0, 123), (None, None)]


def test_stable_key_depends_on_text_only(spark):
    df = spark.createDataFrame([("AAA", "2024-01-02"), ("AAA", "2024-01-02"), ("AAB", None)], "a string, b string")
    keys = [r[0] for r in df.select(C.stable_key("a", "b")).collect()]
    assert keys[0] == keys[1] and keys[2] is None
    assert df.select(C.stable_key("a")).distinct().count() == 2
    assert df.select(F.lit(1)).count() == 3


def test_plain_decimal_text_round_trips(spark):
    values = [12345678.5, 1.0e7, 0.0001234, 37.2599983215332, 1e25, -3.5e-9, 1.2345678901234567e-5, 123.0, -0.5, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(C.plain_decimal_text("x")).collect()]
    for v, text in zip(values, got):
        assert "E" not in text and "e" not in text
        assert float(text) == v
