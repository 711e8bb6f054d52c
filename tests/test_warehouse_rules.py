"""Rules for odd bars, messages and loads, with values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketflow.functions.columns import bar_date, is_json_object, text_to_double
from marketflow.operators import bars, universe
from marketflow.plans import sinks, store


def test_no_return_from_or_to_a_zero_close(spark):
    rows = [("A", dt.date(2024, 1, d), c) for d, c in [(2, 10.0), (3, 0.0), (4, 5.0), (5, 6.0), (8, None)]]
    found = bars.with_returns(spark.createDataFrame(rows, "stock_id string, date date, close double")).orderBy("date").collect()
    assert [r.daily_return for r in found] == [None, None, None, pytest.approx(0.2), None]


def test_strict_text(spark):
    # Made-up values, most of them broken on purpose.
    texts = ['{"a":1}', "{'a':1}", '{"a":1} x', '{"a":1}}', '{"a":1},{"b":2}', "[1]", None, "{}"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.ok for r in df.select("i", is_json_object("t").alias("ok")).orderBy("i").collect()] == [True, *[False] * 6, True]
    numbers = {"1.5": 1.5, " 2 ": 2.0, "-3e2": -300.0, "1.5d": None, "2f": None, "0x1p3": None, "1e400": None, "None": None, "": None}
    df = spark.createDataFrame([(t,) for t in numbers], "t string")
    assert {r.t: r.x for r in df.select("t", text_to_double("t").alias("x")).collect()} == numbers
    assert spark.createDataFrame([("2024-01-05\n",)], "t string").select(bar_date("t")).first()[0] is None


def test_long_symbol_lists(spark):
    rows = spark.createDataFrame([("A1", dt.date(2024, 1, 2))], "stock_id string, date date")
    listed = [f" a{i}" for i in range(2_000)]
    assert bars.range_scan(rows, listed, dt.date(2024, 1, 1), dt.date(2024, 2, 1)).count() == 1


def test_refresh_then_loads_then_refresh(spark, sf0001, scratch, monkeypatch):
    sinks.refresh_warehouse(spark, sf0001, scratch)
    fresh = sinks.read_prices(spark, f"{scratch}/prices").count()
    sinks.load_prices(spark, sf0001, scratch)
    sinks.load_ticker_updates(spark, sf0001, scratch)
    loaded = sinks.read_prices(spark, f"{scratch}/prices").count()
    assert loaded > fresh
    monkeypatch.setattr(universe, "bare_dimension_rows", lambda df: df.select(F.raise_error(F.lit("no names")).alias("symbol")))
    with pytest.raises(Exception, match="no names"):
        sinks.refresh_warehouse(spark, sf0001, scratch)
    assert sinks.read_prices(spark, f"{scratch}/prices").count() == loaded
    monkeypatch.undo()
    sinks.refresh_warehouse(spark, sf0001, scratch)
    assert sinks.read_prices(spark, f"{scratch}/prices").count() == fresh
    assert "seq" in store.read(spark, f"{scratch}/ticker_dim").columns


def test_unknown_ticker_and_audit_range(spark, sf0001):
    assert sinks.symbol_csv_export(spark, sf0001, ticker="A{B").count() == 0
    assert sinks.price_gap_audit(spark, sf0001, dt.date(2024, 1, 6), dt.date(2024, 1, 7)).count() == 2
    assert sinks.price_gap_audit(spark, sf0001, dt.date(2024, 2, 1), dt.date(2024, 1, 1)).count() == 0
