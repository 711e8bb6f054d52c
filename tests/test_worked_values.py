"""Analytics and the price store on a few made-up bars, with values worked out by hand."""

import datetime as dt
import os

import pytest

from marketflow.operators import analytics
from marketflow.plans import jobs, sinks
from tests.landing import bar, land, ts


def bars_of(spark, closes):
    """Current bars of January 2024 from {symbol: {day: close}}."""
    rows = [(s, dt.date(2024, 1, d), c, c, c, c, 10) for s, days in closes.items() for d, c in days.items()]
    return spark.createDataFrame(rows, "stock_id string, date date, open double, high double, low double, close double, volume bigint")


def test_movers_and_sectors(spark):
    found = bars_of(spark, {"A": {2: 10.0, 3: 11.0}, "B": {2: 10.0, 3: 9.0}, "C": {2: 10.0, 3: 11.0}, "D": {2: 0.0, 3: 5.0}})
    movers = {(r.direction, r["rank"]): r.stock_id for r in analytics.top_movers_daily(found, k=2).collect()}
    assert movers == {("up", 1): "A", ("up", 2): "C", ("down", 1): "B", ("down", 2): "A"}
    names = spark.createDataFrame([("A", "Tech"), ("B", "Tech")], "symbol string, sector string")
    sectors = {r.sector: (r.n_symbols, r.avg_return) for r in analytics.sector_daily_returns(found, names).collect()}
    assert sectors == {"Tech": (2, pytest.approx(0.0)), None: (1, pytest.approx(0.1))}


def test_volatility_needs_every_return(spark):
    found = bars_of(spark, {"A": {2: 100.0, 3: 110.0, 4: 99.0, 5: 0.0, 8: 99.0}})
    vol = [r.vol_2 for r in analytics.rolling_volatility(found, n=2).orderBy("date").collect()]
    # Returns are +10 % and -10 %: their sample deviation is 0.1 * sqrt(2).
    assert vol == [None, None, pytest.approx(0.1 * 2**0.5), None, None]


def test_monthly_rollup(spark):
    found = bars_of(spark, {"A": {2: None, 3: 7.0, 4: 9.0, 5: 8.0, 8: None}})
    (row,) = analytics.monthly_rollup(found).collect()
    assert tuple(row) == ("A", dt.date(2024, 1, 1), 7.0, 9.0, 7.0, 8.0, 50, 5)


def test_quality_rules(spark):
    day = dt.date(2024, 1, 2)
    rows = [
        ("good", day, 2.0, 3.0, 1.0, 2.0, 5),
        ("none", day, None, None, None, None, None),
        ("swapped", day, 2.0, 1.0, 3.0, 2.0, 5),
        ("free", day, 0.0, 1.0, 0.0, 1.0, 0),
        ("unsold", day, 2.0, 3.0, 1.0, 2.0, None),
    ]
    found = spark.createDataFrame(rows, "stock_id string, date date, open double, high double, low double, close double, volume bigint")
    assert {r.stock_id: r.issues for r in analytics.quality_issues(found).collect()} == {
        "none": "all_null", "swapped": "high_below_low,range", "free": "nonpositive_price,volume_zero", "unsold": "volume_null",
    }


def test_revisions_and_landing_lag(spark, scratch):
    late = ts(2024, 1, 9)
    rows = [
        bar(1, "A", "2024-01-02", close=1.0), bar(2, "A", "2024-01-02", close=2.0), bar(3, "A", "2024-01-02", close=1.0),
        bar(4, "B", "2024-01-02", close=3.0), bar(5, "B", "2024-01-02", close=3.0, landed_at=late),
        bar(6, "C", "2024-01-02", close=None), bar(7, "C", "2024-01-02", close=4.0), bar(8, "D", "2024-01-02"),
    ]
    land(scratch, "bar_feed", rows)
    revisions = {r.stock_id: (r.landings, r.first_close, r.last_close, r.changed) for r in jobs.price_revision_log(spark, scratch).collect()}
    assert revisions == {"A": (3, 1.0, 1.0, True), "B": (2, 3.0, 3.0, False), "C": (2, None, 4.0, True)}
    assert [(r.n_rows, r.late_rows, r.max_lag_days) for r in jobs.landing_lag_report(spark, scratch).collect()] == [(8, 1, 7)]


def test_sorted_results(spark, scratch):
    days = ["2024-01-05", "2024-01-02", "2024-01-08", "2024-01-03"]
    land(scratch, "bar_feed", [bar(i, s, d) for i, (s, d) in enumerate((s, d) for d in days for s in "BA")])
    by_date = [r.date.day for r in jobs.prices_sorted_by_date(spark, scratch).collect()]
    assert by_date in (sorted(by_date), sorted(by_date, reverse=True)) and len(by_date) == 8
    assert [r.date.day for r in jobs.candlestick_series(spark, scratch).collect()] == [2, 3, 5, 8]


def data_files(root):
    return {os.path.join(at, name): os.path.getmtime(os.path.join(at, name)) for at, _, names in os.walk(root) for name in names}


def test_one_changed_bar_leaves_stored_files_alone(spark, scratch):
    load = lambda rows: sinks.merge_prices(
        spark, bars_of(spark, rows).selectExpr("*", "cast(close as bigint) AS seq"), f"{scratch}/prices"
    )
    read = lambda: {(r.stock_id, r.date.day): r.close for r in sinks.read_prices(spark, f"{scratch}/prices").collect()}
    load({"A": {2: 1.0, 3: 2.0}, "B": {2: 3.0}})
    before = data_files(scratch)
    load({"A": {3: 9.0}})
    after = data_files(scratch)
    assert before.items() <= after.items()
    want = {("A", 2): 1.0, ("A", 3): 9.0, ("B", 2): 3.0}
    assert read() == want
    added = [f for f in after.keys() - before.keys() if f.endswith(".parquet")]
    assert sum(spark.read.parquet(f).count() for f in added) == 1
    sinks.compact_prices(spark, f"{scratch}/prices")
    assert read() == want
    load({"A": {3: 5.0}})  # an older bar that arrives late changes nothing
    assert read() == want
