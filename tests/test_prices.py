"""Price jobs on small landed feeds, including odd rows."""

import datetime as dt
import math

from marketflow.plans import jobs, sinks, store
from marketflow.session import run_dir
from marketflow.sources import tables
from tests.landing import bar, land, ts

NAN = float("nan")


def feed_rows():
    return [
        bar(1, "AAA", "2024-01-02", close=10.0),
        bar(2, " aaa", "2024-01-02 00:00:00", close=11.0),  # correction of the same bar
        bar(3, "AAA ", "2024-01-03", close=12.0),
        bar(4, "AAA", "2024-01-05", close=NAN, open=NAN, high=NAN, low=NAN, volume=NAN),  # all missing
        bar(5, "AAA", "NaT", close=99.0),
        bar(6, "AAA", None, close=99.0),
        bar(7, "AAA", "2024-02-30", close=99.0),
        bar(8, "BBB", "2024-01-03", close=5.0, high=None, volume=0.0),
        bar(9, "BBB", "2024-01-08", close=6.0, high=4.0, low=5.5),
        bar(10, "   ", "2024-01-08", close=1.0),
        bar(0, "BBB", "2024-01-08", close=7.0),  # older landing of a later-corrected bar
    ]


def test_current_bars_pick_newest_and_keep_missing(spark, scratch):
    land(scratch, "bar_feed", feed_rows())
    got = {(r.stock_id, r.date): r for r in jobs.current(spark, scratch).collect()}
    assert got[("AAA", dt.date(2024, 1, 2))].close == 11.0
    assert got[("AAA", dt.date(2024, 1, 5))].close is None
    assert got[("AAA", dt.date(2024, 1, 5))].volume is None
    assert got[("BBB", dt.date(2024, 1, 8))].close == 6.0
    assert ("", dt.date(2024, 1, 8)) in got
    assert len(got) == 6


def test_upsert_quarantines_and_replays_without_change(spark, scratch):
    land(scratch, "bar_feed", feed_rows())
    out = run_dir(spark, "t-upsert")
    valid, bad = sinks.validate_feed(tables.bar_feed(spark, scratch))
    assert sorted(r.seq for r in bad.collect()) == [5, 6, 7, 10]
    sinks.merge_prices(spark, valid, f"{out}/prices")
    first = sorted(map(tuple, sinks.read_prices(spark, f"{out}/prices").collect()), key=str)
    sinks.merge_prices(spark, valid, f"{out}/prices")
    again = sorted(map(tuple, sinks.read_prices(spark, f"{out}/prices").collect()), key=str)
    assert first == again and len(first) == 5


def test_upsert_newest_seq_wins_across_loads(spark, scratch):
    out = run_dir(spark, "t-upsert-seq")
    def frame(rows):
        return spark.createDataFrame(
            rows, "seq bigint, stock_id string, date date, open double, high double, low double, close double, volume bigint"
        )

    d = dt.date(2024, 1, 2)
    sinks.merge_prices(spark, frame([(1, "AAA", d, 1.0, 1.0, 1.0, 10.0, 5)]), f"{out}/p")
    sinks.merge_prices(spark, frame([(3, "AAA", d, 1.0, 1.0, 1.0, 12.0, 5), (2, "AAA", d, 1.0, 1.0, 1.0, 11.0, 5)]), f"{out}/p")
    assert [r.close for r in sinks.read_prices(spark, f"{out}/p").collect()] == [12.0]
    # A lower seq never replaces the stored row; a null measure from a newer row does.
    sinks.merge_prices(spark, frame([(2, "AAA", d, 1.0, 1.0, 1.0, 99.0, 5)]), f"{out}/p")
    assert [r.close for r in sinks.read_prices(spark, f"{out}/p").collect()] == [12.0]
    sinks.merge_prices(spark, frame([(4, "AAA", d, None, None, None, None, None)]), f"{out}/p")
    assert [r.close for r in sinks.read_prices(spark, f"{out}/p").collect()] == [None]


def test_failed_replace_leaves_old_table(spark, scratch):
    out = run_dir(spark, "t-replace")
    good = spark.createDataFrame([("AAA", 1)], "stock_id string, v int")
    store.replace(spark, good, f"{out}/t")
    bad = spark.createDataFrame([("BBB", "x")], "stock_id string, v string").selectExpr(
        "stock_id", "assert_true(false) AS v"
    )
    try:
        store.replace(spark, bad, f"{out}/t")
    except Exception:
        pass
    assert [tuple(r) for r in store.read(spark, f"{out}/t").collect()] == [("AAA", 1)]


def test_latest_top20_order_and_nulls_last(spark, scratch):
    rows = [
        bar(1, "AAA", "2024-01-09", close=5.0, high=5.0),
        bar(2, "BBB", "2024-01-09", close=5.0, high=NAN),
        bar(3, "CCC", "2024-01-09", close=9.0, high=9.0),
        bar(4, "DDD", "2024-01-08", close=99.0, high=99.0),
    ]
    land(scratch, "bar_feed", rows)
    got = [(r["rank"], r.stock_id) for r in jobs.latest_top20(spark, scratch).collect()]
    assert got == [(1, "CCC"), (2, "AAA"), (3, "BBB"), (4, "DDD")]


def test_gap_audit_and_summary(spark, scratch):
    land(scratch, "bar_feed", [bar(1, "AAA", "2024-01-05"), bar(2, "BBB", "2024-01-08")])
    start, end = dt.date(2024, 1, 5), dt.date(2024, 1, 9)
    missing = [r[0] for r in jobs.price_gap_audit(spark, scratch, start, end).collect()]
    assert missing == [dt.date(2024, 1, 6), dt.date(2024, 1, 7), dt.date(2024, 1, 9)]
    s = jobs.calendar_gap_summary(spark, scratch, start, end).first()
    assert (s.missing_days, s.calendar_days) == (3, 5)
    assert jobs.price_gap_audit(spark, scratch, end, start).count() == 0
    assert jobs.calendar_gap_summary(spark, scratch, end, start).first().calendar_days == 0


def test_ordinals_match_brute_force(spark, scratch):
    rows = [bar(i, s, f"2024-01-{d:02d}") for i, (s, d) in enumerate(
        [("BBB", 2), ("AAA", 2), ("AAA", 3), ("CCC", 1), ("BBB", 4), ("AAA", 4), ("CCC", 4)])]
    land(scratch, "bar_feed", rows)
    got = {(r.stock_id, r.date): (r.global_index, r.local_index) for r in jobs.prices_ordinals(spark, scratch).collect()}
    keys = sorted(got, key=lambda k: (k[1], k[0]))
    for i, k in enumerate(keys):
        local = sorted(d for s, d in keys if s == k[0]).index(k[1])
        assert got[k] == (i, local)


def test_returns_windows_and_ranges(spark, scratch):
    closes = [10.0, 11.0, None, 12.0, 0.0, 6.0] + [float(20 + i) for i in range(60)]
    rows = [bar(i, "AAA", (dt.date(2023, 1, 2) + dt.timedelta(days=i)).isoformat(),
                close=NAN if c is None else c) for i, c in enumerate(closes)]
    land(scratch, "bar_feed", rows)
    r = {x.date: x.daily_return for x in jobs.daily_returns(spark, scratch).collect()}
    d0 = dt.date(2023, 1, 2)
    assert r[d0] is None and math.isclose(r[d0 + dt.timedelta(1)], 0.1)
    assert r[d0 + dt.timedelta(2)] is None and r[d0 + dt.timedelta(3)] is None
    assert r[d0 + dt.timedelta(5)] is None  # previous close is zero
    sma = {x.date: x for x in jobs.moving_averages(spark, scratch).collect()}
    last = d0 + dt.timedelta(len(closes) - 1)
    assert math.isclose(sma[last].sma_20, sum(closes[-20:]) / 20)
    assert sma[d0 + dt.timedelta(21)].sma_20 is None  # window still holds the null close
    w = jobs.fifty_two_week_range(spark, scratch).first()
    assert w.last_date == last and w.high_52w == 20.0 + 59


def test_forward_fill_and_symbol_gaps_brute_force(spark, scratch):
    days = {"AAA": [2, 3, 8, 10], "BBB": [2, 4, 5, 9, 10], "CCC": [3]}
    rows, seq = [], 0
    for s, ds in days.items():
        for d in ds:
            seq += 1
            rows.append(bar(seq, s, f"2024-01-{d:02d}", close=NAN if (s, d) == ("BBB", 5) else float(d)))
    land(scratch, "bar_feed", rows)
    market = sorted({d for ds in days.values() for d in ds})
    gaps = {(r.stock_id, r.date.day) for r in jobs.symbol_gap_audit(spark, scratch).collect()}
    expect = {(s, m) for s, ds in days.items() for m in market if min(ds) <= m <= max(ds) and m not in ds}
    assert gaps == expect
    ff = {(r.stock_id, r.date.day): (r.close, r.filled) for r in jobs.forward_filled_closes(spark, scratch).collect()}
    assert ff[("AAA", 4)] == (3.0, True) and ff[("AAA", 9)] == (8.0, True)
    assert ff[("BBB", 5)] == (4.0, True) and ff[("BBB", 8)] == (4.0, True) and ff[("BBB", 9)] == (9.0, False)
    assert len(ff) == sum(len([m for m in market if min(ds) <= m <= max(ds)]) for ds in days.values())
    stale = {r.stock_id: r.days_behind for r in jobs.stale_symbols(spark, scratch, 1).collect()}
    assert stale == {"CCC": 5}


def test_revision_log_nulls_equal(spark, scratch):
    rows = [
        bar(1, "AAA", "2024-01-02", close=NAN),
        bar(2, "AAA", "2024-01-02", close=NAN),
        bar(3, "BBB", "2024-01-02", close=1.0),
        bar(4, "BBB", "2024-01-02", close=2.0, open=1.0, high=1.0, low=1.0),
    ]
    land(scratch, "bar_feed", rows)
    got = {r.stock_id: (r.landings, r.first_close, r.last_close, r.changed) for r in jobs.price_revision_log(spark, scratch).collect()}
    assert got == {"AAA": (2, None, None, False), "BBB": (2, 1.0, 2.0, True)}


def test_prices_as_text_round_trip(spark, scratch):
    rows = [bar(1, "AAA", "2024-01-02", close=37.2599983215332, volume=12345678.0), bar(2, "AAA", "2024-01-03", close=NAN)]
    land(scratch, "bar_feed", rows)
    text = {r.date: r for r in jobs.prices_as_text(spark, scratch).collect()}
    assert float(text["2024-01-02"].close) == 37.2599983215332 and int(text["2024-01-02"].volume) == 12345678
    assert text["2024-01-03"].close == "nan"


def test_csv_exports_read_back_exactly(spark, scratch):
    land(scratch, "bar_feed", feed_rows())
    cur = {(r.stock_id, r.date): tuple(r) for r in jobs.current(spark, scratch).collect()}
    back = sinks.prices_csv_export(spark, scratch).collect()
    assert {(r.stock_id, r.date): tuple(r)[1:] for r in back} == cur
    assert sorted(r.row_id for r in back) == list(range(len(cur)))
    per = sinks.per_symbol_csv_export(spark, scratch).collect()
    assert {(r.stock_id, r.date): tuple(r)[1:] for r in per} == cur
    one = sinks.symbol_csv_export(spark, scratch, "aaa").collect()
    assert sorted((r.row_id, r.date) for r in one) == list(enumerate(sorted(d for s, d in cur if s == "AAA")))
    empty = sinks.symbol_csv_export(spark, scratch, "nope")
    assert empty.count() == 0
    files = [f.replace("file://", "") for f in empty.inputFiles()]
    assert [open(f).read() for f in files] == ["row_id,stock_id,date,open,high,low,close,volume\n"]


def test_read_prices_prunes_months(spark, scratch):
    land(scratch, "bar_feed", [bar(1, "AAA", "2024-01-31"), bar(2, "AAA", "2024-02-01"), bar(3, "AAA", "2024-03-05")])
    out = run_dir(spark, "t-prune")
    valid, _ = sinks.validate_feed(tables.bar_feed(spark, scratch))
    sinks.merge_prices(spark, valid, f"{out}/p")
    part = sinks.read_prices(spark, f"{out}/p", dt.date(2024, 2, 1), dt.date(2024, 3, 1))
    assert [r.date for r in part.collect()] == [dt.date(2024, 2, 1)]
    assert all("_part=2024-02" in f for f in part.inputFiles())


def test_export_layouts(spark, scratch):
    import csv
    import io

    land(scratch, "bar_feed", feed_rows())
    per = sinks.per_symbol_csv_export(spark, scratch)
    files = [f.replace("file://", "") for f in per.inputFiles()]
    folders = {f.rsplit("/", 2)[-2] for f in files}
    # The empty symbol of a whitespace-only landing gets Spark's default partition folder.
    assert folders == {"symbol=AAA", "symbol=BBB", "symbol=__HIVE_DEFAULT_PARTITION__"}
    for f in files:
        rows = list(csv.DictReader(io.StringIO(open(f).read())))
        assert rows and set(rows[0]) == {"index", "stock_id", "date", "open", "high", "low", "close", "volume"}
        assert [r["date"] for r in rows] == sorted(r["date"] for r in rows)
    whole = sinks.prices_csv_export(spark, scratch)
    lines = []
    for f in sorted(f.replace("file://", "") for f in whole.inputFiles()):
        lines += [(r["date"], r["stock_id"]) for r in csv.DictReader(io.StringIO(open(f).read()))]
    assert lines == sorted(lines)


def test_loads_into_a_named_warehouse(spark, scratch):
    land(scratch, "bar_feed", feed_rows())
    warehouse = run_dir(spark, "t-warehouse")
    sinks.load_prices(spark, scratch, warehouse)
    first = sorted(map(tuple, sinks.read_prices(spark, f"{warehouse}/prices").collect()), key=str)
    sinks.load_prices(spark, scratch, warehouse)  # the same landing again
    assert sorted(map(tuple, sinks.read_prices(spark, f"{warehouse}/prices").collect()), key=str) == first
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{warehouse}/quarantine").count() == 8
