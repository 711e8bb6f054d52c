"""Universe pages, wide downloads, vendor payloads and the ticker dimension (all inputs made up for the tests)."""

import datetime as dt
import json
import math

import pyarrow as pa

from marketflow.plans import jobs, sinks
from tests.landing import land, ts

PAGE = """<html><body><p>intro</p>
<table class="x"><tr><th>Security</th><th> <b>Symbol</b> </th></tr>
<tr><td>Alpha &amp; Co</td><td><a href="q/AAA">AAA</a></td></tr>
<tr><td>Legacy</td><td> BRK.B
</td></tr>
<tr><td>Gamma</td><td>X&amp;Y</td></tr>
<tr><td>Empty</td><td>  </td></tr>
<tr><td>Again</td><td>AAA</td></tr>
<tr><td>Dot</td><td>CCC.B</td></tr>
<tr><td>Entities</td><td>&#68;D&apos;&nbsp;</td></tr>
</table>
<table><tr><th>Symbol</th></tr><tr><td>DECOY</td></tr></table></body></html>"""


def pages(extra=()):
    return [
        {"page_id": 1, "fetched_at": ts(2024, 1, 1), "url": "u", "html": PAGE.replace("CCC.B", "OLD")},
        {"page_id": 2, "fetched_at": ts(2024, 2, 1), "url": "u", "html": PAGE},
        {"page_id": 3, "fetched_at": ts(2024, 3, 1), "url": "u", "html": "<html>Service unavailable</html>"},
        *extra,
    ]


def test_universe_extraction(spark, scratch):
    land(scratch, "universe_pages", pages())
    all_rows = {(r.page_id, r.row_pos): r.symbol for r in jobs.universe_from_html(spark, scratch).collect()}
    assert [all_rows[(2, i)] for i in range(7)] == ["AAA", "BRK.B", "X&Y", "", "AAA", "CCC.B", "DD'"]
    assert not any(p == 3 for p, _ in all_rows)
    u = [(r.pos, r.symbol) for r in sinks.universe_refresh(spark, scratch).orderBy("pos").collect()]
    assert u == [(0, "AAA"), (1, "X&Y"), (2, "AAA"), (3, "CCC.B"), (4, "DD'")]
    norm = [(r.pos, r.vendor_symbol) for r in jobs.symbol_normalize(spark, scratch).orderBy("pos").collect()]
    assert norm[1] == (1, "BRK-B") and norm[5] == (5, "CCC-B") and len(norm) == 7
    dim = jobs.ticker_dim_from_symbols(spark, scratch).collect()
    assert sorted(r.symbol for r in dim) == ["AAA", "CCC.B", "DD'", "X&Y"] and all(r.sector is None for r in dim)
    ch = {(r.page_id, r.change, r.symbol) for r in jobs.universe_changes(spark, scratch).collect()}
    assert ch == {(2, "added", "CCC.B"), (2, "removed", "OLD")}


def test_universe_fallback(spark, scratch):
    land(scratch, "universe_pages", pages())
    land(scratch, "bar_feed", [
        {"seq": 1, "stock_id": "ZZZ", "date": "2024-01-02", "open": 1.0, "high": 1.0, "low": 1.0, "close": 1.0,
         "adj_close": 1.0, "volume": 1.0, "source": "daily", "landed_at": ts(2024, 1, 3)}])
    fresh = jobs.universe_fallback(spark, scratch, minimum=2).collect()
    assert {r.source for r in fresh} == {"fresh"} and len(fresh) == 5
    stored = jobs.universe_fallback(spark, scratch, minimum=1).collect()
    assert [(r.source, r.pos, r.symbol) for r in stored] == [("stored", None, "ZZZ")]


def panel_rows():
    nan = float("nan")
    cols = {"download_id": [], "downloaded_at": [], "requested": [], "date": []}
    fields = ["adj_close", "close", "high", "low", "open", "volume"]
    for f in fields:
        cols[f"{f}__aaa"] = []
        cols[f"{f}__bbb_b"] = []
    for f in fields[:-1]:
        cols[f"{f}__ccc"] = []
    for dl, when in ((1, ts(2024, 1, 1)), (2, ts(2024, 2, 1))):
        for day in (dt.date(2024, 1, 2), dt.date(2024, 1, 3)):
            cols["download_id"].append(dl)
            cols["downloaded_at"].append(when)
            cols["requested"].append(" AAA,BBB.B, CCC,,AAA,DDD")
            cols["date"].append(day)
            for f in fields:
                cols[f"{f}__aaa"].append(1.5 + dl)
                cols[f"{f}__bbb_b"].append(nan if day.day == 2 else 7.9)
            for f in fields[:-1]:
                cols[f"{f}__ccc"].append(3.0)
    schema = pa.schema([("download_id", pa.int64()), ("downloaded_at", pa.timestamp("us", tz="UTC")),
                        ("requested", pa.string()), ("date", pa.date32())] +
                       [(c, pa.float64()) for c in cols if "__" in c])
    return cols, schema


def test_unpivot_and_missing_symbols(spark, scratch):
    cols, schema = panel_rows()
    rows = [dict(zip(cols, vals)) for vals in zip(*cols.values())]
    land(scratch, "bar_panels", rows, schema=schema)
    long = {(r.download_id, r.stock_id, r.date): r for r in jobs.bars_unpivot(spark, scratch).collect()}
    assert len(long) == 8
    r = long[(1, "BBB.B", dt.date(2024, 1, 2))]
    assert (r.pos, r.open, r.close, r.volume) == (1, None, None, None)
    assert long[(2, "AAA", dt.date(2024, 1, 3))].volume == 3 and long[(2, "AAA", dt.date(2024, 1, 3))].pos == 0
    miss = {(r.download_id, r.date, r.symbol): r.missing for r in jobs.bars_missing_symbols(spark, scratch).collect()}
    assert miss[(1, dt.date(2024, 1, 2), "CCC")] == "Volume"
    assert miss[(1, dt.date(2024, 1, 2), "DDD")] == "Open,High,Low,Close,Volume"
    assert len(miss) == 8
    refreshed = sinks.warehouse_full_refresh(spark, scratch).collect()
    assert {(r.stock_id, r.date) for r in refreshed} == {(s, d) for (dl, s, d) in long if dl == 2}


def payload(series_key, bars):
    return json.dumps({"Meta Data": {"2. Symbol": "X"}, series_key: bars})


def test_vendor_payloads(spark, scratch):
    day = {"1. open": "10.0", "2. high": "12.0", "3. low": "9.0", "4. close": "11.0", "5. volume": "100"}
    rows = [
        {"payload_id": 1, "symbol": " aaa", "series": "daily", "interval": None, "requested_at": ts(2024, 1, 5),
         "payload": payload("Time Series (Daily)", {"2024-01-02": day, "2024-01-03": {**day, "4. close": "None", "5. volume": ""},
                                                    "bad": day, "2024-01-04": "not a bar"})},
        {"payload_id": 2, "symbol": "AAA", "series": "daily", "interval": None, "requested_at": ts(2024, 1, 6),
         "payload": payload("Time Series (Daily)", {"2024-01-02": {**day, "4. close": "11.5"}})},
        {"payload_id": 3, "symbol": "AAA", "series": "daily", "interval": None, "requested_at": ts(2024, 1, 7),
         "payload": json.dumps({"Error Message": "Invalid API call."})},
        {"payload_id": 4, "symbol": "AAA", "series": "daily", "interval": None, "requested_at": ts(2024, 1, 7),
         "payload": '{"Meta Data": {"2. Symbol": "AAA"}, "Time Series (Daily)": {"2024-01-0'},
        {"payload_id": 5, "symbol": "BBBUSD", "series": "intraday", "interval": "5min", "requested_at": ts(2024, 1, 7),
         "payload": payload("Time Series (5min)", {"2024-01-02 23:55:00": day, "2024-01-03 00:00:00": {**day, "1. open": "abc"},
                                                   "2024-01-02 09:30:00": {**day, "5. volume": "50"}})},
    ]
    land(scratch, "vendor_payloads", rows)
    daily = {(r.stock_id, r.date): r for r in sinks.vendor_daily_load(spark, scratch).collect()}
    assert daily[("AAA", dt.date(2024, 1, 2))].close == 11.5 and daily[("AAA", dt.date(2024, 1, 2))].payload_id == 2
    assert daily[("AAA", dt.date(2024, 1, 3))].close is None and daily[("AAA", dt.date(2024, 1, 3))].volume is None
    assert daily[("AAA", dt.date(2024, 1, 4))].open is None and daily[("AAA", dt.date(2024, 1, 4))].payload_id == 1
    assert len(daily) == 3
    intra = {r.bar_ts: r for r in sinks.vendor_intraday_load(spark, scratch).collect()}
    assert intra[dt.datetime(2024, 1, 3)].open is None and len(intra) == 3
    on = jobs.intraday_on_date(spark, scratch, dt.date(2024, 1, 2)).collect()
    assert sorted(r.bar_ts for r in on) == [dt.datetime(2024, 1, 2, 9, 30), dt.datetime(2024, 1, 2, 23, 55)]
    roll = {r.day: r for r in jobs.intraday_daily_rollup(spark, scratch).collect()}
    assert (roll[dt.date(2024, 1, 2)].volume, roll[dt.date(2024, 1, 2)].n_bars) == (150, 2)
    v = {r.day: r.vwap for r in jobs.intraday_vwap(spark, scratch).collect()}
    assert math.isclose(v[dt.date(2024, 1, 2)], 11.0)
    land(scratch, "bar_feed", [])
    union = jobs.prices_union_all(spark, scratch).collect()
    assert sum(1 for r in union if r.source == "vendor") == 4


def test_dimension_upsert_history_and_lookup(spark, scratch):
    rows = [
        {"seq": 1, "symbol": "AAA", "company_name": "Alpha ", "established": dt.date(1990, 1, 1), "sector": "Tech",
         "industry": "Soft", "exchange": "X", "updated_at": ts(2024, 1, 1)},
        {"seq": 2, "symbol": " AAA", "company_name": "Alpha ", "established": dt.date(1990, 1, 1), "sector": "Tech",
         "industry": "Soft", "exchange": "X", "updated_at": ts(2024, 2, 1)},
        {"seq": 3, "symbol": "AAA", "company_name": None, "established": None, "sector": None, "industry": None,
         "exchange": None, "updated_at": ts(2024, 3, 1)},
        {"seq": 4, "symbol": "aaa", "company_name": "Lower", "established": None, "sector": "Énergie", "industry": None,
         "exchange": None, "updated_at": ts(2024, 1, 5)},
    ]
    land(scratch, "ticker_updates", rows)
    dim = {r.symbol: r for r in sinks.ticker_dim_upsert(spark, scratch).collect()}
    assert dim["AAA"].sector is None and dim["aaa"].sector == "Énergie" and len(dim) == 2
    hist = sorted((r.symbol, r.valid_from, r.valid_to, r.is_current) for r in jobs.ticker_dim_history(spark, scratch).collect())
    assert hist == [("AAA", ts(2024, 1, 1).replace(tzinfo=None), ts(2024, 3, 1).replace(tzinfo=None), False),
                    ("AAA", ts(2024, 3, 1).replace(tzinfo=None), None, True),
                    ("aaa", ts(2024, 1, 5).replace(tzinfo=None), None, True)]
    assert jobs.ticker_lookup(spark, scratch, "aaa").first().company_name == "Lower"
    assert jobs.ticker_lookup(spark, scratch, "AAa").count() == 0


def test_stable_keys_of_star_schema(spark, scratch):
    feed = [
        {"seq": i, "stock_id": s, "date": d, "open": 1.0, "high": 1.0, "low": 1.0, "close": 1.0, "adj_close": 0.5,
         "volume": 1.0, "source": "daily", "landed_at": ts(2024, 1, 3)}
        for i, (s, d) in enumerate([("AAA", "2024-01-02"), ("AAA", "2024-01-03"), ("BBB", "2024-01-02")])
    ]
    land(scratch, "bar_feed", feed)
    land(scratch, "ticker_updates", [
        {"seq": 1, "symbol": "AAA", "company_name": "A", "established": None, "sector": "Tech", "industry": None,
         "exchange": None, "updated_at": ts(2024, 1, 1)},
        {"seq": 2, "symbol": "ccc", "company_name": "C", "established": None, "sector": "Tech", "industry": "Chips",
         "exchange": None, "updated_at": ts(2024, 1, 1)},
    ])
    dim = {r.symbol: r for r in jobs.dim_stocks_build(spark, scratch).collect()}
    assert set(dim) == {"AAA", "BBB", "ccc"}
    assert dim["AAA"].sector_key == dim["ccc"].sector_key and dim["BBB"].sector_key is None
    assert dim["AAA"].industry_key is None and dim["ccc"].industry_key is not None
    assert len({r.stock_key for r in dim.values()}) == 3
    fact = jobs.fact_prices_build(spark, scratch).collect()
    assert len({r.price_key for r in fact}) == 3 and all(r.adjusted_close == 0.5 for r in fact)
    assert {r.stock_key for r in fact if r.stock_id == "AAA"} == {dim["AAA"].stock_key}
    again = {r.symbol: r.stock_key for r in jobs.dim_stocks_build(spark, scratch).collect()}
    assert again == {k: v.stock_key for k, v in dim.items()}


def test_intraday_session_gaps_and_reject_counts(spark, scratch):
    bar5 = {"1. open": "1", "2. high": "1", "3. low": "1", "4. close": "1", "5. volume": "1"}
    minutes = [0, 5, 20, 25, 40]
    series = {f"2024-01-02 10:{m:02d}:00": bar5 for m in minutes}
    series["2024-01-03 09:30:00"] = bar5
    series["2024-01-03 09:45:00"] = bar5
    rows = [
        {"payload_id": 1, "symbol": "aaa", "series": "intraday", "interval": "5min", "requested_at": ts(2024, 1, 4),
         "payload": payload("Time Series (5min)", series)},
        {"payload_id": 2, "symbol": "AAA", "series": "intraday", "interval": "5min", "requested_at": ts(2024, 1, 4),
         "payload": json.dumps({"Note": "Thank you for using the service."})},
        {"payload_id": 3, "symbol": "AAA", "series": "daily", "interval": None, "requested_at": ts(2024, 1, 4),
         "payload": "{broken"},
        {"payload_id": 4, "symbol": " aaa", "series": "daily", "interval": None, "requested_at": ts(2024, 1, 4, 23),
         "payload": json.dumps({"Error Message": "Invalid API call."})},
    ]
    land(scratch, "vendor_payloads", rows)
    gaps = sorted(r.slot_ts for r in jobs.intraday_session_gaps(spark, scratch).collect())
    have = {dt.datetime(2024, 1, 2, 10, m) for m in minutes}
    want = [dt.datetime(2024, 1, 2, 10, m) for m in range(0, 41, 5) if dt.datetime(2024, 1, 2, 10, m) not in have]
    want += [dt.datetime(2024, 1, 3, 9, 35), dt.datetime(2024, 1, 3, 9, 40)]
    assert gaps == want
    counts = {(r.series, r.reason): r.n_payloads for r in jobs.vendor_payload_rejects(spark, scratch).collect()}
    assert counts == {("intraday", "note"): 1, ("daily", "malformed"): 1, ("daily", "error_message"): 1}
