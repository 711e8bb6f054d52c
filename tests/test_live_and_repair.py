"""Live ticks, bursts of posts, repaired prices and sector indices on rows made up for the tests."""

import datetime as dt
import json

import pytest

from marketflow import schemas
from marketflow.operators import models
from marketflow.plans import jobs, sinks
from marketflow.session import use_utc
from marketflow.streaming import jobs as stream_jobs
from marketflow.streaming import pipelines as p
from marketflow.streaming.common import file_stream, run_to_end
from tests.landing import bar, land, ts
from tests.test_posts_and_mentions import message
from tests.test_sources import payload


def tick(offset, symbol="AAA", price="11.0", at="2024-01-05 10:00:00", **more):
    return message("price-stream", 0, offset, json.dumps({"symbol": symbol, "price": price, "ts": at, **more}))


def test_ticks_meet_the_last_close_before_their_day(spark, scratch):
    land(f"{scratch}/bars", "bar_feed", [
        bar(1, "aaa", "2024-01-02", 10.0), bar(2, "AAA", "2024-01-04", float("nan")), bar(3, "AAA", "2024-01-05", 20.0), bar(4, "ZERO", "2024-01-02", 0.0),
    ])
    bars = jobs.current(spark, f"{scratch}/bars")
    good = [tick(0), tick(1, price=11), tick(2, " aaa ", "40.0", "2024-01-06 00:00:00"), tick(3, at="2024-01-02 23:59:59"), tick(4, "NEW"), tick(5, "ZERO"), tick(6, price=1234567.5)]
    bad = [tick(10, " "), tick(11, 5), tick(12, price="-1"), tick(13, price="1e3"), tick(14, price=1.5e300), tick(15, price="0.0"), tick(16, at="2024-02-30 10:00:00"),
           tick(17, at="2024-1-5 10:00:00"), message("price-stream", 0, 18, "{broken"), message("price-stream", 0, 19, b"\xff{}"), message("price-stream", 0, 20, None)]
    other = message("reddit-stream", 0, 30, "{}")
    out = f"{scratch}/out"
    for i, rows in enumerate([good[:3] + bad[:6], good[3:] + bad[6:] + [other], []]):  # every run restarts from the checkpoint
        land(f"{scratch}/in", "post_messages", rows, file_name=f"{i}.parquet")
        run_to_end(p.start_price_changes(file_stream(spark, f"{scratch}/in", schemas.POST_MESSAGES), bars, out, f"{out}/_checkpoint"))
    found = {r.offset: (r.symbol, r.last_date and r.last_date.day, r.last_close, r.change) for r in p.read_price_changes(spark, out).collect()}
    assert found == {
        0: ("AAA", 2, 10.0, pytest.approx(0.1)), 1: ("AAA", 2, 10.0, pytest.approx(0.1)), 2: ("AAA", 5, 20.0, pytest.approx(1.0)),
        3: ("AAA", None, None, None), 4: ("NEW", None, None, None), 5: ("ZERO", 2, 0.0, None), 6: ("AAA", 2, 10.0, pytest.approx(123455.75)),
    }
    quarantined = p.read_batches(spark, f"{out}/quarantine", schemas.POST_MESSAGES).collect()
    assert sorted(r.offset for r in quarantined) == list(range(10, 21))


def test_late_messages_join_bursts(spark, scratch):
    def post(offset, minute, name="a", sub="Stocks"):
        at = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)
        return message("reddit-stream", 0, offset, json.dumps({"id": name, "subreddit": sub, "date_created_utc": str(at)}))

    files = [[post(0, 0), post(1, 60, "b"), post(2, 121, "c")], [post(3, 30, "a", "other"), post(4, 181, None)], [post(5, 61, "a", "stocks")]]
    expected = [{(0, 60, 2, 2), (121, 121, 1, 1)}, {(0, 60, 2, 2), (121, 181, 2, 1)}, {(0, 181, 5, 3)}]
    for i, rows in enumerate(files):
        land(f"{scratch}/in", "post_messages", rows, file_name=f"{i}.parquet")
        run_to_end(p.start_post_bursts(file_stream(spark, f"{scratch}/in", schemas.POST_MESSAGES), f"{scratch}/parts", f"{scratch}/_checkpoint"))
        bursts = p.read_post_bursts(spark, f"{scratch}/parts").where("subreddit = 'stocks'").collect()
        minutes = [[(t - dt.datetime(2024, 1, 1)).total_seconds() / 60 for t in (r.burst_start, r.burst_end)] for r in bursts]
        assert {(*m, r.n_messages, r.n_posts) for m, r in zip(minutes, bursts)} == expected[i]


def test_vendor_bars_fill_holes(spark, scratch):
    nan, day = float("nan"), {"1. open": "5", "2. high": "None", "3. low": "", "4. close": "6", "5. volume": "7"}
    hole = dict(open=nan, high=nan, low=nan)
    land(scratch, "bar_feed", [
        bar(1, "AAA", "2024-01-02", 10.0), bar(2, "aaa", "2024-01-03", nan, nan, **hole), bar(3, "AAA", "2024-01-04", nan, nan, **hole), bar(4, "AAA", "2024-01-05", nan, 3.0, **hole),
    ])
    empty = dict.fromkeys(day, "None")
    series = {"2024-01-02": day, "2024-01-03": day, "2024-01-04": empty, "2024-01-05": day, "2024-01-08": day}
    land(scratch, "vendor_payloads", [
        {"payload_id": i, "symbol": symbol, "series": "daily", "interval": None, "requested_at": ts(2024, 2, 1), "payload": payload("Time Series (Daily)", series)}
        for i, symbol in enumerate([" aaa", "NEW"])
    ])
    found = {(r.stock_id, r.date.day): (r.open, r.close, r.volume, r.source) for r in sinks.prices_vendor_backfill(spark, scratch).collect()}
    vendor = (5.0, 6.0, 7, "vendor")
    assert found == {
        ("AAA", 2): (10.0, 10.0, 100, "feed"), ("AAA", 3): vendor, ("AAA", 4): (None, None, None, "feed"), ("AAA", 5): (None, None, 3, "feed"),
        ("AAA", 8): vendor, ("NEW", 2): vendor, ("NEW", 3): vendor, ("NEW", 5): vendor, ("NEW", 8): vendor,
    }


def test_later_feed_bars_replace_repaired_ones(spark, scratch):
    prices = f"{scratch}/prices"
    land(scratch, "vendor_payloads", [{"payload_id": 1, "symbol": "AAA", "series": "daily", "interval": None, "requested_at": ts(2024, 2, 1),
                                       "payload": payload("Time Series (Daily)", {"2024-01-02": {"4. close": "6"}, "2024-01-03": {"4. close": "7"}})}])
    nan = float("nan")
    for rows in ([bar(5, "AAA", "2024-01-02", nan, nan)], [bar(6, "AAA", "2024-01-02", 9.0)]):
        valid, _ = sinks.validate_feed(spark.createDataFrame(rows, schemas.BAR_FEED))
        sinks.merge_prices(spark, valid, prices)
        sinks.backfill_prices(spark, jobs.tables.vendor_payloads(spark, scratch), prices)
    assert {r.date.day: r.close for r in sinks.read_prices(spark, prices).collect()} == {2: 9.0, 3: 7.0}


def test_a_stock_counts_in_the_sector_of_the_day(spark, scratch):
    def update(seq, symbol, sector, when):
        return {"seq": seq, "symbol": symbol, "sector": sector, "updated_at": when}

    land(scratch, "bar_feed", [bar(10 * k + d, s, f"2024-01-{d:02d}", 100.0 * 2 ** (d * (k + 1))) for k, s in enumerate(["AAA", "BBB"]) for d in (1, 2, 3, 4)])
    land(scratch, "ticker_updates", [
        update(1, "AAA ", "Tech", ts(2023, 1, 1)), update(3, "AAA", "Banks", ts(2024, 1, 3, 23)), update(2, "AAA", "Late", ts(2024, 1, 4)), update(4, "BBB", "Banks", ts(2024, 1, 4)), update(5, "bbb", "X", ts(2023, 1, 1)),
    ])
    found = {(r.date.day, r.sector): (r.n_symbols, r.avg_return, r.index_level) for r in jobs.sector_index_daily(spark, scratch).collect()}
    assert found == {(2, "Tech"): (1, 1, 2), (2, None): (1, 3, 4), (3, "Banks"): (1, 1, 2), (3, None): (1, 3, 16), (4, "Banks"): (2, 2, 6)}


def test_the_last_of_repeated_json_names_counts(spark, scratch):
    text = '{"id": "a", "id": "b", "subreddit": "x", "date_created_utc": "2024-01-01 00:00:00"}'
    land(scratch, "post_messages", [message("reddit-stream", 0, 0, text)])
    assert [r.id for r in stream_jobs.post_messages_consume(spark, scratch).collect()] == ["b"]
    assert sinks.post_messages_dead_letters(spark, scratch).count() == 0
    day = '{"Time Series (Daily)": {"2024-01-02": {"4. close": "5", "4. close": "6"}, "2024-01-03": {"4. close": "1"}, "2024-01-03": {"4. close": "2"}}}'
    land(scratch, "vendor_payloads", [{"payload_id": 1, "symbol": "AAA", "series": "daily", "interval": None, "requested_at": ts(2024, 2, 1), "payload": day}])
    assert {r.date.day: r.close for r in sinks.vendor_daily_load(spark, scratch).collect()} == {2: 6.0, 3: 2.0}


@pytest.mark.parametrize(("days", "chance"), [([], None), (["2024-05-01", "2024-05-02", "2024-05-03"], 0.5), (["2023-01-02", "2023-01-03", "2024-05-03"], 1.0)])
def test_classifier_without_examples_of_both_kinds(spark, days, chance):
    use_utc(spark)
    rows = [("AAA", dt.date.fromisoformat(d), float(i + 1)) for i, d in enumerate(days)]
    bars = spark.createDataFrame(rows, "stock_id string, date date, close double").selectExpr("*", "close AS open", "close AS high", "close AS low")
    features = models.direction_features(bars, spark.createDataFrame([], "stock_id string, day date, n_posts long"))
    assert [r.prob_up for r in models.direction_classifier(features, dt.date(2024, 1, 1)).collect()] == [chance] * len(days)


def test_many_small_loads_are_joined(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "MOST_LOADS", 3)
    for i in range(1, 9):
        valid, _ = sinks.validate_feed(spark.createDataFrame([bar(i, "AAA", "2024-01-02", float(i)), bar(100 - i, "BBB", f"2024-01-0{i}")], schemas.BAR_FEED))
        sinks.merge_prices(spark, valid, scratch)
        assert sinks.store.most_loads(spark, scratch) < 3
    found = sinks.read_prices(spark, scratch).collect()
    assert len(found) == 9 and [r.close for r in found if r.stock_id == "AAA"] == [8.0]


def test_news_names_stored_symbols(spark, scratch):
    land(scratch, "bar_feed", [bar(1, " aaa", "2024-01-02"), bar(2, "B.B", "bad")])
    listing = {"landed_at": ts(2024, 1, 1), "hot_rank": 1, "subreddit": "x", "score": 1, "num_comments": 1, "ups": 1, "created_utc": 1704067200.0}
    polls = [("https://News.example.com/a?b", 5, "AAA later"), ("https://News.example.com/a?b", 4, "$AAA and b.b rise, AAA!"), ("https://x.example.com/r/comments/1", 1, "AAA"), ("https://x.example.com", 1, "XAAA")]
    land(scratch, "post_polls", [{**listing, "poll_id": d, "id": str(i), "polled_at": ts(2024, 1, d), "url": url, "title": title} for i, (url, d, title) in enumerate(polls)])
    found = sinks.fact_news_build(spark, scratch).collect()
    assert {(r.stock_id, r.title, r.source, r.summary, r.published_date) for r in found} == {(s, polls[1][2], "news.example.com", None, dt.date(2024, 1, 1)) for s in ("AAA", "B.B")}
    assert len(found) == len({r.news_key for r in found}) == 2


def test_the_range_reaches_the_scan(spark, scratch):
    land(scratch, "bar_feed", [bar(1, "AAA", "2024-01-02"), bar(2, "AAA", "2024-01-03 00:00:00"), bar(3, "AAA", "2024-01-04"), bar(4, "AAA", None)])
    scan = jobs.bars_range_scan(spark, scratch, ["aaa"], dt.date(2024, 1, 3), dt.date(2024, 1, 4))
    assert [r.date.day for r in scan.collect()] == [3]
    assert "GreaterThanOrEqual(date,2024-01-03)" in scan._jdf.queryExecution().toString()
