"""Posts, mentions and messages on hand-built rows (all titles and messages are made up for the tests)."""

import datetime as dt
import json
import math
import random

import pyarrow as pa
import pytest

from marketflow.operators import mentions as M
from marketflow.operators import posts as P
from marketflow.plans import jobs, sinks
from marketflow.sources import tables
from tests.landing import land, ts


def poll_row(poll_id, rank, pid, sub="stocks", title="t", score=10, ups=12, created=1717200000.5, polled=None, landed=None):
    polled = polled or ts(2024, 6, 1, 0, 0, 0) + dt.timedelta(hours=poll_id)
    return {
        "poll_id": poll_id,
        "polled_at": polled,
        "landed_at": landed or polled + dt.timedelta(minutes=1),
        "hot_rank": rank,
        "id": pid,
        "subreddit": sub,
        "url": f"https://example.com/{pid}",
        "title": title,
        "score": score,
        "num_comments": 3,
        "ups": ups,
        "created_utc": created,
    }


def polls():
    rows = []
    subs = ["wallstreetbets", "cooking", "StockMarket", "Investing", "stocks", "trading", "pics"]
    for poll in (1, 2):
        for rank in range(1, 16):
            rows.append(poll_row(poll, rank, f"p{poll}{rank}", sub=subs[rank % len(subs)], title=f"It's post {rank}, \"quoted\"\nnew line"))
    rows.append(dict(rows[0]))  # poll 1 landed twice
    rows.append(poll_row(3, 1, "bad", created=float("nan")))
    rows.append(poll_row(3, 2, "old", created=1717200000000.0, score=5, ups=3))
    return rows


def test_top10_per_poll_with_copies(spark, scratch):
    land(scratch, "post_polls", polls())
    top = jobs.hot_posts_top10(spark, scratch).collect()
    by_poll = {}
    for r in top:
        by_poll.setdefault(r.poll_id, []).append(r.hot_rank)
    tracked = {"trading", "stockmarket", "investing", "stocks", "wallstreetbets"}
    for poll in (1, 2):
        ranks = [p["hot_rank"] for p in polls() if p["poll_id"] == poll and p["subreddit"].lower() in tracked]
        assert sorted(by_poll[poll]) == sorted(set(ranks))[:10]
    assert len(top) == len({(r.poll_id, r.hot_rank) for r in top})


def test_ingest_cleans_rejects_and_logs(spark, scratch):
    land(scratch, "post_polls", polls())
    posts_rows = sinks.posts_poll_ingest(spark, scratch).collect()
    assert all("'" not in r.title for r in posts_rows)
    assert {r.id for r in posts_rows}.isdisjoint({"bad", "old"})
    assert all(r.date_created_utc == dt.datetime(2024, 6, 1) for r in posts_rows)
    log = sinks.posts_raw_csv_log(spark, scratch).collect()
    assert len(log) == len(posts_rows) + 2
    assert any(r.title.startswith("It's post") and "\n" in r.title and '"quoted"' in r.title for r in log)
    assert {r.date_created_utc for r in log if r.id in ("bad", "old")} == {""}
    assert {r.downvotes for r in log if r.id == "old"} == {"-2"}


def test_publish_json_round_trip(spark, scratch):
    land(scratch, "post_polls", polls())
    obs = {(r.poll_id, r.id): r for r in sinks.posts_poll_ingest(spark, scratch).collect()}
    msgs = sinks.posts_publish_json(spark, scratch).collect()
    assert len(msgs) == len(obs)
    for m in msgs:
        body = json.loads(m.value)
        o = obs[(m.poll_id, m.id)]
        assert set(body) == {"id", "subreddit", "url", "title", "score", "num_comments", "downvotes", "ups", "date_created_utc"}
        assert body["title"] == o.title and body["downvotes"] == o.downvotes
        assert body["date_created_utc"] == o.date_created_utc.strftime("%Y-%m-%d %H:%M:%S")
        assert m.topic == "reddit-stream"


def test_posts_by_ticker_like_semantics(spark, scratch):
    rows = [poll_row(1, 1, "a", title="Market falls"), poll_row(1, 2, "b", title="ABC rises"), poll_row(1, 3, "c", title="xyz")]
    land(scratch, "post_polls", rows)
    assert {r.id for r in jobs.posts_by_ticker(spark, scratch, "A").collect()} == {"a", "b"}
    assert {r.id for r in jobs.posts_by_ticker(spark, scratch, "a_c").collect()} == {"b"}


def test_latest_observation_and_local_time(spark, scratch):
    rows = [
        poll_row(1, 1, "pin", score=1, created=1717200000.9),
        poll_row(2, 1, "pin", score=2, created=1717200000.9),
        poll_row(2, 3, "pin", score=3, created=1717200000.9),  # same poll, worse rank
    ]
    land(scratch, "post_polls", rows)
    r = jobs.post_latest_observation(spark, scratch).first()
    assert (r.score, r.created) == (2, dt.datetime(2024, 6, 1))
    ny = jobs.epoch_to_local_time(spark, scratch, "America/New_York").first()
    assert ny.local_time == dt.datetime(2024, 5, 31, 20, 0, 0)


def brute_mentions(title, symbols):
    t = title.upper()

    def word(ch):
        return ch.isalpha() or ch.isdecimal()

    out = {}
    for s in symbols:
        n, i = 0, t.find(s)
        while i != -1:
            if i > 0 and t[i - 1] == "$":
                before = i - 1 == 0 or not (word(t[i - 2]) or t[i - 2] == ".")
            else:
                before = i == 0 or not (word(t[i - 1]) or t[i - 1] == ".")
            e = i + len(s)
            after = e == len(t) or not (word(t[e]) or (t[e] == "." and e + 1 < len(t) and t[e + 1].isalpha()))
            n += before and after
            i = t.find(s, i + 1)
        if n:
            out[s] = n
    return out


def test_mentions_match_brute_force(spark):
    symbols = ["AJWU", "TOVW.B", "TOVW", "A", "ALL", "DD", "X1"]
    rng = random.Random(7)
    pieces = ["AJWU", "ajwu", "$AJWU", "x$AJWU", "TOVW.B", "TOVW.", "TOVW.BX", "TOVW.5", "A", "all", "ALL-IN",
              "DD:", "ÉAJWU", "AJWUé", "$$DD", ".AJWU", "AJWU.", "X1", "x1y", "😀AJWU", "’A’", " ", ",", "-"]
    titles = ["$AJWU to the moon, ALL in. A.J.W.U? TOVW.B vs TOVW.", "DD: a b", ""]
    titles += ["".join(rng.choice(pieces) + rng.choice([" ", "", ",", "."]) for _ in range(12)) for _ in range(300)]
    posts = spark.createDataFrame([(str(i), t) for i, t in enumerate(titles)], "id string, title string")
    syms = spark.createDataFrame([(s,) for s in symbols], "stock_id string")
    got = {}
    for r in M.mentions(posts, syms).collect():
        got.setdefault(r.id, {})[r.stock_id] = r.mentions
    for i, t in enumerate(titles):
        assert got.get(str(i), {}) == brute_mentions(t, symbols), t


def test_fact_and_daily_counts(spark, scratch):
    rows = [
        poll_row(1, 1, "p1", title="$AAA and AAA.", created=1717200000.0),
        poll_row(1, 2, "p2", title="BBB? aaa", created=1717286400.0),
        poll_row(2, 1, "p1", title="only BBB now", created=1717200000.0, polled=ts(2024, 6, 3)),
        poll_row(2, 2, "p3", title="AAA", created=float("nan")),
    ]
    land(scratch, "post_polls", rows)
    land(scratch, "bar_feed", [
        {"seq": 1, "stock_id": "aaa ", "date": "2024-06-03", "open": 1.0, "high": 1.0, "low": 1.0, "close": 2.0,
         "adj_close": 1.0, "volume": 1.0, "source": "daily", "landed_at": ts(2024, 6, 3)},
        {"seq": 2, "stock_id": "AAA", "date": "2024-05-31", "open": 1.0, "high": 1.0, "low": 1.0, "close": 1.0,
         "adj_close": 1.0, "volume": 1.0, "source": "daily", "landed_at": ts(2024, 6, 3)},
        {"seq": 3, "stock_id": "BBB", "date": "NaT", "open": 1.0, "high": 1.0, "low": 1.0, "close": 1.0,
         "adj_close": 1.0, "volume": 1.0, "source": "daily", "landed_at": ts(2024, 6, 3)},
    ])
    fact = {(r.post_id, r.stock_id): r.mentions for r in jobs.fact_reddit_mentions_build(spark, scratch).collect()}
    assert fact == {("p1", "BBB"): 1, ("p2", "BBB"): 1, ("p2", "AAA"): 1, ("p3", "AAA"): 1}
    daily = {(r.stock_id, r.day): (r.n_posts, r.n_mentions) for r in jobs.daily_mention_counts(spark, scratch).collect()}
    assert daily == {("BBB", dt.date(2024, 6, 1)): (1, 1), ("BBB", dt.date(2024, 6, 2)): (1, 1), ("AAA", dt.date(2024, 6, 2)): (1, 1)}
    nxt = {(r.stock_id, r.day): (r.next_date, r.next_return) for r in jobs.mentions_vs_returns(spark, scratch).collect()}
    assert nxt[("AAA", dt.date(2024, 6, 2))] == (dt.date(2024, 6, 3), 1.0)
    assert nxt[("BBB", dt.date(2024, 6, 1))] == (None, None)


def message(topic, part, off, value, when=None):
    return {"topic": topic, "partition": part, "offset": off, "timestamp": when or ts(2024, 1, 2, 0, 0, off),
            "key": None, "value": value if isinstance(value, bytes) or value is None else value.encode()}


def messages():
    good = {"id": "a1", "subreddit": "Stocks", "title": "T", "score": 5, "date_created_utc": "2024-1-2 3:4:5", "flair": "x"}
    return [
        message("reddit-stream", 0, 0, json.dumps(good)),
        message("reddit-stream", 0, 1, json.dumps({**good, "date_created_utc": "2024-01-02T03:04:05"})),
        message("reddit-stream", 0, 2, json.dumps({**good, "id": ""})),
        message("reddit-stream", 0, 3, "{not json"),
        message("reddit-stream", 0, 4, "[1, 2]"),
        message("reddit-stream", 1, 0, json.dumps({**good, "date_created_utc": "1704164645"})),
        message("reddit-stream", 1, 1, json.dumps({**good, "date_created_utc": "2024-02-30 00:00:00"})),
        message("reddit-stream", 1, 2, b"\xff\xfe{}"),
        message("price-stream", 0, 0, json.dumps({"symbol": "AAA"})),
        message("reddit-stream", 1, 3, json.dumps(good), when=ts(2024, 1, 3)),  # a later repeat
    ]


def test_dead_letters_and_normalized_times(spark, scratch):
    land(scratch, "post_messages", messages())
    dl = {(r.partition, r.offset): r.reason for r in sinks.post_messages_dead_letters(spark, scratch).collect()}
    assert dl == {(0, 1): "bad_time", (0, 2): "no_id", (0, 3): "not_json", (0, 4): "not_json",
                  (1, 1): "bad_time", (1, 2): "not_json"}
    norm = {(r.partition, r.offset): (r.raw, r.normalized, r.valid) for r in jobs.timestamp_normalize(spark, scratch).collect()}
    assert norm[(0, 0)] == ("2024-1-2 3:4:5", dt.datetime(2024, 1, 2, 3, 4, 5), True)
    assert norm[(1, 0)][1] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert norm[(0, 1)][2] is False and (0, 3) not in norm and (0, 4) not in norm


def test_correlation_matches_numpy(spark, scratch):
    import numpy as np

    rng = np.random.default_rng(3)
    rows, seq = [], 0
    base = rng.normal(size=120)
    for s, noise in (("AAA", 0.1), ("BBB", 1.0), ("CCC", 0.5), ("DDD", 0.0)):
        price = 100.0
        for d in range(120 if s != "DDD" else 50):
            seq += 1
            price *= 1 + 0.01 * (base[d] + noise * rng.normal())
            close = price if not (s == "CCC" and d % 17 == 0) else float("nan")
            day = (dt.date(2023, 1, 2) + dt.timedelta(days=d)).isoformat()
            rows.append({"seq": seq, "stock_id": s, "date": day, "open": close, "high": close, "low": close,
                         "close": close, "adj_close": close, "volume": 1.0, "source": "daily", "landed_at": ts(2024, 1, 1)})
    land(scratch, "bar_feed", rows)
    got = {(r.symbol_a, r.symbol_b): (r.n_common, r.correlation) for r in jobs.return_correlation_pairs(spark, scratch).collect()}
    rets = {}
    for r in jobs.daily_returns(spark, scratch).collect():
        if r.daily_return is not None:
            rets.setdefault(r.stock_id, {})[r.date] = r.daily_return
    expect = {}
    names = sorted(rets)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            common = sorted(set(rets[a]) & set(rets[b]))
            if len(common) < 60:
                continue
            x = np.array([rets[a][d] for d in common])
            y = np.array([rets[b][d] for d in common])
            expect[(a, b)] = (len(common), float(np.corrcoef(x, y)[0, 1]))
    assert set(got) == set(expect)
    for k, (n, c) in expect.items():
        assert got[k][0] == n and math.isclose(got[k][1], c, rel_tol=1e-9, abs_tol=1e-12)


def test_local_time_stays_within_year_9999(spark, scratch):
    land(scratch, "post_polls", [poll_row(1, 1, "late", created=253402300799.0), poll_row(1, 2, "ok", created=0.0)])
    got = {r.id: r.local_time for r in jobs.epoch_to_local_time(spark, scratch, "Asia/Tokyo").collect()}
    assert got == {"late": None, "ok": dt.datetime(1970, 1, 1, 9, 0)}


def test_raw_log_has_a_header_in_every_file(spark, scratch):
    land(scratch, "post_polls", polls())
    log = sinks.posts_raw_csv_log(spark, scratch)
    header = "title,url,subreddit,score,num_comments,ups,id,date_created_utc,downvotes"
    for f in log.inputFiles():
        assert open(f.replace("file://", "")).readline().strip() == header


def test_published_text_topic_matches_records(spark, scratch):
    import glob
    import os

    land(scratch, "post_polls", polls())
    records = sinks.posts_publish_json(spark, scratch)
    run = os.path.dirname(os.path.dirname(os.path.dirname(records.inputFiles()[0].replace("file://", ""))))
    lines = []
    for f in glob.glob(f"{run}/topic_text/topic=reddit-stream/*.txt"):
        lines += [json.loads(x) for x in open(f).read().splitlines() if x]
    assert sorted(json.dumps(x, sort_keys=True) for x in lines) == sorted(
        json.dumps(json.loads(r.value), sort_keys=True) for r in records.collect()
    )


def test_symbols_with_other_characters_are_found(spark):
    titles = ["brk-b or $BRK-B?", "XBRK-B, BRK-BA, BRK-B.A", "^gspc up", "A^GSPC", "BTC-USD-USD and BTC-USD.", "A-A-A", None]
    symbols = ["BRK-B", "^GSPC", "BTC-USD", "A-A", "BRK"]
    posts = spark.createDataFrame(list(enumerate(titles)), "id int, title string")
    table = spark.createDataFrame([(x,) for x in symbols], "stock_id string")
    got = {(r.id, r.stock_id): r.mentions for r in M.mentions(posts, table).collect()}
    want = {(i, x): n for i, t in enumerate(titles) if t for x, n in brute_mentions(t, symbols).items()}
    assert got == want and got[(0, "BRK-B")] == 2 and got[(5, "A-A")] == 2 and (3, "^GSPC") not in got


@pytest.mark.parametrize("output", [lambda kept: P.posts_table(P.observations(kept)), P.raw_log_lines])
def test_the_top_of_polls_takes_one_shuffle(spark, scratch, output):
    land(scratch, "post_polls", polls())
    plan = output(P.hot_top(tables.post_polls(spark, scratch)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_rows_of_posts_polled_later_are_dropped_early():
    def seen(rows):
        return pa.RecordBatch.from_pylist([{"id": i, "polled_at": at and ts(2024, 1, at), "hot_rank": rank} for i, at, rank in rows])

    rows = [("a", 1, 1), ("a", 3, 1), ("a", 3, 2), (None, 1, 1), (None, 2, 1), ("b", None, 5), ("c", None, 1), ("c", 1, 1)]
    kept = [tuple(r.values()) for b in P.without_outdated([seen(rows), seen(rows[:1])]) for r in b.to_pylist()]
    assert [(i, at and at.day, rank) for i, at, rank in kept] == [("a", 3, 1), ("a", 3, 2), (None, 2, 1), ("b", None, 5), ("c", None, 1), ("c", 1, 1), ("a", 1, 1)]
