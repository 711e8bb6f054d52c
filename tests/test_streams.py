"""Streams stop and restart from their checkpoints without losing or repeating rows,
and end equal to the batch form of the same rules (inputs made up for the tests)."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from marketflow import schemas
from marketflow.operators import messages as msg
from marketflow.operators import posts as P
from marketflow.plans import sinks
from marketflow.session import run_dir
from marketflow.streaming import jobs as stream_jobs
from marketflow.streaming import pipelines as p
from marketflow.streaming.common import file_stream, run_to_end, stop
from tests.landing import bar, land, ts
from tests.test_posts_and_mentions import message, messages, poll_row


def two_phase(spark, folder, batches, schema, table, start):
    """Land the first half, run to the end, land the rest, restart from the checkpoint."""
    half = len(batches) // 2
    for i, rows in enumerate(batches[:half]):
        land(folder, table, rows, file_name=f"{i:04d}.parquet")
    start(file_stream(spark, folder, schema, max_files=1))
    for i, rows in enumerate(batches[half:], start=half):
        land(folder, table, rows, file_name=f"{i:04d}.parquet")
    start(file_stream(spark, folder, schema, max_files=1))


def test_posts_stream_restart_equals_batch(spark, scratch):
    out = run_dir(spark, "t-posts-stream")
    subs = ["stocks", "cooking", "wallstreetbets", "Trading"]
    polls = {}
    for poll in range(1, 7):
        polls[poll] = [poll_row(poll, r, f"id{(poll + r) % 9}", sub=subs[r % 4], title=f"It's {r}",
                                created=float("nan") if r == 3 else 1717200000.0) for r in range(1, 30)]
    files = [polls[1], polls[2], polls[3], polls[1], polls[4], polls[5] + polls[6], polls[2]]
    landing = os.path.join(scratch, "landing")
    two_phase(spark, landing, files, schemas.POST_POLLS, "post_polls",
              lambda s: run_to_end(p.start_posts_ingest(s, out, f"{out}/_checkpoint")))
    got = sorted(map(tuple, p.read_batches(spark, f"{out}/posts", schemas.POSTS).collect()), key=str)
    every = spark.createDataFrame([r for v in polls.values() for r in v], schemas.POST_POLLS)
    want = sorted(map(tuple, P.posts_table(P.observations(P.hot_top(every))).collect()), key=str)
    assert got == want
    log = p.read_batches(spark, f"{out}/raw_log", sinks.LOG_SCHEMA, "csv", **sinks.export.READ_OPTIONS)
    assert log.count() == len(want) + P.hot_top(every).where(F.isnan("created_utc")).count()


def test_prices_stream_restart_equals_batch_upsert(spark, scratch):
    out = run_dir(spark, "t-prices-stream")
    rows = []
    for i in range(40):
        rows.append({"seq": i, "stock_id": ["AAA", " bbb", "CCC "][i % 3], "date": f"2024-01-{1 + i % 9:02d}",
                     "open": 1.0, "high": 2.0, "low": 0.5, "close": float(i), "adj_close": 1.0,
                     "volume": float(i), "source": "daily", "landed_at": ts(2024, 1, 10)})
    rows.append({**rows[0], "seq": 99, "date": "NaT"})
    files = [rows[i:i + 7] for i in range(0, len(rows), 7)]
    landing = os.path.join(scratch, "landing")
    two_phase(spark, landing, files, schemas.BAR_FEED, "bar_feed",
              lambda s: run_to_end(p.start_prices_upsert(s, f"{out}/prices", f"{out}/quarantine", f"{out}/_cp")))
    got = sorted(map(tuple, sinks.read_prices(spark, f"{out}/prices").collect()), key=str)
    valid, _ = sinks.validate_feed(spark.createDataFrame(rows, schemas.BAR_FEED))
    sinks.merge_prices(spark, valid, f"{out}/batch")
    want = sorted(map(tuple, sinks.read_prices(spark, f"{out}/batch").collect()), key=str)
    assert got == want and len(got) == 9


def test_message_streams_restart(spark, scratch):
    out = run_dir(spark, "t-msg-stream")
    recs = messages()
    recs.append(message("reddit-stream", 2, 0, json.dumps({"id": "b", "subreddit": "Stocks",
                                                           "date_created_utc": "2024-01-02 03:59:59"}), ts(2024, 1, 2, 5)))
    files = [recs[i:i + 3] for i in range(0, len(recs), 3)]
    landing = os.path.join(scratch, "landing")
    two_phase(spark, landing, files, schemas.POST_MESSAGES, "post_messages", lambda s: None)

    def consume():
        run_to_end(p.start_messages_consume(file_stream(spark, landing, schemas.POST_MESSAGES, max_files=1),
                                            f"{out}/consumed", f"{out}/cp1"))
        run_to_end(p.start_message_dedup(file_stream(spark, landing, schemas.POST_MESSAGES, max_files=1),
                                         f"{out}/distinct", f"{out}/cp2"))
        run_to_end(p.start_hourly_counts(file_stream(spark, landing, schemas.POST_MESSAGES, max_files=1),
                                         f"{out}/hourly", f"{out}/cp3"))

    consume()
    consume()  # a restart with nothing new adds nothing
    batch = spark.createDataFrame(recs, schemas.POST_MESSAGES)
    consumed = spark.read.parquet(f"{out}/consumed")
    assert consumed.count() == batch.where("topic = 'reddit-stream'").count()
    assert consumed.select("partition", "offset").distinct().count() == consumed.count()
    times = {(r.partition, r.offset): r.date_created_utc for r in consumed.collect()}
    assert times[(0, 1)] == dt.datetime(2024, 1, 2, 3, 4, 5) and times[(1, 0)] is None
    distinct_rows = p.read_distinct_messages(spark, f"{out}/distinct").collect()
    distinct = {(r.partition, r.offset) for r in distinct_rows}
    assert len(distinct) == len(distinct_rows)
    first = {}
    for r in recs:
        if r["topic"] == "reddit-stream":
            k = r["value"]
            cand = (r["timestamp"], r["partition"], r["offset"])
            first[k] = min(first.get(k, cand), cand)
    assert distinct == {(c[1], c[2]) for c in first.values()}
    hourly = {(r.window_start, r.subreddit): (r.n_messages, r.n_posts)
              for r in p.read_hourly_counts(spark, f"{out}/hourly").collect()}
    ev = msg.event_time(batch).where("event_time IS NOT NULL AND subreddit IS NOT NULL")
    want = ev.groupBy(F.date_trunc("hour", "event_time").alias("h"), F.lower("subreddit").alias("s")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("d"))
    assert hourly == {(r.h, r.s): (r.n, r.d) for r in want.collect()}
    stop(None)


def test_state_store_choice_is_respected(spark):
    from marketflow.streaming import common

    key = common.STATE_STORE_CONF
    before = spark.conf.get(key, common.IN_MEMORY_STATE_STORE)
    try:
        spark.conf.set(key, common.IN_MEMORY_STATE_STORE)
        common.use_disk_backed_state(spark)
        assert spark.conf.get(key) == common.ROCKSDB_STATE_STORE
        custom = "org.example.MyStateStoreProvider"  # a made-up provider name for the test
        spark.conf.set(key, custom)
        common.use_disk_backed_state(spark)
        assert spark.conf.get(key) == custom
    finally:
        spark.conf.set(key, before)


def test_a_late_file_with_an_earlier_record_wins(spark, scratch):
    landing, out = f"{scratch}/in", f"{scratch}/out"
    for offset, minute in ((7, 30), (3, 10), (9, 50)):  # read in this order; the message is made up
        rec = message("reddit-stream", 0, offset, "same text", when=ts(2024, 1, 1) + dt.timedelta(minutes=minute))
        spark.createDataFrame([rec], schemas.POST_MESSAGES).write.mode("append").parquet(landing)
        run_to_end(p.start_message_dedup(file_stream(spark, landing, schemas.POST_MESSAGES), f"{out}/distinct", f"{out}/cp"))
    assert [r.offset for r in p.read_distinct_messages(spark, f"{out}/distinct").collect()] == [3]


def open_state_files(spark):
    pid = spark.sparkContext._jvm.java.lang.ProcessHandle.current().pid()
    links = (f"/proc/{pid}/fd/{fd}" for fd in os.listdir(f"/proc/{pid}/fd"))
    return {os.readlink(link) for link in links if os.path.lexists(link) and "StateStore" in os.readlink(link)}


@pytest.mark.parametrize("query", [
    stream_jobs.mention_counts_stream_hourly, stream_jobs.message_dedup_stream,
    stream_jobs.post_bursts_stream, stream_jobs.posts_stream_ingest,
])
def test_a_finished_stream_leaves_no_state_files_open(spark, scratch, query):
    # Each open store takes several file handles of its executor, for every shuffle partition.
    land(scratch, "post_messages", messages())
    land(scratch, "post_polls", [poll_row(1, 1, "a"), poll_row(1, 2, "b")])
    before = open_state_files(spark)
    assert query(spark, scratch).count() and not open_state_files(spark) - before


@pytest.mark.parametrize("query", [
    stream_jobs.live_price_change_stream, stream_jobs.post_messages_consume, stream_jobs.prices_stream_upsert, stream_jobs.mention_counts_stream_hourly, stream_jobs.message_dedup_stream,
    stream_jobs.post_bursts_stream, stream_jobs.posts_stream_ingest,
])
def test_a_table_may_be_a_folder_of_files(spark, scratch, query):
    # Posts, prices and ticks are made up for the test.
    tables = {
        "post_polls": [poll_row(1, 1, "a"), poll_row(1, 2, "b"), poll_row(2, 1, "a")],
        "post_messages": [*messages(), message("price-stream", 0, 9, '{"symbol": "AAA", "price": "11.0", "ts": "2024-01-05 10:00:00"}')],
        "bar_feed": [bar(1, "AAA", "2024-01-02"), bar(2, "BBB", "2024-01-02"), bar(3, "AAA", "2024-01-03")],
    }
    for name, rows in tables.items():
        land(f"{scratch}/files", name, rows)
        for i, part in enumerate((rows[:2], rows[2:])):
            land(f"{scratch}/folders/{name}.parquet", name, part, file_name=f"part-{i}.parquet")
    from_file, from_folder = (sorted(map(str, query(spark, f"{scratch}/{root}").collect())) for root in ("files", "folders"))
    assert from_file and from_folder == from_file
