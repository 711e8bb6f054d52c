"""Property checks of the keyed merge with generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from marketflow.plans import store

KEYS = st.tuples(st.sampled_from(["AAA", "BBB", "CCC"]), st.integers(1, 4))
ROWS = st.lists(st.tuples(KEYS, st.integers(0, 30), st.one_of(st.none(), st.floats(0, 100, allow_nan=False))),
                min_size=1, max_size=25, unique_by=lambda r: r[1])


def frame(spark, rows):
    data = [(s, dt.date(2024, 1, d), seq, v) for (s, d), seq, v in rows]
    return spark.createDataFrame(data, "stock_id string, date date, seq bigint, close double")


def newest(rows):
    best = {}
    for (s, d), seq, v in rows:
        if (s, d) not in best or seq > best[(s, d)][0]:
            best[(s, d)] = (seq, v)
    return best


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(first=ROWS, second=ROWS)
def test_merge_keeps_newest_and_is_idempotent(spark, first, second):
    second = [r for r in second if r[1] not in {x[1] for x in first}]
    loads = [frame(spark, rows).withColumn(store.LOAD, F.lit(i)) for i, rows in enumerate((first, second, second))]
    merged = store.newest_rows(loads[0].union(loads[1]), ["stock_id", "date"], "seq")
    got = {(r.stock_id, r.date.day): (r.seq, r.close) for r in merged.collect()}
    assert got == newest(first + second)
    again = store.newest_rows(merged.unionByName(loads[2]), ["stock_id", "date"], "seq")
    assert {(r.stock_id, r.date.day): (r.seq, r.close) for r in again.collect()} == got


DAYS = st.sets(st.integers(0, 40), max_size=25)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(days=DAYS, lo=st.integers(-5, 45), span=st.integers(-3, 30))
def test_missing_and_observed_days_partition_the_calendar(spark, tmp_path_factory, days, lo, span):
    from marketflow.plans import jobs
    from tests.landing import bar, land

    folder = str(tmp_path_factory.mktemp("gaps"))
    base = dt.date(2024, 1, 1)
    land(folder, "bar_feed", [bar(i, "AAA", (base + dt.timedelta(d)).isoformat()) for i, d in enumerate(sorted(days))])
    start, end = base + dt.timedelta(lo), base + dt.timedelta(lo + span)
    missing = {r[0] for r in jobs.price_gap_audit(spark, folder, start, end).collect()}
    observed = {base + dt.timedelta(d) for d in days}
    calendar = {start + dt.timedelta(i) for i in range((end - start).days + 1)}
    assert missing.isdisjoint(observed)
    assert missing | (observed & calendar) == calendar
    s = jobs.calendar_gap_summary(spark, folder, start, end).first()
    assert (s.missing_days, s.calendar_days) == (len(missing), len(calendar))


PIECES = st.sampled_from(["AJWU", "ajwu", "$", "$$", ".", ".B", "TOVW", "TOVW.B", "X1", "é", "É", " ", ",", "-", "😀", "A", "B"])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(titles=st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=1, max_size=40))
def test_mentions_match_the_rule(spark, titles):
    from marketflow.operators import mentions as M
    from tests.test_posts_and_mentions import brute_mentions

    symbols = ["AJWU", "TOVW", "TOVW.B", "X1", "A", "B"]
    posts = spark.createDataFrame([(str(i), t) for i, t in enumerate(titles)], "id string, title string")
    syms = spark.createDataFrame([(s,) for s in symbols], "stock_id string")
    got = {}
    for r in M.mentions(posts, syms).collect():
        got.setdefault(r.id, {})[r.stock_id] = r.mentions
    for i, t in enumerate(titles):
        assert got.get(str(i), {}) == brute_mentions(t, symbols), t
