"""Restoring the warehouse to a past instant, and prices around days of much discussion."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from marketflow.operators import event_study
from marketflow.plans import backups, sinks
from tests.compare import multiset
from tests.landing import bar, land, ts


def ticker(seq, symbol, name, updated_at):
    return {"seq": seq, "symbol": symbol, "company_name": name, "sector": "Tech", "updated_at": updated_at}


@pytest.fixture()
def landed(scratch):
    """Made-up bars: one corrected later, one that arrives late with a low number, and one without a time."""
    bars = [
        bar(1, "AAA", "2023-12-29", 10.0, landed_at=ts(2023, 12, 29, 21)),
        bar(2, "BBB", "2023-12-29", 5.0, landed_at=ts(2024, 2, 1)),
        bar(3, "AAA", "2023-12-29", 11.0, landed_at=ts(2024, 1, 15)),
        bar(4, "AAA", "no day", 11.0, landed_at=ts(2024, 1, 15)),
        bar(5, "AAA", "2023-12-29", 12.0, landed_at=ts(2024, 1, 15, 0, 0, 1)),
    ] + [bar(6, "CCC", "2023-12-29", 1.0) | {"landed_at": None}]
    names = [ticker(1, "AAA", "Old", ts(2023, 1, 1)), ticker(2, " AAA ", "New", ts(2024, 1, 20)), ticker(3, "BBB", None, ts(2024, 1, 20))]
    return land(land(scratch, "bar_feed", bars), "ticker_updates", names)


def closes(df):
    return sorted((r.stock_id, r.close, r.company_name) for r in df.collect())


def test_restores_every_instant(spark, landed):
    at = lambda *when: closes(sinks.warehouse_restore_at(spark, landed, ts(*when)))
    assert at(2023, 12, 1) == []
    assert at(2023, 12, 31) == [("AAA", 10.0, "Old")]
    assert at(2024, 1, 15) == [("AAA", 11.0, "Old")]
    assert at(2030, 1, 1) == [("AAA", 12.0, "New"), ("BBB", 5.0, None)]


def files_below(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_damage_is_found_and_nothing_else_changes(spark, landed):
    backup, current = f"{landed}/backup", f"{landed}/current"
    sinks.load_prices(spark, landed, current)
    sinks.load_ticker_updates(spark, landed, current)
    sinks.back_up_warehouse(spark, landed, backup)
    before = files_below(backup) | files_below(current)
    sinks.restore_warehouse(spark, backup, ts(2024, 1, 15), f"{landed}/restored")
    assert files_below(backup) | files_below(current) == before

    # Deliberate damage: a file of January loses a row.
    january = [f for f in files_below(f"{backup}/prices/changes/_arrived=202401") if f.endswith(".parquet") and "/." not in f]
    table = pq.read_table(january[0], partitioning=None)
    pq.write_table(table.slice(1), january[0], use_deprecated_int96_timestamps=True)
    os.remove(os.path.join(os.path.dirname(january[0]), f".{os.path.basename(january[0])}.crc"))
    spark.catalog.clearCache()
    with pytest.raises(backups.DamagedBackup, match="months 202401"):
        sinks.restore_warehouse(spark, backup, ts(2024, 1, 31), f"{landed}/damaged")
    assert not os.path.exists(f"{landed}/damaged")
    sinks.restore_warehouse(spark, backup, ts(2023, 12, 31), f"{landed}/earlier")  # needs no damaged month
    assert closes(sinks.read_prices_with_company(spark, f"{landed}/earlier")) == [("AAA", 10.0, "Old")]


def test_loading_again_after_a_refresh_changes_nothing(spark, sf0001, scratch):
    sinks.refresh_warehouse(spark, sf0001, scratch)
    seen = []
    for _ in range(2):
        sinks.load_prices(spark, sf0001, scratch)
        sinks.load_ticker_updates(spark, sf0001, scratch)
        seen.append(multiset(tuple(r) for r in sinks.read_prices_with_company(spark, scratch).collect()))
    assert seen[0] == seen[1]


def test_spikes_stand_out_from_the_days_before(spark):
    day = lambda n: dt.date(2024, 3, 1) + dt.timedelta(n)
    counts = [("A", day(0), 2), ("A", day(1), 3), ("A", day(30), 3), ("A", day(31), 3), ("A", day(61), 4), ("B", day(0), 3)]
    found = event_study.mention_spikes(spark.createDataFrame(counts, "stock_id string, day date, n_posts bigint"))
    # Day 1: 3 > 2.2; day 30: 3 > 2.5; day 31: 3 > 2.6; day 61: 4 > 2.3.
    assert {(r.stock_id, r.day) for r in found.collect()} == {("A", day(n)) for n in (1, 30, 31, 61)} | {("B", day(0))}


def test_bars_around_events(spark):
    day = lambda n: dt.date(2024, 3, 1) + dt.timedelta(n)
    excess = [("A", day(n), None if n == 0 else n / 100) for n in (0, 3, 4, 5)] + [("B", day(9), 0.5)]
    events = [("A", day(1)), ("A", day(3)), ("A", day(6)), ("B", day(9)), ("C", day(0))]
    found = event_study.around_events(
        spark.createDataFrame(events, "stock_id string, day date"),
        spark.createDataFrame(excess, "stock_id string, date date, excess double"),
        reach=2,
    )
    rows = {r.bar_offset: (r.n_spikes, r.avg_excess) for r in found.collect()}
    assert rows == {-2: (0, None), -1: (0, None), 0: (3, pytest.approx(0.56 / 3)), 1: (2, pytest.approx(0.04)), 2: (2, pytest.approx(0.05))}
    nothing = event_study.around_events(spark.createDataFrame([], "stock_id string, day date"), spark.createDataFrame(excess, "stock_id string, date date, excess double"))
    assert [(r.bar_offset, r.n_spikes, r.avg_excess) for r in nothing.collect()] == [(k, 0, None) for k in range(-5, 6)]
