"""Jobs that write: loads into the stored tables, quarantines, exports and
logs.  Each takes ``(spark, root)`` with ``root`` the folder of landed tables,
writes below a fresh run folder in the shared folder, and returns the written
table read back, so what is returned is what a reader of the store sees.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketflow import schemas
from marketflow.functions.columns import bar_date
from marketflow.operators import analytics, bars, dimension, mentions, panels, posts, universe, vendor
from marketflow.operators import messages as msg
from marketflow.operators.ordinals import with_global_index, with_local_index
from marketflow.plans import backups, export, jobs, store
from marketflow.schemas import DIM_ATTRIBUTES, PRICE_COLUMNS
from marketflow.session import run_dir
from marketflow.sources import tables

PRICE_KEYS = ["stock_id", "date"]
# Loads of one month that reading merges at most.
MOST_LOADS = 20
RESTORE_INSTANT = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)

# Stored price rows: the bar columns plus the merge sequence and the month partition.
PRICES_STORED = StructType(
    [*schemas.PRICES.fields, StructField("seq", LongType(), True), StructField("month", StringType(), True)]
)


# The same with the source of each bar; null stands for the landed feed.
SOURCED_PRICES = StructType([*PRICES_STORED.fields, StructField("source", StringType(), True)])


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---- prices ----------------------------------------------------------------------


def validate_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed bar rows into typed valid rows and quarantined raw rows.

    Valid: the date text names a real day and the trimmed symbol is not empty.
    """
    typed = bars.normalize_feed(feed)
    ok = F.col("date").isNotNull() & F.coalesce(F.col("stock_id") != "", F.lit(False))
    valid = typed.where(ok).select("seq", *PRICE_COLUMNS)
    raw_ok = bar_date("date").isNotNull() & F.coalesce(F.trim("stock_id") != "", F.lit(False))
    reason = F.when(bar_date("date").isNull(), F.lit("invalid_date")).otherwise(F.lit("empty_symbol"))
    quarantine = feed.where(~raw_ok).withColumn("reason", reason)
    return valid, quarantine


def with_month(df: DataFrame) -> DataFrame:
    """Adds the storage partition of a price row (its calendar month)."""
    return df.withColumn("month", F.date_format("date", "yyyy-MM"))


def merge_prices(spark: SparkSession, valid: DataFrame, prices_root: str) -> None:
    """Merge typed bar rows into the stored prices table (newest seq wins).

    Months that have had ``MOST_LOADS`` loads are joined, so reads stay fast.
    """
    store.upsert(spark, with_month(valid), prices_root, PRICE_KEYS, "seq", partition_by="month")
    if store.most_loads(spark, prices_root) >= MOST_LOADS:
        compact_prices(spark, prices_root)


def compact_prices(spark: SparkSession, prices_root: str) -> None:
    """Join the loads of every month that has several."""
    store.compact(spark, prices_root, PRICE_KEYS, "seq", partition_by="month")


def read_prices(spark: SparkSession, prices_root: str, start=None, end=None) -> DataFrame:
    """Stored prices; with ``start``/``end`` (dates, end excluded) only the
    month partitions overlapping the range are read, and the date filter
    itself is pushed into the Parquet scan."""
    if start is None and end is None:
        return store.read(spark, prices_root, PRICES_STORED, keys=PRICE_KEYS, seq="seq").select(*PRICE_COLUMNS)
    lo = start.strftime("%Y-%m") if start is not None else None
    hi = (end - dt.timedelta(days=1)).strftime("%Y-%m") if end is not None else None

    def overlaps(month: str) -> bool:
        return (lo is None or month >= lo) and (hi is None or month <= hi)

    df = store.read(spark, prices_root, PRICES_STORED, overlaps, PRICE_KEYS, "seq").select(*PRICE_COLUMNS)
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("date") < F.lit(end))
    return df


def backfill_prices(spark: SparkSession, payloads: DataFrame, prices_root: str) -> None:
    """Repair the stored prices with the vendor's daily bars; readers see all repairs at once."""
    stored = store.read(spark, prices_root, SOURCED_PRICES, keys=PRICE_KEYS, seq="seq")
    repaired = vendor.backfilled(stored, vendor.daily_bars(payloads))
    store.replace(spark, with_month(repaired), prices_root, partition_by="month", keys=PRICE_KEYS)


def prices_vendor_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed feed, then fill its holes from the vendor's daily payloads."""
    prices = f"{run_dir(spark, 'vendor-backfill')}/prices"
    dated = bars.normalize_feed(tables.bar_feed(spark, root)).where("date IS NOT NULL")
    merge_prices(spark, dated.select("seq", *PRICE_COLUMNS), prices)
    backfill_prices(spark, tables.vendor_payloads(spark, root), prices)
    return store.read(spark, prices, SOURCED_PRICES, keys=PRICE_KEYS, seq="seq").select(*PRICE_COLUMNS, "source")


def seq_midpoint(df: DataFrame, seq: str = "seq") -> int | None:
    """An approximate median of the arrival sequence (one number to the driver)."""
    q = df.approxQuantile(seq, [0.5], 0.01)
    return int(q[0]) if q else None


def load_prices(spark: SparkSession, root: str, warehouse: str) -> None:
    """Validate the landed feed of ``root`` and merge it into ``warehouse``'s prices.

    Invalid rows land in ``warehouse/quarantine`` (one folder per load);
    valid rows are merged into ``warehouse/prices`` (newest ``seq`` wins).
    """
    valid, quarantine = validate_feed(tables.bar_feed(spark, root))
    quarantine.write.mode("errorifexists").parquet(f"{warehouse}/quarantine/{uuid.uuid4().hex}")
    merge_prices(spark, valid, f"{warehouse}/prices")


def prices_incremental_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Validate the landed feed and merge it into a fresh prices table."""
    out = run_dir(spark, "prices-upsert")
    valid, quarantine = validate_feed(tables.bar_feed(spark, root))
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    merge_prices(spark, valid, f"{out}/prices")
    return read_prices(spark, f"{out}/prices")


def refresh_warehouse(spark: SparkSession, root: str, warehouse: str) -> None:
    """Replace ``warehouse``'s prices with the latest wide download of ``root``.

    All new data is written before any table's manifest moves, the prices'
    last, so a failure leaves the old prices readable.  Refreshed rows have no
    arrival number, so any later load of the same key replaces them.  Incomplete requested
    symbols go to rejects, the ticker dimension is rewritten with one bare
    row per complete symbol, and the posts table is only created when
    missing, never changed.
    """
    latest = panels.latest_download(tables.read_panels(spark, root))
    # One download (its requested symbols times its days) feeds the rejects,
    # the prices and the dimension: reshaped once and kept for the three.
    long = panels.unpivot(latest).select(*PRICE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        panels.missing_symbols(latest).write.mode("errorifexists").parquet(
            f"{warehouse}/rejects/{uuid.uuid4().hex}"
        )
        unnumbered = F.lit(None).cast("bigint")
        complete = long.select(F.col("stock_id").alias("symbol"))
        names = universe.bare_dimension_rows(complete).withColumn("seq", unnumbered)
        publish = [
            store.prepare(spark, names, f"{warehouse}/ticker_dim", keys=["symbol"]),
            store.prepare(spark, with_month(long.withColumn("seq", unnumbered)), f"{warehouse}/prices", partition_by="month", keys=PRICE_KEYS),
        ]
        spark.createDataFrame([], schemas.POSTS).write.mode("ignore").parquet(f"{warehouse}/posts")
        for table in publish:
            table()
    finally:
        long.unpersist()


def warehouse_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The full refresh into a fresh warehouse folder, returning the new prices."""
    out = run_dir(spark, "full-refresh")
    refresh_warehouse(spark, root, out)
    return read_prices(spark, f"{out}/prices")


# ---- ticker dimension -------------------------------------------------------------


def merge_dimension(spark: SparkSession, updates: DataFrame, dim_root: str) -> None:
    keyed = dimension.keyed_updates(updates).select("symbol", *DIM_ATTRIBUTES, "seq")
    store.upsert(spark, keyed, dim_root, ["symbol"], "seq")


def read_dimension(spark: SparkSession, dim_root: str) -> DataFrame:
    """The stored ticker dimension."""
    return store.read(spark, dim_root, keys=["symbol"], seq="seq").select("symbol", *DIM_ATTRIBUTES)


def load_ticker_updates(spark: SparkSession, root: str, warehouse: str) -> None:
    """Merge the ticker change records of ``root`` into ``warehouse``'s dimension."""
    merge_dimension(spark, tables.ticker_updates(spark, root), f"{warehouse}/ticker_dim")


def ticker_dim_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge change records into a fresh dimension in arrival order, as the prices load does."""
    out = run_dir(spark, "ticker-dim")
    updates = tables.ticker_updates(spark, root)
    mid = seq_midpoint(updates)
    if mid is not None:
        merge_dimension(spark, updates.where(F.col("seq") <= mid), f"{out}/ticker_dim")
    merge_dimension(spark, updates, f"{out}/ticker_dim")
    return read_dimension(spark, f"{out}/ticker_dim")


# ---- both tables ------------------------------------------------------------------


def read_prices_with_company(spark: SparkSession, warehouse: str) -> DataFrame:
    """All stored prices of ``warehouse`` with their company's name and sector."""
    return dimension.with_company(read_prices(spark, f"{warehouse}/prices"), read_dimension(spark, f"{warehouse}/ticker_dim"))


def warehouse_refresh_then_load(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a fresh warehouse from the latest wide download, then merge landed bars and ticker changes into it."""
    out = run_dir(spark, "refresh-then-load")
    refresh_warehouse(spark, root, out)
    load_prices(spark, root, out)
    load_ticker_updates(spark, root, out)
    return read_prices_with_company(spark, out)


def back_up_warehouse(spark: SparkSession, root: str, backup: str) -> None:
    """Back up what the prices and the ticker dimension are made of, to the new folder ``backup``."""
    backups.back_up(tables.bar_feed(spark, root), "landed_at", f"{backup}/prices")
    backups.back_up(tables.ticker_updates(spark, root), "updated_at", f"{backup}/ticker_dim")


def restore_warehouse(spark: SparkSession, backup: str, instant: dt.datetime, warehouse: str) -> None:
    """Build both tables as they stood at ``instant`` in the new folder ``warehouse``.

    Both backups are checked before anything is written.
    """
    landed = backups.changes_until(spark, f"{backup}/prices", "landed_at", instant)
    updates = backups.changes_until(spark, f"{backup}/ticker_dim", "updated_at", instant)
    merge_prices(spark, validate_feed(landed)[0], f"{warehouse}/prices")
    merge_dimension(spark, updates, f"{warehouse}/ticker_dim")


def warehouse_restore_at(spark: SparkSession, root: str, instant: dt.datetime = RESTORE_INSTANT) -> DataFrame:
    """Back up both tables and read them as they stood at ``instant``."""
    out = run_dir(spark, "restore")
    back_up_warehouse(spark, root, f"{out}/backup")
    restore_warehouse(spark, f"{out}/backup", instant, f"{out}/restored")
    return read_prices_with_company(spark, f"{out}/restored")


# ---- vendor loads -------------------------------------------------------------------


def vendor_daily_load(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "vendor-daily")
    payloads = tables.vendor_payloads(spark, root)
    vendor.rejects(vendor.parse_payloads(payloads, "daily")).write.parquet(f"{out}/rejects")
    return _write(vendor.daily_bars(payloads), f"{out}/daily_bars")


def vendor_intraday_load(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "vendor-intraday")
    payloads = tables.vendor_payloads(spark, root)
    vendor.rejects(vendor.parse_payloads(payloads, "intraday", "5min")).write.parquet(f"{out}/rejects")
    return _write(vendor.intraday_bars(payloads), f"{out}/intraday_bars")


# ---- universe -------------------------------------------------------------------------


def universe_refresh(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "universe")
    u = universe.universe(tables.universe_pages(spark, root)).orderBy("pos")
    store.replace(spark, u, f"{out}/universe")
    return store.read(spark, f"{out}/universe")


# ---- exports ------------------------------------------------------------------------------


def prices_csv_export(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "prices-csv")
    numbered = with_global_index(jobs.current(spark, root), ["stock_id", "date"], "row_id")
    cols = ["row_id", *PRICE_COLUMNS]
    export.write_csv(numbered.select(*cols).orderBy("date", "stock_id"), f"{out}/prices_csv")
    return export.read_csv(spark, f"{out}/prices_csv", export.PRICES_CSV)


def per_symbol_csv_export(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "per-symbol-csv")
    numbered = with_global_index(jobs.current(spark, root), ["date", "stock_id"], "index")
    export.write_per_symbol(numbered.select("index", *PRICE_COLUMNS), f"{out}/tickets")
    return export.read_per_symbol(spark, f"{out}/tickets")


def symbol_csv_export(spark: SparkSession, root: str, ticker: str | None = None) -> DataFrame:
    out = run_dir(spark, "symbol-csv")
    t = jobs.first_symbol(spark, root) if ticker is None else ticker
    one = bars.by_symbol(jobs.current(spark, root), t)
    numbered = with_local_index(one, ["stock_id"], ["date"], "row_id").select("row_id", *PRICE_COLUMNS)
    export.write_single_csv(numbered.orderBy("date"), f"{out}/ticker")
    return export.read_csv(spark, f"{out}/ticker", export.PRICES_CSV)


# ---- posts ------------------------------------------------------------------------------------


def ingest_polls(spark: SparkSession, polls: DataFrame, out: str) -> None:
    """One ingest of landed polls: raw log, rejects, and an append to the posts table.

    The kept top-ten rows feed all three writes, so they are computed once
    and kept, spilling to disk, until the writes are done.
    """
    kept = posts.hot_top(polls).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        export.append_csv(posts.raw_log_lines(kept), f"{out}/raw_log")
        obs = posts.observations(kept)
        posts.time_rejects(obs).write.mode("append").parquet(f"{out}/rejects")
        posts.posts_table(obs).write.mode("append").parquet(f"{out}/posts")
    finally:
        kept.unpersist()


def posts_poll_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "posts-ingest")
    ingest_polls(spark, tables.post_polls(spark, root), out)
    return spark.read.schema(schemas.POSTS).parquet(f"{out}/posts")


LOG_SCHEMA = StructType([StructField(c, StringType(), True) for c in schemas.POST_LOG_COLUMNS])


def posts_raw_csv_log(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "posts-log")
    kept = posts.hot_top(tables.post_polls(spark, root))
    export.append_csv(posts.raw_log_lines(kept), f"{out}/raw_log")
    return export.read_csv(spark, f"{out}/raw_log", LOG_SCHEMA)


def publish_to_kafka(msgs: DataFrame, servers: str) -> None:
    """Send keyless messages (``topic``, ``value``) to a broker (needs the Kafka connector)."""
    msgs.select("topic", F.col("value").cast("binary").alias("value")).write.format("kafka").option(
        "kafka.bootstrap.servers", servers
    ).save()


def posts_publish_json(spark: SparkSession, root: str) -> DataFrame:
    """Publish every post observation as a keyless JSON message.

    Messages are written once as keyless records with the observation's
    keys; the text folder per topic (one JSON object per line, the file form
    of a topic) is then produced from those written records, so the
    messages are neither computed twice nor held in memory.
    """
    out = run_dir(spark, "posts-publish")
    obs = posts.posts_table(posts.observations(posts.hot_top(tables.post_polls(spark, root))))
    record = posts.publish_messages(obs).select(
        "poll_id", "id", "topic", F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
    )
    record.write.mode("errorifexists").partitionBy("topic").parquet(f"{out}/topics")
    back = spark.read.parquet(f"{out}/topics")
    back.select("topic", F.col("value").cast("string").alias("value")).write.mode("errorifexists").partitionBy(
        "topic"
    ).text(f"{out}/topic_text")
    return back.select("poll_id", "id", "topic", F.col("value").cast("string").alias("value"))


# ---- quarantines ---------------------------------------------------------------------------


def bar_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "bar-quality")
    return _write(analytics.quality_issues(jobs.current(spark, root)), f"{out}/quarantine")


def post_messages_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "dead-letters")
    return _write(msg.dead_letters(tables.post_messages(spark, root)), f"{out}/dead_letters")


def price_gap_audit(spark: SparkSession, root: str, start=jobs.AUDIT_START, end=jobs.AUDIT_END) -> DataFrame:
    """Missing calendar days of the audit range, with the summary and latest-20 report written."""
    out = run_dir(spark, "gap-audit")
    missing = _write(jobs.price_gap_audit(spark, root, start, end), f"{out}/missing_dates")
    jobs.calendar_gap_summary(spark, root, start, end).write.parquet(f"{out}/summary")
    missing.orderBy(F.col("missing_dates").desc()).limit(20).orderBy("missing_dates").write.parquet(
        f"{out}/latest_missing"
    )
    return missing.orderBy("missing_dates")


def fact_news_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the news fact: articles by the stored symbols that their headlines name."""
    found = mentions.news(tables.post_polls(spark, root), mentions.symbol_set(tables.bar_feed(spark, root)))
    return _write(found, f"{run_dir(spark, 'fact-news')}/fact_news")
