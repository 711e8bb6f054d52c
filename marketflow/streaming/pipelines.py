"""Streaming queries of the warehouse.

Each ``start_*`` function takes a streaming DataFrame and output folders,
starts a checkpointed query and returns it; trigger and checkpoint are the
caller's choice, so the same code runs continuously in production and with
``availableNow`` in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketflow.operators import messages as msg
from marketflow.operators import posts, ticks
from marketflow.plans import export, files, sinks
from marketflow.schemas import POST_MESSAGE_FIELDS
from marketflow.streaming.common import batch_folder, write_batch_once


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


# ---- posts ingest -------------------------------------------------------------------


def start_posts_ingest(polls: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Continuous posts ingest over landed whole-poll files.

    Each batch picks the tracked top ten per poll and writes the raw log, the
    time rejects and the posts rows, each to a folder of that batch written at
    most once.  Landed copies of a poll count once: ``out/ingested`` lists the
    places (poll_id, hot_rank) that earlier batches wrote, so a copy that lands
    in a later batch, or after a restart, adds nothing.
    """
    ingested = f"{out}/ingested"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if files.exists(spark, batch_folder(ingested, batch_id)):
            return
        kept = posts.hot_top(batch.drop("polled_at", "landed_at"))  # no output has the times of the poll
        if files.exists(spark, ingested):
            old = read_batches(spark, ingested, StructType.fromDDL("_poll bigint, _rank bigint"))
            same_place = F.col("poll_id").eqNullSafe(F.col("_poll")) & F.col("hot_rank").eqNullSafe(F.col("_rank"))
            kept = kept.join(old, same_place, "left_anti")
        kept = kept.persist()
        write_batch_once(posts.raw_log_lines(kept), f"{out}/raw_log", batch_id, "csv", **export.CSV_OPTIONS)
        obs = posts.observations(kept)
        write_batch_once(posts.time_rejects(obs), f"{out}/rejects", batch_id)
        write_batch_once(posts.posts_table(obs), f"{out}/posts", batch_id)
        # Last, so that a batch that broke off half-way does not take its own rows for old ones.
        places = kept.select(F.col("poll_id").alias("_poll"), F.col("hot_rank").alias("_rank"))
        write_batch_once(places, ingested, batch_id)
        kept.unpersist()

    writer = polls.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


# ---- broker messages ----------------------------------------------------------------------


def start_messages_consume(
    records: DataFrame,
    table: str,
    checkpoint: str,
    schema: StructType = POST_MESSAGE_FIELDS,
    topic: str = msg.POST_TOPIC,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Decode post messages of ``topic`` with ``schema`` and append each micro-batch to ``table``.

    The Parquet file sink records every committed batch in its own log, so
    a restart from the checkpoint never adds a batch twice.
    """
    rows = msg.consume_view(msg.decode(records, schema, topic))
    writer = rows.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), trigger).start()


def start_messages_jdbc(
    records: DataFrame,
    url: str,
    table: str,
    checkpoint: str,
    properties: dict | None = None,
    schema: StructType = POST_MESSAGE_FIELDS,
    topic: str = msg.POST_TOPIC,
    trigger: dict | None = None,
) -> StreamingQuery:
    """The same decode written to a database table per micro-batch.

    A database append is at-least-once: a batch replayed after a crash is
    written again unless the table's key rejects it.
    """
    rows = msg.consume_view(msg.decode(records, schema, topic))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.jdbc(url, table, mode="append", properties=properties or {})

    writer = rows.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


DEDUP_OUTPUT = "partition int, offset bigint, timestamp timestamp, value binary"
DEDUP_OUTPUT_COLUMNS = ["partition", "offset", "timestamp", "value"]


def start_message_dedup(
    records: DataFrame, table: str, checkpoint: str, topic: str = msg.POST_TOPIC, trigger: dict | None = None
) -> StreamingQuery:
    """Keep each distinct message value once: its earliest record by (timestamp, partition, offset).

    A batch is compared with the table that earlier batches wrote.  It adds a
    value only when it is new or when an earlier record of it arrived late;
    ``read_distinct_messages`` then takes the earliest.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        found = earliest_records(batch.where(F.col("topic") == topic))
        if files.exists(batch.sparkSession, table):
            stored = read_distinct_messages(batch.sparkSession, table).select(
                F.col("value").alias("_value"), F.struct("timestamp", "partition", "offset").alias("_stored")
            )
            is_news = F.col("_stored").isNull() | (F.struct("timestamp", "partition", "offset") < F.col("_stored"))
            found = found.join(stored, F.col("value").eqNullSafe(F.col("_value")), "left").where(is_news)
        write_batch_once(found.select(*DEDUP_OUTPUT_COLUMNS), table, batch_id)

    writer = records.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def earliest_records(rows: DataFrame) -> DataFrame:
    """The earliest record of each message value."""
    earliest = rows.groupBy("value").agg(F.min(F.struct("timestamp", "partition", "offset")).alias("_row"))
    return earliest.select("value", "_row.*").select(*DEDUP_OUTPUT_COLUMNS)


def read_distinct_messages(spark, table: str) -> DataFrame:
    """The earliest record of each message value that ``start_message_dedup`` wrote."""
    return earliest_records(read_batches(spark, table, StructType.fromDDL(DEDUP_OUTPUT)))


HOURLY_PARTS = "window struct<start: timestamp, end: timestamp>, subreddit string, id string, n_messages bigint"


def start_hourly_counts(
    records: DataFrame, table: str, checkpoint: str, topic: str = msg.POST_TOPIC, trigger: dict | None = None
) -> StreamingQuery:
    """Hourly event-time message counts of every post, for ``read_hourly_counts`` to add up.

    Each batch writes the counts of its own messages, so late records of any
    delay still count and the stream needs no state.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        ev = msg.event_time(batch, topic).where(F.col("event_time").isNotNull() & F.col("subreddit").isNotNull())
        counts = ev.groupBy(F.window("event_time", "1 hour"), F.lower("subreddit").alias("subreddit"), "id").agg(
            F.count(F.lit(1)).alias("n_messages")
        )
        write_batch_once(counts, table, batch_id)

    writer = records.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_hourly_counts(spark, table: str) -> DataFrame:
    """Messages and distinct posts per hour and community, over all batches so far."""
    parts = read_batches(spark, table, StructType.fromDDL(HOURLY_PARTS))
    current = parts.groupBy("window", "subreddit", "id").agg(F.sum("n_messages").alias("n_messages"))
    return current.groupBy("window", "subreddit").agg(
        F.sum("n_messages").alias("n_messages"), F.count("id").alias("n_posts")
    ).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "subreddit", "n_messages", "n_posts",
    )


BURST_PARTS = "window struct<start: timestamp, end: timestamp>, subreddit string, id string, n_messages bigint, first timestamp, last timestamp"


def start_post_bursts(
    records: DataFrame, table: str, checkpoint: str, gap_minutes: int = 60, topic: str = msg.POST_TOPIC, trigger: dict | None = None
) -> StreamingQuery:
    """What ``read_post_bursts`` needs to find bursts of posts with pauses of at most ``gap_minutes``.

    Messages of a community within a window of that length are always one
    burst, so a batch writes one row per window, community and post of its own
    messages.  Late messages of any delay still count, and the stream needs no
    state.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        ev = msg.event_time(batch, topic).where(F.col("event_time").isNotNull() & F.col("subreddit").isNotNull())
        counts = ev.groupBy(F.window("event_time", f"{gap_minutes} minutes"), F.lower("subreddit").alias("subreddit"), "id").agg(
            F.count(F.lit(1)).alias("n_messages"), F.min("event_time").alias("first"), F.max("event_time").alias("last")
        )
        write_batch_once(counts, table, batch_id)

    writer = records.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_post_bursts(spark, table: str, gap_minutes: int = 60) -> DataFrame:
    """The bursts of each community so far: a longer pause than ``gap_minutes`` ends one."""
    parts = read_batches(spark, table, StructType.fromDDL(BURST_PARTS)).groupBy("subreddit", "window", "id").agg(
        F.sum("n_messages").alias("n_messages"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    # One row per window: a community's group is bounded by the time span, not by its messages.
    windows = parts.groupBy("subreddit", "window").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_time = Window.partitionBy("subreddit").orderBy("first")
    opens = F.coalesce(F.col("first") > F.lag("last").over(by_time) + F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(True))
    bursts = windows.withColumn("opens", opens.cast("int")).select("subreddit", "window", F.sum("opens").over(by_time).alias("burst"))
    return parts.join(bursts, ["subreddit", "window"]).groupBy("subreddit", "burst").agg(
        F.min("first").alias("burst_start"), F.max("last").alias("burst_end"),
        F.sum("n_messages").alias("n_messages"), F.count_distinct("id").alias("n_posts"),
    ).drop("burst")


# ---- prices ---------------------------------------------------------------------------------


def start_prices_upsert(
    feed: DataFrame, prices_root: str, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Merge landed bar rows into the stored prices table batch by batch.

    The merge keeps the highest seq per (stock_id, date) and keeps the stored
    row on a tie, so a replayed batch changes nothing.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        valid, bad = sinks.validate_feed(batch)
        write_batch_once(bad, quarantine, batch_id)
        sinks.merge_prices(batch.sparkSession, valid, prices_root)

    writer = feed.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


TICK_CHANGES = "partition int, offset bigint, symbol string, tick_ts timestamp, price double, last_date date, last_close double, change double"


def start_price_changes(records: DataFrame, bars: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Compare live ticks with the stored closes of ``bars`` as they arrive.

    Each micro-batch writes its ticks to ``out/ticks`` and the records that are
    no ticks to ``out/quarantine``, both at most once.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        good, bad = ticks.read_ticks(batch)
        write_batch_once(bad, f"{out}/quarantine", batch_id)
        write_batch_once(ticks.price_changes(good, bars), f"{out}/ticks", batch_id)

    writer = records.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_price_changes(spark, out: str) -> DataFrame:
    """All ticks that ``start_price_changes`` has compared."""
    return read_batches(spark, f"{out}/ticks", StructType.fromDDL(TICK_CHANGES))


def read_batches(spark, root: str, schema: StructType, fmt: str = "parquet", **options) -> DataFrame:
    """All committed batch folders below ``root``."""
    return (
        spark.read.schema(schema)
        .format(fmt)
        .options(**options)
        .option("recursiveFileLookup", "true")
        .load(root)
    )


__all__ = [
    "start_posts_ingest",
    "start_messages_consume",
    "start_messages_jdbc",
    "start_message_dedup",
    "start_hourly_counts",
    "start_post_bursts",
    "start_price_changes",
    "start_prices_upsert",
    "read_batches",
]
