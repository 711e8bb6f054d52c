"""Streaming jobs over a folder of landed tables.

Each job streams one landed table file of ``root`` through its pipeline with
an ``availableNow`` trigger and a checkpoint in a fresh run folder, then
returns the stored result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType

from marketflow import schemas
from marketflow.operators.bars import current_bars
from marketflow.operators.indicators import with_finite_close
from marketflow.plans import sinks
from marketflow.session import run_dir, table_path
from marketflow.sources import tables
from marketflow.streaming import pipelines as p
from marketflow.streaming.common import file_stream, run_to_end

CONSUMED = StructType(
    [
        StructField("partition", schemas.POST_MESSAGES["partition"].dataType),
        StructField("offset", schemas.POST_MESSAGES["offset"].dataType),
        *[
            f if f.name != "date_created_utc" else StructField(f.name, TimestampType())
            for f in schemas.POST_MESSAGE_FIELDS.fields
        ],
    ]
)


def _landed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A stream of one landed table: a single file, or a folder of files.

    A streamed path has to be a folder unless it is a pattern, so the name is written as one.
    """
    return file_stream(spark, table_path(root, f"{{{table}}}"), schemas.INPUTS[table])


def posts_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "posts-stream")
    run_to_end(p.start_posts_ingest(_landed(spark, root, "post_polls"), out, f"{out}/_checkpoint"))
    return p.read_batches(spark, f"{out}/posts", schemas.POSTS)


def post_messages_consume(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "messages-consume")
    q = p.start_messages_consume(_landed(spark, root, "post_messages"), f"{out}/posts_stream", f"{out}/_checkpoint")
    run_to_end(q)
    return spark.read.schema(CONSUMED).parquet(f"{out}/posts_stream")


def prices_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "prices-stream")
    q = p.start_prices_upsert(_landed(spark, root, "bar_feed"), f"{out}/prices", f"{out}/quarantine", f"{out}/_checkpoint")
    run_to_end(q)
    return sinks.read_prices(spark, f"{out}/prices")


def message_dedup_stream(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "messages-dedup")
    q = p.start_message_dedup(_landed(spark, root, "post_messages"), f"{out}/distinct", f"{out}/_checkpoint")
    run_to_end(q)
    return p.read_distinct_messages(spark, f"{out}/distinct")


def mention_counts_stream_hourly(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "hourly-counts")
    q = p.start_hourly_counts(_landed(spark, root, "post_messages"), f"{out}/hourly", f"{out}/_checkpoint")
    run_to_end(q)
    return p.read_hourly_counts(spark, f"{out}/hourly")


def post_bursts_stream(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "post-bursts")
    run_to_end(p.start_post_bursts(_landed(spark, root, "post_messages"), f"{out}/parts", f"{out}/_checkpoint"))
    return p.read_post_bursts(spark, f"{out}/parts")


def live_price_change_stream(spark: SparkSession, root: str) -> DataFrame:
    """Load the bars once, then compare every tick of the broker stream with them."""
    out = run_dir(spark, "live-prices")
    bars = with_finite_close(current_bars(tables.bar_feed(spark, root))).select("stock_id", "date", "close")
    bars.write.parquet(f"{out}/closes")
    closes = spark.read.schema(bars.schema).parquet(f"{out}/closes")
    run_to_end(p.start_price_changes(_landed(spark, root, "post_messages"), closes, out, f"{out}/_checkpoint"))
    return p.read_price_changes(spark, out)
