"""Hot-listing polls: selection of the tracked top ten, cleaning into post
observations, and per-post, per-community and per-poll reports.

Skew: one pinned post sits at rank 1 of every poll (about a tenth of all
rows), so anything grouped by post id aggregates with map-side partial
aggregation instead of a window that would gather the pinned post's rows into
one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.columns import epoch_seconds, strip_ascii_apostrophes
from marketflow.schemas import POST_COLUMNS, POST_LOG_COLUMNS

# The five tracked communities, compared in lower case.
TRACKED_COMMUNITIES = ["trading", "stockmarket", "investing", "stocks", "wallstreetbets"]


def hot_top(polls: DataFrame, k: int = 10, communities: list[str] = TRACKED_COMMUNITIES) -> DataFrame:
    """Per poll, the k smallest-rank rows of the tracked communities.

    Landed copies (rows equal in poll_id and hot_rank) count once.  Rows are
    shuffled once, by poll: copies are collapsed and ranked there in one
    sorted pass, which can spill if a poll landed very often.
    """
    tracked = polls.where(F.lower("subreddit").isin(communities)).repartition("poll_id").dropDuplicates(["poll_id", "hot_rank"])
    w = Window.partitionBy("poll_id").orderBy("hot_rank")
    return tracked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def observations(kept: DataFrame) -> DataFrame:
    """Cleaned, typed post observations of kept rows (with ``_valid_time``).

    The title loses its ASCII apostrophes, downvotes = ups - score, and the
    creation time is the epoch truncated to a UTC second.
    """
    ts = epoch_seconds("created_utc")
    return kept.select(
        "poll_id",
        "hot_rank",
        "id",
        "subreddit",
        "url",
        strip_ascii_apostrophes("title").alias("title"),
        "score",
        "num_comments",
        (F.col("ups") - F.col("score")).alias("downvotes"),
        "ups",
        ts.alias("date_created_utc"),
        "created_utc",
    ).withColumn("_valid_time", F.col("date_created_utc").isNotNull())


def posts_table(obs: DataFrame) -> DataFrame:
    """Observations that pass the creation-time check, in the posts table's columns."""
    return obs.where("_valid_time").select(*POST_COLUMNS)


def time_rejects(obs: DataFrame) -> DataFrame:
    """Observations rejected for an invalid creation time."""
    return obs.where(~F.col("_valid_time")).select(
        "poll_id", "hot_rank", "id", "created_utc", F.lit("invalid_created_utc").alias("reason")
    )


def raw_log_lines(kept: DataFrame) -> DataFrame:
    """Kept rows before cleaning, as the all-text fields of the raw poll log."""
    ts = epoch_seconds("created_utc")
    return kept.select(
        F.col("title"),
        F.col("url"),
        F.col("subreddit"),
        F.col("score").cast("string").alias("score"),
        F.col("num_comments").cast("string").alias("num_comments"),
        F.col("ups").cast("string").alias("ups"),
        F.col("id"),
        F.coalesce(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit("")).alias("date_created_utc"),
        (F.col("ups") - F.col("score")).cast("string").alias("downvotes"),
    ).select(*POST_LOG_COLUMNS)


def title_like(posts: DataFrame, ticker: str) -> DataFrame:
    """Rows whose lower-cased title contains the lower-cased ticker as a LIKE pattern.

    '%' and '_' in the ticker keep their pattern meaning; '\\' is matched
    literally.  There is no word boundary.
    """
    pattern = "%" + ticker.lower().replace("\\", "\\\\") + "%"
    return posts.where(F.lower("title").like(pattern))


def _latest_struct() -> Column:
    return F.struct(
        F.col("polled_at"),
        F.col("poll_id"),
        (-F.col("hot_rank")).alias("neg_rank"),
        F.col("subreddit"),
        F.col("url"),
        F.col("title"),
        F.col("score"),
        F.col("num_comments"),
        F.col("ups"),
        F.col("created_utc"),
        F.col("hot_rank"),
    )


def without_outdated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop rows whose post was polled later in the same batch."""
    for batch in batches:
        seen = batch.select(["id", "polled_at"]).to_pandas()
        latest = seen.groupby("id", dropna=False)["polled_at"].transform("max")
        yield batch.filter(pa.array(~(seen["polled_at"] < latest)))


def latest_observation(polls: DataFrame) -> DataFrame:
    """Per post id the row with the greatest polled_at (then poll_id, then smallest rank).

    ``max`` over a struct whose leading fields are the ordering is an
    ordinary aggregate with a map-side partial step, so the pinned post is
    reduced to one row per task before the exchange.  That step sorts all rows
    of its task.  A post stays listed for many polls, so most rows are outdated
    within their batch and are dropped before the sort.
    """
    rows = polls.drop("landed_at")
    agg = rows.mapInArrow(without_outdated, rows.schema).groupBy("id").agg(F.max(_latest_struct()).alias("s"))
    return agg.select(
        "id",
        F.col("s.subreddit").alias("subreddit"),
        F.col("s.url").alias("url"),
        F.col("s.title").alias("title"),
        F.col("s.score").alias("score"),
        F.col("s.num_comments").alias("num_comments"),
        F.col("s.ups").alias("ups"),
        F.col("s.polled_at").alias("last_polled_at"),
        epoch_seconds("s.created_utc").alias("created"),
        F.col("s.created_utc").alias("created_utc"),
        F.col("s.poll_id").alias("poll_id"),
    )


def lifecycle(polls: DataFrame) -> DataFrame:
    """First and last sighting, polls, best rank and peak score of each post.

    Two plain aggregation levels, per (post, poll) and then per post, in
    place of two distinct counts (which Spark would run by doubling every
    row).  Both levels combine map-side, so even the pinned post reaches
    the final step as one row per task.
    """
    per_poll = polls.groupBy("id", "poll_id").agg(
        F.min("polled_at").alias("first"),
        F.max("polled_at").alias("last"),
        F.min("hot_rank").alias("rank"),
        F.max("score").alias("score"),
    )
    return per_poll.groupBy("id").agg(
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.count(F.lit(1)).alias("n_polls"),
        F.min("rank").alias("best_rank"),
        F.max("score").alias("peak_score"),
        F.count_if(F.col("rank") <= 10).alias("top10_polls"),
    )


def community_daily_activity(polls: DataFrame) -> DataFrame:
    """Polls, distinct posts and top score per community and UTC day."""
    return polls.groupBy(
        F.lower("subreddit").alias("subreddit"), F.to_date("polled_at").alias("day")
    ).agg(
        F.count_distinct("poll_id").alias("n_polls"),
        F.count_distinct("id").alias("n_posts"),
        F.max("score").alias("max_score"),
    )


def approx_distinct_posts_daily(polls: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct-post estimate per community and UTC day from an HLL sketch.

    Each group keeps a fixed-size, mergeable sketch (2^lg_k buckets, about
    0.8% standard error at lg_k = 14) instead of the exact set of ids; small
    groups stay in the sketch's exact list mode, so their counts are exact.
    """
    sketch = F.hll_sketch_agg("id", lg_k)
    return polls.groupBy(
        F.lower("subreddit").alias("subreddit"), F.to_date("polled_at").alias("day")
    ).agg(F.hll_sketch_estimate(sketch).alias("approx_posts"))


def poll_landing_lag(polls: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per UTC day of polling: polls, polls landed late, and the worst lag in seconds."""
    per_poll = polls.groupBy("poll_id").agg(
        F.min("polled_at").alias("polled_at"), F.min("landed_at").alias("landed")
    )
    lag = F.unix_micros("landed") - F.unix_micros("polled_at")
    secs = F.floor(lag / F.lit(1_000_000)).cast("bigint")
    secs = F.when(lag >= 0, secs).otherwise(-F.floor(-lag / F.lit(1_000_000)).cast("bigint"))
    return per_poll.groupBy(F.to_date("polled_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.count_if(lag > late_seconds * 1_000_000).alias("late_polls"),
        F.max(secs).alias("max_lag_seconds"),
    )


def publish_messages(posts: DataFrame, topic: str = "reddit-stream") -> DataFrame:
    """One keyless JSON message per observation, nulls written as null."""
    body = F.struct(
        "id",
        "subreddit",
        "url",
        "title",
        "score",
        "num_comments",
        "downvotes",
        "ups",
        F.date_format("date_created_utc", "yyyy-MM-dd HH:mm:ss").alias("date_created_utc"),
    )
    return posts.select(
        "poll_id",
        "id",
        F.lit(topic).alias("topic"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
    )
