"""Explicit schemas of the landed inputs and of the stored warehouse tables.

Inputs are always read with these schemas, never inferred, so a drifting file
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


BAR_FEED = _s(
    ("seq", LongType()),
    ("stock_id", StringType()),
    ("date", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", DoubleType()),
    ("source", StringType()),
    ("landed_at", TimestampType()),
)

POST_POLLS = _s(
    ("poll_id", LongType()),
    ("polled_at", TimestampType()),
    ("landed_at", TimestampType()),
    ("hot_rank", LongType()),
    ("id", StringType()),
    ("subreddit", StringType()),
    ("url", StringType()),
    ("title", StringType()),
    ("score", LongType()),
    ("num_comments", LongType()),
    ("ups", LongType()),
    ("created_utc", DoubleType()),
)

TICKER_UPDATES = _s(
    ("seq", LongType()),
    ("symbol", StringType()),
    ("company_name", StringType()),
    ("established", DateType()),
    ("sector", StringType()),
    ("industry", StringType()),
    ("exchange", StringType()),
    ("updated_at", TimestampType()),
)

UNIVERSE_PAGES = _s(
    ("page_id", LongType()),
    ("fetched_at", TimestampType()),
    ("url", StringType()),
    ("html", StringType()),
)

VENDOR_PAYLOADS = _s(
    ("payload_id", LongType()),
    ("symbol", StringType()),
    ("series", StringType()),
    ("interval", StringType()),
    ("requested_at", TimestampType()),
    ("payload", StringType()),
)

POST_MESSAGES = _s(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("key", BinaryType()),
    ("value", BinaryType()),
)

# bar_panels is wide and its measure columns depend on the download set, so it
# is read with its stored schema (see sources.tables.read_panels).

INPUTS = {
    "bar_feed": BAR_FEED,
    "post_polls": POST_POLLS,
    "ticker_updates": TICKER_UPDATES,
    "universe_pages": UNIVERSE_PAGES,
    "vendor_payloads": VENDOR_PAYLOADS,
    "post_messages": POST_MESSAGES,
}

# Stored tables.
PRICES = _s(
    ("stock_id", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
)
PRICE_COLUMNS = [f.name for f in PRICES.fields]
MEASURES = ["open", "high", "low", "close", "volume"]

TICKER_DIM = _s(
    ("symbol", StringType()),
    ("company_name", StringType()),
    ("established", DateType()),
    ("sector", StringType()),
    ("industry", StringType()),
    ("exchange", StringType()),
)
DIM_ATTRIBUTES = ["company_name", "established", "sector", "industry", "exchange"]

POSTS = _s(
    ("poll_id", LongType()),
    ("id", StringType()),
    ("subreddit", StringType()),
    ("url", StringType()),
    ("title", StringType()),
    ("score", LongType()),
    ("num_comments", LongType()),
    ("downvotes", LongType()),
    ("ups", LongType()),
    ("date_created_utc", TimestampType()),
)
POST_COLUMNS = [f.name for f in POSTS.fields]

# Field order of the raw poll log, as the poller writes it.
POST_LOG_COLUMNS = [
    "title",
    "url",
    "subreddit",
    "score",
    "num_comments",
    "ups",
    "id",
    "date_created_utc",
    "downvotes",
]

# Text fields of a published post message.
POST_MESSAGE_FIELDS = _s(
    ("id", StringType()),
    ("subreddit", StringType()),
    ("url", StringType()),
    ("title", StringType()),
    ("score", StringType()),
    ("num_comments", StringType()),
    ("ups", StringType()),
    ("downvotes", StringType()),
    ("date_created_utc", StringType()),
)

