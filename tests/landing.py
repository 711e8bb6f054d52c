"""Build small landed tables for tests: one Parquet file per table, like the real landing."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc

ARROW_SCHEMAS = {
    "bar_feed": pa.schema(
        [
            ("seq", pa.int64()),
            ("stock_id", pa.string()),
            ("date", pa.string()),
            ("open", pa.float64()),
            ("high", pa.float64()),
            ("low", pa.float64()),
            ("close", pa.float64()),
            ("adj_close", pa.float64()),
            ("volume", pa.float64()),
            ("source", pa.string()),
            ("landed_at", pa.timestamp("us", tz="UTC")),
        ]
    ),
    "post_polls": pa.schema(
        [
            ("poll_id", pa.int64()),
            ("polled_at", pa.timestamp("us", tz="UTC")),
            ("landed_at", pa.timestamp("us", tz="UTC")),
            ("hot_rank", pa.int64()),
            ("id", pa.string()),
            ("subreddit", pa.string()),
            ("url", pa.string()),
            ("title", pa.string()),
            ("score", pa.int64()),
            ("num_comments", pa.int64()),
            ("ups", pa.int64()),
            ("created_utc", pa.float64()),
        ]
    ),
    "ticker_updates": pa.schema(
        [
            ("seq", pa.int64()),
            ("symbol", pa.string()),
            ("company_name", pa.string()),
            ("established", pa.date32()),
            ("sector", pa.string()),
            ("industry", pa.string()),
            ("exchange", pa.string()),
            ("updated_at", pa.timestamp("us", tz="UTC")),
        ]
    ),
    "universe_pages": pa.schema(
        [
            ("page_id", pa.int64()),
            ("fetched_at", pa.timestamp("us", tz="UTC")),
            ("url", pa.string()),
            ("html", pa.string()),
        ]
    ),
    "vendor_payloads": pa.schema(
        [
            ("payload_id", pa.int64()),
            ("symbol", pa.string()),
            ("series", pa.string()),
            ("interval", pa.string()),
            ("requested_at", pa.timestamp("us", tz="UTC")),
            ("payload", pa.string()),
        ]
    ),
    "post_messages": pa.schema(
        [
            ("topic", pa.string()),
            ("partition", pa.int32()),
            ("offset", pa.int64()),
            ("timestamp", pa.timestamp("us", tz="UTC")),
            ("key", pa.binary()),
            ("value", pa.binary()),
        ]
    ),
}


def land(folder: str, name: str, rows: list[dict], file_name: str | None = None, schema=None) -> str:
    """Write ``rows`` as ``folder/<name>.parquet`` (or ``file_name``) and return the folder."""
    os.makedirs(folder, exist_ok=True)
    schema = schema or ARROW_SCHEMAS[name]
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
    table = pa.table(cols, schema=schema)
    pq.write_table(table, os.path.join(folder, file_name or f"{name}.parquet"))
    return folder


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def bar(seq, stock_id, date, close=10.0, volume=100.0, **kw) -> dict:
    row = {
        "seq": seq,
        "stock_id": stock_id,
        "date": date,
        "open": kw.get("open", close),
        "high": kw.get("high", close),
        "low": kw.get("low", close),
        "close": close,
        "adj_close": kw.get("adj_close", close),
        "volume": volume,
        "source": kw.get("source", "daily"),
        "landed_at": kw.get("landed_at", ts(2024, 1, 2, 21)),
    }
    return row
