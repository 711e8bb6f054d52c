"""Broker records of published posts: decoding, time normalisation and
dead-lettering.  The same functions serve batch reads of landed records and
streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketflow.functions.columns import is_json_object, post_time
from marketflow.schemas import POST_MESSAGE_FIELDS

POST_TOPIC = "reddit-stream"


def text_value(records: DataFrame) -> F.Column:
    """The record value as text, null when the bytes are not valid UTF-8."""
    return F.when(F.is_valid_utf8(F.col("value").cast("string")), F.col("value").cast("string"))


def decode(records: DataFrame, schema: StructType = POST_MESSAGE_FIELDS, topic: str = POST_TOPIC) -> DataFrame:
    """One row per record of ``topic`` with the value's fields as typed by ``schema``.

    A value that is not a JSON object gives all-null fields; the row is kept.
    """
    rows = records.where(F.col("topic") == topic)
    txt = text_value(rows)
    parsed = F.when(is_json_object(txt), F.from_json(txt, schema))
    return rows.select("partition", "offset", "timestamp", parsed.alias("_m")).select(
        "partition", "offset", "timestamp", *[F.col(f"_m.{f.name}").alias(f.name) for f in schema.fields]
    )


def consume_view(decoded: DataFrame, time_field: str = "date_created_utc") -> DataFrame:
    """Decoded post fields with the event time typed (``yyyy-M-d H:m:s`` or 'T' form)."""
    cols = [c for c in decoded.columns if c != "timestamp"]
    return decoded.select(
        *[post_time(time_field, allow_t=True, allow_digits=False).alias(c) if c == time_field else F.col(c) for c in cols]
    )


def normalized_times(records: DataFrame, topic: str = POST_TOPIC) -> DataFrame:
    """Raw and normalised creation time of every JSON-object record of ``topic``."""
    rows = records.where(F.col("topic") == topic)
    txt = text_value(rows)
    obj = rows.select("partition", "offset", txt.alias("_t")).where(is_json_object(F.col("_t")))
    raw = F.from_json("_t", "date_created_utc string")["date_created_utc"]
    norm = post_time(raw)
    return obj.select(
        "partition", "offset", raw.alias("raw"), norm.alias("normalized"), norm.isNotNull().alias("valid")
    )


def event_time(records: DataFrame, topic: str = POST_TOPIC) -> DataFrame:
    """Records of ``topic`` that are JSON objects, with subreddit, id and event time."""
    rows = records.where(F.col("topic") == topic)
    txt = text_value(rows)
    parsed = F.when(is_json_object(txt), F.from_json(txt, "id string, subreddit string, date_created_utc string"))
    return rows.select(
        "partition",
        "offset",
        "timestamp",
        parsed["id"].alias("id"),
        parsed["subreddit"].alias("subreddit"),
        post_time(parsed["date_created_utc"]).alias("event_time"),
    )


def dead_letters(records: DataFrame, topic: str = POST_TOPIC) -> DataFrame:
    """Records of ``topic`` whose value is not a usable post object, with the reason."""
    rows = records.where(F.col("topic") == topic)
    txt = text_value(rows)
    parsed = F.from_json(txt, "id string, date_created_utc string")
    reason = (
        F.when(~F.coalesce(is_json_object(txt), F.lit(False)), F.lit("not_json"))
        .when(F.coalesce(parsed["id"], F.lit("")) == "", F.lit("no_id"))
        .when(post_time(parsed["date_created_utc"]).isNull(), F.lit("bad_time"))
    )
    return rows.select("partition", "offset", reason.alias("reason")).where(F.col("reason").isNotNull())
