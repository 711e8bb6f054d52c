"""Live price ticks from the broker, compared with the stored closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.columns import is_json_object
from marketflow.operators.indicators import with_finite_close
from marketflow.operators.messages import text_value

PRICE_TOPIC = "price-stream"
PRICE_TEXT = r"^[0-9]+([.][0-9]+)?\z"
TICK_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def read_ticks(records: DataFrame, topic: str = PRICE_TOPIC) -> tuple[DataFrame, DataFrame]:
    """Split the records of ``topic`` into ticks and records that are none.

    A tick is a JSON object with a text ``symbol`` that isn't blank, a ``price``
    above 0 in plain digits, as text or number, and a ``ts`` that names a real
    second in UTC.  The others keep their bytes for a later look.
    """
    text = text_value(records)
    parsed = records.where(F.col("topic") == topic).withColumn("_v", F.when(is_json_object(text), F.try_parse_json(text)))

    def part(name: str, kind: str = "string") -> F.Column:
        return F.try_variant_get("_v", f"$.{name}", kind)

    def kind(name: str) -> F.Column:
        return F.schema_of_variant(F.try_variant_get("_v", f"$.{name}", "variant"))

    # A number with an exponent is a DOUBLE; plain ones are exact.
    plain = F.when(kind("price") == "STRING", part("price").rlike(PRICE_TEXT)).otherwise(kind("price").rlike("^(BIGINT|DECIMAL)"))
    typed = parsed.select(
        *records.columns,
        F.when((kind("symbol") == "STRING") & part("symbol").rlike(r"\S"), F.upper(F.trim(part("symbol")))).alias("symbol"),
        F.when(part("ts").rlike(TICK_TIME_TEXT), F.try_to_timestamp(part("ts"), F.lit("yyyy-MM-dd HH:mm:ss"))).alias("tick_ts"),
        F.when(plain, part("price", "double")).alias("price"),
    )
    good = F.col("symbol").isNotNull() & F.col("tick_ts").isNotNull() & F.coalesce(F.col("price") > 0, F.lit(False))
    return typed.where(good).select("partition", "offset", "symbol", "tick_ts", "price"), typed.where(~good).select(*records.columns)


def last_closes(days: DataFrame, bars: DataFrame) -> DataFrame:
    """For every ``(symbol, day)`` the latest finite close before that day, with its date.

    Days and bars of a symbol are read in one ordered pass, in which a day
    comes before the bar of the same date; nothing is joined by range.
    """
    wanted = days.select("symbol", "day", F.lit(None).cast("struct<date: date, close: double>").alias("bar"))
    known = with_finite_close(bars).join(days.select(F.col("symbol").alias("stock_id")).distinct(), "stock_id", "left_semi")
    both = wanted.union(known.select("stock_id", "date", F.struct("date", "close")))
    so_far = Window.partitionBy("symbol").orderBy("day", F.col("bar").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("last", F.last("bar", ignorenulls=True).over(so_far)).where("bar IS NULL")
    return found.select("symbol", "day", F.col("last.date").alias("last_date"), F.col("last.close").alias("last_close"))


def price_changes(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Every tick with its symbol's last close before the tick's UTC day, and the change since.

    Closes are looked up once per symbol and day, so a busy symbol costs no more than a quiet one.
    """
    dated = ticks.withColumn("day", F.to_date("tick_ts"))
    joined = dated.join(last_closes(dated.select("symbol", "day").distinct(), bars), ["symbol", "day"], "left")
    change = F.when(F.col("last_close") != 0, F.col("price") / F.col("last_close") - 1)
    return joined.select("partition", "offset", "symbol", "tick_ts", "price", "last_date", "last_close", change.alias("change"))
