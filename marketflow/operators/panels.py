"""Wide vendor downloads: one row per download and day, one column per
(field, symbol).  Every row is taken apart into one row per symbol with its five
measures, and joined with the positions of the symbols in the download's
request.  Which symbols are complete
is a property of the schema, so it is decided once on the driver from the
column names, never from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.columns import nan_to_null, truncate_to_long

FIELDS = ["open", "high", "low", "close", "volume"]
FIELD_LABELS = {"open": "Open", "high": "High", "low": "Low", "close": "Close", "volume": "Volume"}


def column_key(symbol_col):
    """Column-name spelling of a symbol: lower case, each dot as an underscore."""
    return F.translate(F.lower(symbol_col), ".", "_")


def symbol_fields(columns: list[str]) -> dict[str, set[str]]:
    """For each symbol key in the column names, which of the five fields exist."""
    out: dict[str, set[str]] = {}
    for c in columns:
        if "__" not in c:
            continue
        field, key = c.split("__", 1)
        field = field.lower()
        if field in FIELDS:
            out.setdefault(key, set()).add(field)
    return out


def requested_symbols(panels: DataFrame) -> DataFrame:
    """Rows with the download's requested list: split on commas, trimmed,
    empties and repeats dropped (first occurrence kept)."""
    parts = F.transform(F.split("requested", ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return panels.withColumn("_req", F.array_distinct(F.filter(parts, lambda x: x != "")))


def unpivot(panels: DataFrame) -> DataFrame:
    """Long bars of every download: one row per panel row and complete requested symbol.

    Rows whose measures are all null are kept; ``pos`` is the symbol's
    0-based position in the de-duplicated request.
    """
    fields = symbol_fields(panels.columns)
    complete = sorted(k for k, f in fields.items() if set(FIELDS) <= f)
    columns = {c.lower(): c for c in panels.columns}
    measures = [
        F.struct(F.lit(key).alias("key"), *[nan_to_null(F.col(f"`{columns[f + '__' + key]}`")).alias(f) for f in FIELDS])
        for key in complete
    ]
    nothing = F.array().cast("array<struct<key:string,open:double,high:double,low:double,close:double,volume:double>>")
    request = F.md5("requested").alias("request")
    each = panels.select(
        "download_id", "downloaded_at", "date", request, F.explode(F.array(*measures) if measures else nothing).alias("bar")
    ).select("download_id", "downloaded_at", "date", "request", "bar.*")
    wanted = (
        requested_symbols(panels.select("requested").distinct())
        .select(request, F.posexplode("_req").alias("pos", "stock_id"))
        .withColumn("key", column_key(F.col("stock_id")))
    )
    return each.join(wanted, ["request", "key"]).select(
        "download_id",
        F.col("pos").cast("bigint").alias("pos"),
        "stock_id",
        "date",
        "open",
        "high",
        "low",
        "close",
        truncate_to_long(F.col("volume")).alias("volume"),
        "downloaded_at",
    )


def missing_symbols(panels: DataFrame) -> DataFrame:
    """One row per panel row and incomplete requested symbol, naming the absent fields."""
    fields = symbol_fields(panels.columns)
    partial = {
        k: ",".join(FIELD_LABELS[f] for f in FIELDS if f not in have)
        for k, have in fields.items()
        if not set(FIELDS) <= have
    }
    complete = sorted(k for k, f in fields.items() if set(FIELDS) <= f)
    every = ",".join(FIELD_LABELS[f] for f in FIELDS)
    req = requested_symbols(panels).select("download_id", "date", F.explode("_req").alias("symbol"))
    key = column_key(F.col("symbol"))
    known = F.create_map(*[x for k, v in sorted(partial.items()) for x in (F.lit(k), F.lit(v))]) if partial else None
    missing = F.coalesce(F.element_at(known, key), F.lit(every)) if known is not None else F.lit(every)
    return req.where(~key.isin(complete) if complete else F.lit(True)).select(
        "download_id", "date", "symbol", missing.alias("missing")
    )


def latest_download(panels: DataFrame) -> DataFrame:
    """Rows of the latest download (greatest downloaded_at, then download_id).

    Its id is found first, so that the scan can skip the files of all others.
    """
    latest = panels.agg(F.max(F.struct("downloaded_at", "download_id")).alias("latest")).first()["latest"]
    return panels.where(F.col("download_id") == F.lit(latest["download_id"] if latest else None))
