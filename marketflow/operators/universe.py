"""Symbol universe from fetched index-constituent pages.

The first ``<table>`` of each page is laid out by Python's own HTML parser, page
by page: nested tables and cells that span rows or columns can't be told apart
by regular expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.columns import vendor_spelling
from marketflow.functions.html_tables import column
from marketflow.operators.ordinals import with_global_index

# Constituents that the listing drops, compared in their raw dotted spelling.
EXCLUDED_SYMBOLS = ["GEV", "SOLV", "VLTO", "BF.B", "BRK.B"]

_HAS_TABLE = r"(?i)<table[\s>]"


def pages_with_table(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("html").rlike(_HAS_TABLE))


def latest_page(pages: DataFrame) -> DataFrame:
    """The latest page that holds a table (ties: greatest page_id).

    A single-row take-ordered step: each task keeps its best page only.
    """
    return pages_with_table(pages).orderBy(F.col("fetched_at").desc(), F.col("page_id").desc()).limit(1)


def page_symbols(pages: DataFrame) -> DataFrame:
    """Every data row's Symbol cell of each page's first table.

    Columns: page_id, fetched_at, row_pos (0-based data row), symbol.
    Empty values and repeats are kept.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["symbols"] = [column(html, "Symbol") for html in batch.pop("html")]
            yield batch

    listed = pages_with_table(pages).select("page_id", "fetched_at", "html").mapInPandas(
        read, "page_id bigint, fetched_at timestamp, symbols array<string>"
    )
    rows = listed.select("page_id", "fetched_at", F.posexplode("symbols").alias("row_pos", "symbol"))
    return rows.withColumn("row_pos", F.col("row_pos").cast("bigint"))


def exclude(symbols: DataFrame, deny: list[str] = EXCLUDED_SYMBOLS) -> DataFrame:
    """Drop denied and empty symbols; order and repeats are kept."""
    return symbols.where(~F.col("symbol").isin(deny) & (F.col("symbol") != ""))


def universe(pages: DataFrame, deny: list[str] = EXCLUDED_SYMBOLS) -> DataFrame:
    """Ordered universe of the latest page: ``pos`` (0-based among kept values), ``symbol``."""
    listed = exclude(page_symbols(latest_page(pages)), deny)
    w = Window.partitionBy("page_id").orderBy("row_pos")
    return listed.select((F.row_number().over(w) - 1).cast("bigint").alias("pos"), "symbol")


def unfiltered_universe(pages: DataFrame) -> DataFrame:
    """The latest page's list with nothing dropped, plus its vendor spelling."""
    listed = page_symbols(latest_page(pages))
    return listed.select(F.col("row_pos").alias("pos"), "symbol", vendor_spelling("symbol").alias("vendor_symbol"))


def bare_dimension_rows(symbols: DataFrame) -> DataFrame:
    """One ticker-dimension row per distinct symbol, every attribute null."""
    return symbols.select("symbol").distinct().select(
        "symbol",
        F.lit(None).cast("string").alias("company_name"),
        F.lit(None).cast("date").alias("established"),
        F.lit(None).cast("string").alias("sector"),
        F.lit(None).cast("string").alias("industry"),
        F.lit(None).cast("string").alias("exchange"),
    )


def fallback(stored: DataFrame, fresh: DataFrame, minimum: int = 497) -> DataFrame:
    """Stored symbols when at least ``minimum`` are stored, else the fresh list; never a mix.

    The decision needs one number, the stored count, which is the only value
    brought to the driver.
    """
    if stored.count() >= minimum:
        return stored.select(
            F.lit("stored").alias("source"), F.lit(None).cast("bigint").alias("pos"), F.col("stock_id").alias("symbol")
        )
    return fresh.select(F.lit("fresh").alias("source"), F.col("pos").cast("bigint"), "symbol")


def changes(pages: DataFrame, deny: list[str] = EXCLUDED_SYMBOLS) -> DataFrame:
    """Symbols added to or removed from the list between consecutive snapshots."""
    lists = exclude(page_symbols(pages), deny).select("page_id", "fetched_at", "symbol").distinct()
    # Snapshots are numbered in (fetched_at, page_id) order with distributed
    # row numbers, and each page meets its predecessor by an equi-join on the
    # number, so no task ever holds every snapshot.
    numbered = with_global_index(
        pages_with_table(pages).select("page_id", "fetched_at"), ["fetched_at", "page_id"], "_n"
    )
    prev_pages = numbered.select(F.col("page_id").alias("prev_page"), (F.col("_n") + 1).alias("_n"))
    seq = numbered.join(prev_pages, "_n").select("page_id", "fetched_at", "prev_page")
    cur = lists.join(seq.select("page_id", "prev_page"), "page_id")
    prev = lists.select(F.col("page_id").alias("prev_page"), F.col("symbol").alias("prev_symbol"))
    added = cur.join(
        prev, (cur.prev_page == prev.prev_page) & (cur.symbol == prev.prev_symbol), "left_anti"
    ).select("page_id", "fetched_at", F.lit("added").alias("change"), "symbol")
    prev_lists = lists.select(F.col("page_id").alias("prev_page"), "symbol").join(
        seq.select("page_id", "fetched_at", "prev_page"), "prev_page"
    )
    cur_lists = lists.select(F.col("page_id").alias("cur_page"), F.col("symbol").alias("cur_symbol"))
    removed = prev_lists.join(
        cur_lists,
        (prev_lists.page_id == cur_lists.cur_page) & (prev_lists.symbol == cur_lists.cur_symbol),
        "left_anti",
    ).select("page_id", "fetched_at", F.lit("removed").alias("change"), "symbol")
    return added.unionByName(removed)
