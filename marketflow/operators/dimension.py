"""Ticker dimension: newest record per symbol, change history, orphans, and
the star schema's stock dimension and price fact with stable keys.

Dimension keys are the symbol trimmed of surrounding spaces with its case
kept, so 'abcd' and 'ABCD' are different symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.columns import stable_key
from marketflow.schemas import DIM_ATTRIBUTES, PRICE_COLUMNS


def keyed_updates(updates: DataFrame) -> DataFrame:
    return updates.withColumn("symbol", F.trim("symbol"))


def current_dimension(updates: DataFrame) -> DataFrame:
    """Per symbol the record with the highest seq; a bare record erases attributes."""
    best = keyed_updates(updates).groupBy("symbol").agg(
        F.max_by(F.struct(*DIM_ATTRIBUTES), "seq").alias("a")
    )
    return best.select("symbol", *[F.col(f"a.{c}").alias(c) for c in DIM_ATTRIBUTES])


def dimension_symbols(updates: DataFrame) -> DataFrame:
    return keyed_updates(updates).select("symbol").distinct()


def lookup(dimension: DataFrame, symbol: str) -> DataFrame:
    """Exact, case-sensitive lookup: one row or none."""
    return dimension.where(F.col("symbol") == F.lit(symbol))


def with_company(bars: DataFrame, dimension: DataFrame) -> DataFrame:
    """Bars with the company name and sector of the dimension row whose symbol equals theirs exactly."""
    company = dimension.select(F.col("symbol").alias("stock_id"), "company_name", "sector")
    return bars.join(company, "stock_id", "left")


def history(updates: DataFrame) -> DataFrame:
    """One validity interval per attribute version of each symbol (type-2 history).

    A record opens a version when any attribute differs from the symbol's
    previous record, nulls counting as equal.  Both windows share one
    partitioning by symbol; a symbol's group is its handful of records.
    """
    u = keyed_updates(updates)
    w = Window.partitionBy("symbol").orderBy("seq")
    attrs = F.struct(*DIM_ATTRIBUTES)
    prev = F.lag(attrs).over(w)
    opened = u.withColumn("_attrs", attrs).withColumn("_prev", prev).where(
        F.col("_prev").isNull() | ~F.col("_attrs").eqNullSafe(F.col("_prev"))
    )
    wv = Window.partitionBy("symbol").orderBy("seq")
    nxt = F.lead("updated_at").over(wv)
    return opened.select(
        "symbol",
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        *DIM_ATTRIBUTES,
    )


def orphans(bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored symbols without a dimension record, and dimension symbols without bars."""
    stored = bars.select(F.col("stock_id").alias("symbol")).distinct()
    dims = dimension_symbols(updates)
    no_dim = stored.join(dims, "symbol", "left_anti").select(F.lit("no_dimension").alias("side"), "symbol")
    no_bars = dims.join(stored, "symbol", "left_anti").select(F.lit("no_bars").alias("side"), "symbol")
    return no_dim.unionByName(no_bars)


def dim_stocks(bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Stock dimension over stored and dimension symbols with stable keys."""
    dim = current_dimension(updates)
    symbols = bars.select(F.col("stock_id").alias("symbol")).union(dim.select("symbol")).distinct()
    j = symbols.join(dim, "symbol", "left")
    return j.select(
        stable_key("symbol").alias("stock_key"),
        "symbol",
        F.col("company_name").alias("name"),
        stable_key("sector").alias("sector_key"),
        stable_key("industry").alias("industry_key"),
    )


def fact_prices(bars_with_adj: DataFrame) -> DataFrame:
    """Price fact: current bars with stable stock and price keys and adjusted close."""
    date_text = F.date_format("date", "yyyy-MM-dd")
    return bars_with_adj.select(
        stable_key(F.col("stock_id"), date_text).alias("price_key"),
        stable_key("stock_id").alias("stock_key"),
        *PRICE_COLUMNS,
        F.col("adj_close").alias("adjusted_close"),
    )
