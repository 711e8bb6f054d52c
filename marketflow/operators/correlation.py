"""Pairwise Pearson correlation of daily returns over common days.

Symbols are numbered and cut into blocks of ``block`` symbols.  The returns of a
symbol are packed into one row, which is sent to the block pairs its symbol takes
part in (a replicated join for a blocked matrix product), and each block pair is one group: at most
2 x ``block`` symbols times the trading days of the calendar, whatever the
table size.  Inside a group the six masked sums of every symbol pair
(common days, sums, sums of squares and cross products) are dense matrix
products, so pairs are never materialised as rows before they are final.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.operators.ordinals import with_global_index

OUTPUT_SCHEMA = "symbol_a string, symbol_b string, n_common bigint, correlation double"


def _block_pair(min_common: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        bi = int(pdf["bi"].iloc[0])
        bj = int(pdf["bj"].iloc[0])
        side_a = pdf[pdf["blk"] == bi]
        side_b = pdf[pdf["blk"] == bj]
        days = np.unique(np.concatenate(pdf["d"].to_list()))

        def dense(side):
            x = np.zeros((len(days), len(side)))
            m = np.zeros((len(days), len(side)))
            for c, (d, ret) in enumerate(zip(side["d"], side["ret"])):
                r = np.searchsorted(days, d)
                x[r, c] = ret
                m[r, c] = 1.0
            return side["stock_id"].to_numpy(), x, m

        na, xa, ma = dense(side_a)
        nb, xb, mb = dense(side_b)
        n = ma.T @ mb
        sx = xa.T @ mb
        sy = ma.T @ xb
        sxx = (xa * xa).T @ mb
        syy = ma.T @ (xb * xb)
        sxy = xa.T @ xb
        with np.errstate(divide="ignore", invalid="ignore"):
            varx = sxx - sx * sx / n
            vary = syy - sy * sy / n
            cov = sxy - sx * sy / n
            corr = cov / np.sqrt(varx * vary)
        ia, ib = np.nonzero(n >= min_common)
        names_a, names_b = na[ia], nb[ib]
        keep = names_a < names_b
        vx, vy = varx[ia, ib], vary[ia, ib]
        tiny = 1e-12
        keep &= (vx > tiny * np.maximum(sxx[ia, ib], tiny)) & (vy > tiny * np.maximum(syy[ia, ib], tiny))
        return pd.DataFrame(
            {
                "symbol_a": names_a[keep],
                "symbol_b": names_b[keep],
                "n_common": n[ia, ib][keep].astype("int64"),
                "correlation": np.clip(corr[ia, ib][keep], -1.0, 1.0),
            }
        )

    return run


def pairwise(returns: DataFrame, min_common: int = 60, block: int = 256) -> DataFrame:
    """Correlation of every symbol pair a < b with at least ``min_common`` common days."""
    r = returns.where(F.col("daily_return").isNotNull()).select(
        "stock_id", F.datediff("date", F.lit("1970-01-01")).alias("d"), F.col("daily_return").alias("ret")
    )
    names = with_global_index(r.select("stock_id").distinct(), ["stock_id"], "sym_idx")
    n_symbols = names.count()
    n_blocks = max(1, -(-n_symbols // block))
    blocks = names.select("stock_id", (F.col("sym_idx") / block).cast("int").alias("blk"))
    # One row per symbol, as long as its trading days.
    packed = r.groupBy("stock_id").agg(F.collect_list(F.struct("d", "ret")).alias("days"))
    tagged = packed.select("stock_id", "days.d", "days.ret").join(blocks, "stock_id")
    other = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("other")
    fanned = tagged.select("*", other).select(
        "stock_id", "d", "ret", "blk",
        F.least("blk", "other").alias("bi"),
        F.greatest("blk", "other").alias("bj"),
    )
    return fanned.groupBy("bi", "bj").applyInPandas(_block_pair(min_common), OUTPUT_SCHEMA)
