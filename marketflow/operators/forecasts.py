"""Price forecasts tested on history, each with a model that only knows earlier days.

A linear model forecasts a bar's return from the returns before it.  Its
coefficients follow from sums over the training bars, and such sums can be added
up day by day: one pass gives every trading day its own model, fitted to all
bars of all symbols before that day, without ever fitting again from scratch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.operators.indicators import with_price

# Bar returns beyond this are data errors or splits: they count as this much.
LARGEST_RETURN = 0.2
# Weight of the model's wish for small coefficients, as a number of average training bars.
CAUTION = 100.0
FEATURES = ["drift", "last_return", "week_return"]


def return_features(bars: DataFrame) -> DataFrame:
    """Bars with an earlier one: its close, the return since it, and features from before this bar."""
    by_date = Window.partitionBy("stock_id").orderBy("date")
    change = F.ln(F.col("close") / F.lag("close").over(by_date))
    moved = with_price(bars).select(
        "stock_id", "date", "close", F.lag("close").over(by_date).alias("previous_close"),
        F.greatest(F.least(change, F.lit(LARGEST_RETURN)), F.lit(-LARGEST_RETURN)).alias("moved"),
    )
    return moved.withColumns({
        "drift": F.lit(0.01),
        "last_return": F.coalesce(F.lag("moved").over(by_date), F.lit(0.0)),
        "week_return": F.coalesce(F.avg("moved").over(by_date.rowsBetween(-5, -1)), F.lit(0.0)),
    }).where("previous_close IS NOT NULL")


def daily_models(examples: DataFrame) -> DataFrame:
    """``(date, weights)``: for every day the least-squares fit to the examples of all earlier days.

    Each day is one row of sums, so the running totals and the fits handle as
    many rows as there are trading days, whatever the number of symbols.
    """
    size = len(FEATURES)
    products = [F.col(a) * F.col(b) for a in FEATURES for b in [*FEATURES, "moved"]]
    days = examples.groupBy("date").agg(F.count(F.lit(1)).alias("n"), *(F.sum(p).alias(f"p{i}") for i, p in enumerate(products)))
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    sums = days.select("date", F.sum("n").over(earlier).alias("n"), F.array(*(F.sum(f"p{i}").over(earlier) for i in range(len(products)))).alias("sums"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            table = np.stack(batch["sums"]).astype(float).reshape(-1, size, size + 1)
            squares = table[:, :, :size]
            ridge = CAUTION / batch["n"].to_numpy(float)[:, None] * np.einsum("dii->di", squares) + 1e-9
            weights = np.linalg.solve(squares + ridge[:, :, None] * np.eye(size), table[:, :, size:])[:, :, 0]
            yield pd.DataFrame({"date": batch["date"], "weights": list(weights)})

    return sums.where("n > 0").mapInPandas(fit, "date date, weights array<double>")


def walk_forward(bars: DataFrame) -> DataFrame:
    """Every past close beside its forecast from earlier days and the close before it.

    Bars without a finite close above 0 are left out.  The first days, which
    have nothing to learn from, are forecast to stay as they were.
    """
    examples = return_features(bars)
    forecast = sum((F.col(name) * F.coalesce(F.col("weights")[i], F.lit(0.0)) for i, name in enumerate(FEATURES)), F.lit(0.0))
    bounded = F.greatest(F.least(forecast, F.lit(LARGEST_RETURN)), F.lit(-LARGEST_RETURN))
    return examples.join(daily_models(examples), "date", "left").select(
        "stock_id", "date", "close", "previous_close", (F.col("previous_close") * F.exp(bounded)).alias("forecast_close")
    )


def return_sequences(bars: DataFrame, length: int, train_end, validation_end) -> DataFrame:
    """The last ``length`` returns at every bar, with the next bar's return as target.

    Targets up to ``train_end`` are for training, those up to ``validation_end``
    for validation, later ones for tests.  Sequences are scaled by the mean and
    spread of all returns up to ``train_end``, so nothing later reaches a
    training row.  Bars without ``length`` returns or a next bar are left out.
    """
    by_date = Window.partitionBy("stock_id").orderBy("date")
    moves = with_price(bars).select("stock_id", "date", (F.col("close") / F.lag("close").over(by_date) - 1).alias("moved"))
    mean, spread = moves.where(F.col("date") <= F.lit(train_end)).agg(F.avg("moved"), F.stddev_pop("moved")).first()
    scaled = (F.col("moved") - mean) / spread if spread else F.col("moved")
    rows = moves.select(
        "stock_id",
        "date",
        F.collect_list(scaled).over(by_date.rowsBetween(1 - length, 0)).alias("sequence"),
        F.lead("date").over(by_date).alias("target_date"),
        F.lead("moved").over(by_date).alias("target"),
    ).where((F.size("sequence") == length) & F.col("target_date").isNotNull())
    split = F.when(F.col("target_date") <= F.lit(train_end), "train").when(F.col("target_date") <= F.lit(validation_end), "validation").otherwise("test")
    return rows.select("stock_id", "date", split.alias("split"), "sequence", "target_date", "target")
