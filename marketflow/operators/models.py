"""Signals built on the bars and the mentions: lexicon sentiment of mentions,
a next-day price forecast that fills the prediction fact, and a classifier of
next-day direction.

All features are per-symbol windows over the current bars (one exchange,
groups bounded by trading days) and equi-joins with per-(symbol, day) mention
counts; training uses Spark MLlib, which fits on the distributed rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.columns import stable_key
from marketflow.operators.bars import with_returns
from marketflow.session import cut_lineage

# Words that read as bullish (+1) or bearish (-1) in post titles.
BULLISH_WORDS = ["moon", "buy", "bull", "rally", "calls", "long", "squeeze", "beat", "buyback", "up", "breakout"]
BEARISH_WORDS = ["bear", "crash", "puts", "short", "sell", "miss", "cut", "dip", "loss", "bag", "down", "broke"]

FORECAST_MODEL = "drift20-v1"
CLASSIFIER_MODEL = "logit-direction-v1"


def lexicon(spark) -> DataFrame:
    rows = [(w, 1) for w in BULLISH_WORDS] + [(w, -1) for w in BEARISH_WORDS]
    return spark.createDataFrame(rows, "word string, weight int")


def post_sentiment(posts: DataFrame) -> DataFrame:
    """Per post: bullish and bearish word hits and a score in [-1, 1].

    Titles are cut into lower-case letter runs and joined to the small
    lexicon (a constant list, so it is broadcast).
    """
    words = posts.select("id", F.explode(F.split(F.lower("title"), r"[^\p{L}]+")).alias("word"))
    hits = words.join(F.broadcast(lexicon(posts.sparkSession)), "word")
    agg = hits.groupBy("id").agg(
        F.count_if(F.col("weight") > 0).alias("bullish"), F.count_if(F.col("weight") < 0).alias("bearish")
    )
    return agg.select(
        "id",
        "bullish",
        "bearish",
        ((F.col("bullish") - F.col("bearish")) / (F.col("bullish") + F.col("bearish"))).alias("score"),
    )


def mention_sentiment(mention_days: DataFrame, latest_posts: DataFrame) -> DataFrame:
    """Sentiment of mentioning posts per (stock_id, day of post creation).

    A post without lexicon words scores 0.  ``avg_score`` is the mean post
    score; ``net_words`` the bullish minus bearish hits over all posts.
    """
    s = post_sentiment(latest_posts)
    j = mention_days.join(s, "id", "left")
    return j.groupBy("stock_id", "day").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("mentions").cast("bigint").alias("n_mentions"),
        F.coalesce(F.sum("bullish"), F.lit(0)).cast("bigint").alias("bullish_words"),
        F.coalesce(F.sum("bearish"), F.lit(0)).cast("bigint").alias("bearish_words"),
        F.avg(F.coalesce("score", F.lit(0.0))).alias("avg_score"),
    ).withColumn("net_words", F.col("bullish_words") - F.col("bearish_words"))


def _next_weekday(d):
    dow = F.dayofweek(d)  # 1 = Sunday, 7 = Saturday
    return F.when(dow == 6, F.date_add(d, 3)).when(dow == 7, F.date_add(d, 2)).otherwise(F.date_add(d, 1))


def next_day_forecast(bars: DataFrame, as_of_ts, n: int = 20) -> DataFrame:
    """A next-day OHLC forecast for every current bar, as of that bar.

    The close follows the trailing mean log return of the last ``n`` bars;
    the open follows the mean overnight gap; high and low keep the mean
    relative distance of high and low from the close.  Confidence falls with
    the trailing return volatility, and with every bar that the window lacks.
    A bar without a positive close continues from the last one; only bars
    before a symbol's first positive close get no forecast.
    """
    w = Window.partitionBy("stock_id").orderBy("date")
    trail = w.rowsBetween(-(n - 1), Window.currentRow)
    r = with_returns(bars)
    logret = F.when(F.col("daily_return") > -1, F.log1p("daily_return"))
    gap = F.when(F.col("prev_close") > 0, F.col("open") / F.col("prev_close") - 1)
    up = F.when(F.col("close") > 0, F.col("high") / F.col("close") - 1)
    down = F.when(F.col("close") > 0, 1 - F.col("low") / F.col("close"))
    feats = r.select(
        "stock_id",
        "date",
        F.last(F.when(F.col("close") > 0, F.col("close")), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("close"),
        F.count(logret).over(trail).alias("_n"),
        F.avg(logret).over(trail).alias("drift"),
        F.stddev_samp(logret).over(trail).alias("vol"),
        F.avg(gap).over(trail).alias("gap"),
        F.avg(up).over(trail).alias("up"),
        F.avg(down).over(trail).alias("down"),
    ).where(F.col("close").isNotNull())
    pclose = F.col("close") * F.exp(F.coalesce("drift", F.lit(0.0)))
    filled = (F.least("_n", F.lit(n - 1)) + 1) / n
    pred_date = _next_weekday(F.col("date"))
    return feats.select(
        stable_key(F.col("stock_id"), F.date_format(pred_date, "yyyy-MM-dd"), F.lit(FORECAST_MODEL)).alias("prediction_id"),
        stable_key("stock_id").alias("stock_key"),
        "stock_id",
        F.col("date").alias("as_of_date"),
        pred_date.alias("prediction_date"),
        (F.col("close") * (1 + F.coalesce("gap", F.lit(0.0)))).alias("predicted_open"),
        (pclose * (1 + F.coalesce("up", F.lit(0.0)))).alias("predicted_high"),
        (pclose * (1 - F.coalesce("down", F.lit(0.0)))).alias("predicted_low"),
        pclose.alias("predicted_close"),
        F.lit(as_of_ts).cast("timestamp").alias("prediction_timestamp"),
        F.lit(FORECAST_MODEL).alias("model_version"),
        (filled / (1 + 100 * F.coalesce("vol", F.lit(0.0)))).alias("confidence_level"),
    )


FEATURES = ["ret_1", "ret_5", "sma_gap", "vol_20", "range_1", "mentions_1", "mentions_5"]


def direction_features(bars: DataFrame, mention_counts: DataFrame) -> DataFrame:
    """Per current bar: trailing return features, mention counts and the next-day label.

    Mentions on a day without a bar, such as a weekend, count for the symbol's
    next bar.  A feature that a bar lacks is 0, so every bar is kept.
    """
    w = Window.partitionBy("stock_id").orderBy("date")
    r = with_returns(bars)
    m = mention_counts.select("stock_id", F.col("day").alias("date"), F.col("n_posts").alias("_m"))
    days = r.withColumn("_bar", F.lit(True)).join(m, ["stock_id", "date"], "full")
    so_far = F.sum(F.coalesce("_m", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    j = days.withColumn("_so_far", so_far).where("_bar").withColumn(
        "_m", (F.col("_so_far") - F.lag("_so_far", 1, 0).over(w)).cast("double")
    )
    sma = F.avg("close").over(w.rowsBetween(-19, 0))
    feats = j.select(
        "stock_id",
        "date",
        F.col("daily_return").alias("ret_1"),
        F.sum("daily_return").over(w.rowsBetween(-4, 0)).alias("ret_5"),
        (F.col("close") / sma - 1).alias("sma_gap"),
        F.stddev_samp("daily_return").over(w.rowsBetween(-19, 0)).alias("vol_20"),
        F.when(F.col("close") > 0, (F.col("high") - F.col("low")) / F.col("close")).alias("range_1"),
        F.col("_m").alias("mentions_1"),
        F.sum("_m").over(w.rowsBetween(-4, 0)).alias("mentions_5"),
        F.lead("daily_return").over(w).alias("_next"),
    )
    label = F.when(F.col("_next").isNotNull(), (F.col("_next") > 0).cast("double"))
    return feats.withColumn("label", label).drop("_next").na.fill(0.0, subset=FEATURES)


def direction_classifier(features: DataFrame, split_date) -> DataFrame:
    """Fit logistic regression on bars before ``split_date``; score every bar.

    Without up days and down days to learn from, an up day is as likely as the
    labels so far say, or even odds when there are none.

    Output per bar: the probability of an up day, the 0/1 call, the actual
    label (null for the newest bar) and which side of the split it lies on.
    """
    # Features feed the scaler fit, every optimizer pass and the scoring:
    # computed once and kept in the shared folder.
    features = cut_lineage(features)
    train = features.where((F.col("date") < F.lit(split_date).cast("date")) & F.col("label").isNotNull())
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01),
        ]
    )
    lowest, highest = train.agg(F.min("label"), F.max("label")).first()
    if lowest == highest:
        up = F.lit(0.5 if lowest is None else lowest)
        scored = features
    else:
        up = vector_to_array("probability")[1]
        scored = pipe.fit(train).transform(features)
    out = scored.select(
        "stock_id",
        "date",
        up.alias("prob_up"),
        (up > 0.5).cast("int").alias("predicted_up"),
        F.col("label").cast("int").alias("actual_up"),
        F.when(F.col("date") < F.lit(split_date).cast("date"), F.lit("train")).otherwise(F.lit("test")).alias("split"),
        F.lit(CLASSIFIER_MODEL).alias("model_version"),
    )
    return out
