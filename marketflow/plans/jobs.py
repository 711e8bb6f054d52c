"""Batch jobs over a folder of landed tables.

Each job takes ``(spark, root)``, where ``root`` holds the landed Parquet
tables, and returns a DataFrame.  Jobs that write (exports, upserts, the full
refresh, the posts ingest) write below a fresh run folder inside the shared
folder named by ``spark.checkpoint.dir`` and return what they wrote, read
back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.columns import epoch_seconds
from marketflow.operators import (
    analytics,
    bars,
    correlation,
    dimension,
    event_study,
    forecasts,
    indicators,
    mentions,
    models,
    panels,
    posts,
    sketches,
    tones,
    universe,
    vendor,
)
from marketflow.operators import messages as msg
from marketflow.operators.ordinals import with_global_index, with_local_index
from marketflow.schemas import PRICE_COLUMNS
from marketflow.sources import tables

# Audit range of the stored price calendar, both ends included.
AUDIT_START = _dt.date(2022, 1, 1)
AUDIT_END = _dt.date(2024, 12, 31)

# Full history window of the bar scan: [start, end).
SCAN_START = _dt.date(2014, 1, 1)
SCAN_END = _dt.date(2025, 1, 1)


def current(spark: SparkSession, root: str, extra=()) -> DataFrame:
    return bars.current_bars(tables.bar_feed(spark, root), extra)


def dated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row that is stored under some day, earlier versions included.

    Enough for questions about symbols and days, which need no newest version.
    """
    return bars.normalize_feed(tables.bar_feed(spark, root)).where("date IS NOT NULL")


def first_symbol(spark: SparkSession, root: str) -> str:
    """A ticker that is stored, for jobs that demonstrate a one-ticker read.

    The smallest stored symbol: one value taken from a global min aggregate.
    """
    row = dated_rows(spark, root).agg(F.min("stock_id")).first()
    return row[0] if row and row[0] else ""


# ---- plain reads of the current bars ---------------------------------------


def bars_range_scan(spark, root, symbols=None, start=SCAN_START, end=SCAN_END) -> DataFrame:
    """Bars of ``symbols`` (default: every landed symbol) in [start, end).

    The default list is the distinct landed symbols, a partial aggregate
    over the feed; symbols whose rows all lack a valid date add no bars.
    Landed date text sorts by day, so the range is also a plain comparison that
    the Parquet scan can skip row groups by.
    """
    feed = tables.bar_feed(spark, root)
    wanted = mentions.symbol_set(feed) if symbols is None else symbols
    in_range = feed.where((F.col("date") >= str(start)[:10]) & (F.col("date") < str(end)[:10]))
    return bars.range_scan(bars.current_bars(in_range), wanted, start, end)


def prices_by_symbol(spark, root, ticker=None) -> DataFrame:
    t = first_symbol(spark, root).lower() if ticker is None else ticker
    return bars.by_symbol(current(spark, root), t)


def candlestick_series(spark, root, ticker=None) -> DataFrame:
    t = first_symbol(spark, root) if ticker is None else ticker
    return bars.candlestick(current(spark, root), t)


def stored_symbols(spark, root) -> DataFrame:
    return bars.stored_symbols(dated_rows(spark, root))


def prices_count(spark, root) -> DataFrame:
    return bars.count_bars(current(spark, root))


def distinct_dates(spark, root) -> DataFrame:
    return bars.distinct_dates(dated_rows(spark, root))


def latest_top20(spark, root) -> DataFrame:
    return bars.latest_top20(current(spark, root))


def bars_preview(spark, root) -> DataFrame:
    return bars.preview(current(spark, root))


def prices_sorted_by_date(spark, root) -> DataFrame:
    return bars.sorted_by_date(current(spark, root))


def prices_as_text(spark, root) -> DataFrame:
    return bars.as_text(current(spark, root))


def parse_dates(spark, root) -> DataFrame:
    return bars.parse_dates(tables.bar_feed(spark, root))


def prices_ordinals(spark, root) -> DataFrame:
    b = current(spark, root).select("stock_id", "date")
    g = with_global_index(b, ["date", "stock_id"], "global_index")
    return with_local_index(g, ["stock_id"], ["date"], "local_index").select(
        "stock_id", "date", "global_index", "local_index"
    )


def prices_union_all(spark, root) -> DataFrame:
    feed = current(spark, root).withColumn("source", F.lit("feed"))
    vend = vendor.all_daily_entries(tables.vendor_payloads(spark, root)).withColumn("source", F.lit("vendor"))
    cols = ["source", *PRICE_COLUMNS]
    return feed.select(*cols).unionByName(vend.select(*cols), allowMissingColumns=True)


# ---- analytics ---------------------------------------------------------------


def daily_returns(spark, root) -> DataFrame:
    return analytics.daily_returns(current(spark, root))


def moving_averages(spark, root) -> DataFrame:
    return analytics.moving_averages(current(spark, root))


def rolling_volatility(spark, root) -> DataFrame:
    return analytics.rolling_volatility(current(spark, root))


def fifty_two_week_range(spark, root) -> DataFrame:
    return analytics.fifty_two_week_range(current(spark, root))


def forward_filled_closes(spark, root) -> DataFrame:
    return analytics.forward_filled_closes(current(spark, root))


def top_movers_daily(spark, root) -> DataFrame:
    return analytics.top_movers_daily(current(spark, root))


def sector_daily_returns(spark, root) -> DataFrame:
    dim = dimension.current_dimension(tables.ticker_updates(spark, root))
    return analytics.sector_daily_returns(current(spark, root), dim)


def symbol_gap_audit(spark, root) -> DataFrame:
    return analytics.symbol_gap_audit(current(spark, root))


def stale_symbols(spark, root, min_days_behind: int = 5) -> DataFrame:
    return analytics.stale_symbols(current(spark, root), min_days_behind)


def monthly_ohlcv_rollup(spark, root) -> DataFrame:
    return analytics.monthly_rollup(current(spark, root))


def bar_quality_checks(spark, root) -> DataFrame:
    return analytics.quality_issues(current(spark, root))


def price_revision_log(spark, root) -> DataFrame:
    return analytics.revision_log(bars.normalize_feed(tables.bar_feed(spark, root)))


def landing_lag_report(spark, root) -> DataFrame:
    return analytics.landing_lag(bars.normalize_feed(tables.bar_feed(spark, root)))


# ---- calendar audit ------------------------------------------------------------


def _observed_days(spark, root) -> DataFrame:
    typed = bars.normalize_feed(tables.bar_feed(spark, root))
    return typed.where(F.col("date").isNotNull()).select("date").distinct()


def calendar(spark: SparkSession, start, end) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive; nothing when start > end."""
    if start > end:
        return spark.createDataFrame([], "day date")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day")
    )


def price_gap_audit(spark, root, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    cal = calendar(spark, start, end)
    missing = cal.join(_observed_days(spark, root), cal.day == F.col("date"), "left_anti")
    return missing.select(F.col("day").alias("missing_dates")).orderBy("missing_dates")


def calendar_gap_summary(spark, root, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    cal = calendar(spark, start, end)
    obs = _observed_days(spark, root).withColumn("_seen", F.lit(True))
    j = cal.join(obs, cal.day == obs.date, "left")
    return j.agg(
        F.count_if(F.col("_seen").isNull()).cast("bigint").alias("missing_days"),
        F.count(F.lit(1)).cast("bigint").alias("calendar_days"),
    )


def last_missing_dates(spark, root, start=AUDIT_START, end=AUDIT_END, k: int = 20) -> DataFrame:
    missing = price_gap_audit(spark, root, start, end)
    return missing.orderBy(F.col("missing_dates").desc()).limit(k).orderBy("missing_dates")


# ---- universe ------------------------------------------------------------------


def universe_from_html(spark, root) -> DataFrame:
    return universe.page_symbols(tables.universe_pages(spark, root)).select("page_id", "row_pos", "symbol")


def universe_list(spark, root) -> DataFrame:
    return universe.universe(tables.universe_pages(spark, root))


def symbol_normalize(spark, root) -> DataFrame:
    return universe.unfiltered_universe(tables.universe_pages(spark, root))


def ticker_dim_from_symbols(spark, root) -> DataFrame:
    return universe.bare_dimension_rows(universe_list(spark, root))


def universe_fallback(spark, root, minimum: int = 497) -> DataFrame:
    stored = bars.stored_symbols(current(spark, root))
    return universe.fallback(stored, universe_list(spark, root), minimum)


def universe_changes(spark, root) -> DataFrame:
    return universe.changes(tables.universe_pages(spark, root))


def prices_for_universe(spark, root) -> DataFrame:
    u = universe_list(spark, root).select(F.col("symbol").alias("stock_id"))
    return current(spark, root).join(u, "stock_id", "left_semi")


# ---- dimension -------------------------------------------------------------------


def ticker_symbols(spark, root) -> DataFrame:
    return dimension.dimension_symbols(tables.ticker_updates(spark, root))


def ticker_lookup(spark, root, symbol=None) -> DataFrame:
    dim = dimension.current_dimension(tables.ticker_updates(spark, root))
    if symbol is None:
        row = dim.agg(F.min("symbol")).first()
        symbol = row[0] if row and row[0] else ""
    return dimension.lookup(dim, symbol)


def ticker_dim_history(spark, root) -> DataFrame:
    return dimension.history(tables.ticker_updates(spark, root))


def ticker_dim_orphans(spark, root) -> DataFrame:
    return dimension.orphans(current(spark, root), tables.ticker_updates(spark, root))


def dim_stocks_build(spark, root) -> DataFrame:
    return dimension.dim_stocks(current(spark, root), tables.ticker_updates(spark, root))


def fact_prices_build(spark, root) -> DataFrame:
    return dimension.fact_prices(current(spark, root, extra=["adj_close"]))


# ---- wide downloads ------------------------------------------------------------------


def bars_unpivot(spark, root) -> DataFrame:
    return panels.unpivot(tables.read_panels(spark, root)).drop("downloaded_at")


def bars_missing_symbols(spark, root) -> DataFrame:
    return panels.missing_symbols(tables.read_panels(spark, root))


# ---- vendor payloads -------------------------------------------------------------------


def intraday(spark, root) -> DataFrame:
    return vendor.intraday_bars(tables.vendor_payloads(spark, root))


def intraday_on_date(spark, root, day=None) -> DataFrame:
    b = intraday(spark, root)
    if day is None:
        row = b.agg(F.min(F.to_date("bar_ts"))).first()
        day = row[0] if row and row[0] else _dt.date(2024, 1, 1)
    return vendor.on_date(b, day).drop("payload_id")


def intraday_daily_rollup(spark, root) -> DataFrame:
    return vendor.daily_rollup(intraday(spark, root))


def intraday_vwap(spark, root) -> DataFrame:
    return vendor.vwap(intraday(spark, root))


def vendor_feed_reconcile(spark, root) -> DataFrame:
    v = vendor.daily_bars(tables.vendor_payloads(spark, root))
    return vendor.reconcile(current(spark, root), v)


# ---- posts ---------------------------------------------------------------------------------


def hot_posts_top10(spark, root) -> DataFrame:
    return posts.hot_top(tables.post_polls(spark, root)).select("poll_id", "hot_rank", "id", "subreddit")


def post_observations(spark, root) -> DataFrame:
    return posts.posts_table(posts.observations(posts.hot_top(tables.post_polls(spark, root))))


def posts_by_ticker(spark, root, ticker=None) -> DataFrame:
    if ticker is None:
        ticker = first_symbol(spark, root)
    return posts.title_like(post_observations(spark, root), ticker).select("poll_id", "id", "title")


def epoch_to_local_time(spark, root, zone: str = "UTC") -> DataFrame:
    latest = tables.post_polls(spark, root).groupBy("id").agg(
        F.max(F.struct("poll_id", (-F.col("hot_rank")).alias("r"), "created_utc")).alias("s")
    )
    ts = epoch_seconds(F.col("s.created_utc"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), ts.cast("timestamp_ntz"))
    # A zone ahead of UTC can carry the last instants of year 9999 past it.
    return latest.select("id", F.when(F.year(local) <= 9999, local).alias("local_time"))


def post_latest_observation(spark, root) -> DataFrame:
    return posts.latest_observation(tables.post_polls(spark, root)).select(
        "id", "subreddit", "url", "title", "score", "num_comments", "ups", "last_polled_at", "created"
    )


def post_lifecycle(spark, root) -> DataFrame:
    return posts.lifecycle(tables.post_polls(spark, root))


def community_daily_activity(spark, root) -> DataFrame:
    return posts.community_daily_activity(tables.post_polls(spark, root))


def approx_distinct_posts_daily(spark, root) -> DataFrame:
    return posts.approx_distinct_posts_daily(tables.post_polls(spark, root))


def poll_landing_lag(spark, root) -> DataFrame:
    return posts.poll_landing_lag(tables.post_polls(spark, root))


# ---- mentions --------------------------------------------------------------------------------


def _latest_posts(spark, root) -> DataFrame:
    return posts.latest_observation(tables.post_polls(spark, root))


def _symbols(spark, root) -> DataFrame:
    return mentions.symbol_set(tables.bar_feed(spark, root))


def fact_reddit_mentions_build(spark, root) -> DataFrame:
    latest = _latest_posts(spark, root)
    m = mentions.mentions(latest, _symbols(spark, root), keep=["ups", "num_comments", "last_polled_at"])
    return m.select(
        F.col("id").alias("post_id"),
        "stock_id",
        F.col("last_polled_at").alias("ts"),
        "mentions",
        F.col("ups").alias("upvotes"),
        F.col("num_comments").alias("comments"),
    )


def _mention_days(spark, root) -> DataFrame:
    latest = _latest_posts(spark, root).where(F.col("created").isNotNull())
    m = mentions.mentions(latest, _symbols(spark, root), keep=["created"])
    return m.withColumn("day", F.to_date("created"))


def daily_mention_counts(spark, root) -> DataFrame:
    return _mention_days(spark, root).groupBy("stock_id", "day").agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum("mentions").cast("bigint").alias("n_mentions")
    )


def mentions_vs_returns(spark, root) -> DataFrame:
    per_day = _mention_days(spark, root).groupBy("stock_id", "day").agg(F.count(F.lit(1)).alias("n_posts"))
    return analytics.next_bar_after(per_day, bars.with_returns(current(spark, root)))


def mention_spike_study(spark, root) -> DataFrame:
    """How prices move, against the market, around days on which a stock is suddenly discussed."""
    per_day = _mention_days(spark, root).groupBy("stock_id", "day").agg(F.count(F.lit(1)).alias("n_posts"))
    return event_study.around_events(event_study.mention_spikes(per_day), event_study.excess_returns(current(spark, root)))


def approx_top_mentioned(spark, root, share: float = 0.01) -> DataFrame:

    latest = _latest_posts(spark, root).withColumn("month", F.date_format("last_polled_at", "yyyy-MM"))
    m = mentions.mentions(latest, _symbols(spark, root), keep=["month"])
    return sketches.top_mentioned(latest, m, share)


def approx_return_quantiles(spark, root) -> DataFrame:

    return sketches.return_quantiles(bars.with_returns(current(spark, root)))


def return_correlation_pairs(spark, root, min_common: int = 60) -> DataFrame:

    return correlation.pairwise(bars.with_returns(current(spark, root)), min_common)


# ---- broker messages ------------------------------------------------------------------------


def timestamp_normalize(spark, root) -> DataFrame:
    return msg.normalized_times(tables.post_messages(spark, root))


def post_messages_dead_letters(spark, root) -> DataFrame:
    return msg.dead_letters(tables.post_messages(spark, root))


# ---- signals -------------------------------------------------------------------------------------

# Bars before this day train the direction classifier; later bars test it.
CLASSIFIER_SPLIT = _dt.date(2024, 7, 1)


def mention_sentiment_daily(spark, root) -> DataFrame:
    """Sentiment of mentions per stock and day, by a lexicon and by what earlier posts with the same words led to."""
    days, latest = _mention_days(spark, root), _latest_posts(spark, root)
    uses = tones.word_uses(days, latest)
    learnt = tones.word_tones(uses, event_study.excess_returns(current(spark, root)), models.lexicon(spark))
    scored = models.mention_sentiment(days, latest).join(tones.mention_tones(uses, learnt), ["stock_id", "day"], "left")
    return scored.fillna(0.0, ["avg_tone"])


def next_day_close_forecast(spark, root) -> DataFrame:

    feed = tables.bar_feed(spark, root)
    as_of = feed.agg(F.max("landed_at")).first()[0]
    return models.next_day_forecast(bars.current_bars(feed), as_of)


def price_direction_classifier(spark, root, split=CLASSIFIER_SPLIT) -> DataFrame:

    counts = daily_mention_counts(spark, root)
    feats = models.direction_features(current(spark, root), counts)
    return models.direction_classifier(feats, split)


def vendor_payload_rejects(spark, root) -> DataFrame:
    return vendor.reject_counts(tables.vendor_payloads(spark, root))


def intraday_session_gaps(spark, root) -> DataFrame:
    return vendor.session_gaps(intraday(spark, root))


# ---- trading signals ----------------------------------------------------------


def technical_indicators_daily(spark, root) -> DataFrame:
    """RSI, MACD and Bollinger bands of every bar."""
    return indicators.technical_indicators(current(spark, root))


def crossover_backtest(spark, root) -> DataFrame:
    """Returns of a moving-average crossover strategy per symbol, against buying and holding."""
    return indicators.crossover_backtest(current(spark, root))


def forecast_walk_forward(spark, root) -> DataFrame:
    """Past closes beside forecasts that only knew earlier days."""
    return forecasts.walk_forward(current(spark, root))


def sector_index_daily(spark, root) -> DataFrame:
    """Daily index per sector, each stock counting where it belonged on that day."""
    return analytics.sector_index(current(spark, root), tables.ticker_updates(spark, root))


def model_sequences_build(spark, root, length=60, train_end=_dt.date(2022, 12, 31), validation_end=_dt.date(2023, 12, 31)) -> DataFrame:
    """Look-back sequences of returns with next-day targets, split by time."""
    return forecasts.return_sequences(current(spark, root), length, train_end, validation_end)
