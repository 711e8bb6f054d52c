"""Ticker mentions in post titles.

A mention of symbol S is an occurrence of S in the upper-cased title,
optionally after '$', where the character before (or before the '$') is absent
or not a letter, digit or '.', and the character after is absent or not a
letter or digit, nor a '.' followed by a letter.

Because symbols are made of letters, digits and dots, such an occurrence always
starts a maximal run of letters, digits and dots, and is either the whole run
or the part of it before a '.' that is not followed by a letter.  So instead
of testing every symbol against every title, each title is cut into its
candidate strings once (JVM-side regular expressions and higher-order
functions), and the candidates are equi-joined with the symbol set.  A hot
symbol is handled by the join's broadcast or by adaptive skew splitting; no
title is ever paired with every symbol.

A symbol with other characters (``BRK-B``, ``^GSPC``) is joined through its first
run of letters, digits and dots, which is a candidate of every title that
mentions it; the whole symbol is then counted in those titles only.  A symbol
without any letter, digit or dot is not looked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.columns import epoch_seconds, stable_key

# A run of letters, digits and dots that starts where a mention may start: not
# right after a letter, digit or dot, and, when right after a '$', with that
# '$' itself not right after a letter, digit or dot.
_START = r"(?:(?<![\p{L}\p{Nd}.$])|(?<=(?<![\p{L}\p{Nd}.])\$))"
_RUN = _START + r"([\p{L}\p{Nd}.]+)"


def candidate_strings(title: str | Column) -> Column:
    """Array of every string of the title that may be a mention (upper-cased)."""
    t = F.upper(F.col(title) if isinstance(title, str) else title)
    runs = F.regexp_extract_all(t, F.lit(_RUN), 1)

    def prefixes(run: Column) -> Column:
        n = F.length(run)
        cut_points = F.filter(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda k: (F.substring(run, k, 1) == F.lit("."))
            & ((k == n) | ~F.substring(run, k + 1, 1).rlike(r"^\p{L}$")),
        )
        return F.array_union(F.array(run), F.transform(cut_points, lambda k: F.substring(run, 1, k - 1)))

    return F.flatten(F.transform(runs, prefixes))


def symbol_set(feed: DataFrame) -> DataFrame:
    """Distinct trimmed, upper-cased ``stock_id`` of every landed bar row."""
    return feed.select(F.upper(F.trim("stock_id")).alias("stock_id")).where(
        F.col("stock_id") != ""
    ).distinct()


def mentions(posts: DataFrame, symbols: DataFrame, id_col: str = "id", keep: list[str] = ()) -> DataFrame:
    """One row per (post, mentioned symbol) with the number of mentions.

    Each run yields a candidate at most once per symbol, so counting the
    matching candidates counts the mentions.
    """
    plain = F.col("stock_id").rlike(r"^[\p{L}\p{Nd}.]+\z")
    cands = posts.select(id_col, *keep, F.explode(candidate_strings("title")).alias("stock_id"))
    matched = cands.join(symbols.where(plain), "stock_id")
    counted = matched.groupBy(id_col, "stock_id", *keep).agg(F.count(F.lit(1)).alias("mentions"))

    others = symbols.where(~plain).select("stock_id", F.regexp_extract("stock_id", r"[\p{L}\p{Nd}.]+", 0).alias("_run"))
    titles = posts.select(
        id_col, *keep, F.upper("title").alias("_title"), F.explode(F.array_distinct(candidate_strings("title"))).alias("_run")
    )
    # The whole symbol stands in a lookahead, so overlapping occurrences count too.
    quoted = F.regexp_replace("stock_id", r"([^\p{L}\p{Nd}])", r"\\$1")
    whole = F.concat(F.lit(_START + "(?="), quoted, F.lit(r"(?![\p{L}\p{Nd}]|\.\p{L}))"))
    found = titles.where("_run != ''").join(others, "_run").withColumn("mentions", F.regexp_count("_title", whole).cast("bigint"))
    return counted.unionByName(found.where("mentions > 0").select(*counted.columns))


def news(polls: DataFrame, symbols: DataFrame) -> DataFrame:
    """One row per article linked in the listings and symbol that its headline names.

    An article is a link that leads to no discussion.  Its headline and date are
    those of its first listing; listings have no summary.
    """
    first = F.min_by(F.struct("title", "created_utc"), F.struct("polled_at", "poll_id", "hot_rank"))
    articles = polls.where(~F.col("url").contains("/comments/")).groupBy("url").agg(first.alias("first")).select("url", "first.*")
    named = mentions(articles, symbols, id_col="url", keep=["title", "created_utc"])
    host = F.when(F.col("url").contains("://"), F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1)))
    return named.select(
        stable_key("stock_id", "url").alias("news_key"),
        stable_key("stock_id").alias("stock_key"),
        "stock_id",
        "title",
        host.alias("source"),
        F.lit(None).cast("string").alias("summary"),
        F.to_date(epoch_seconds("created_utc")).alias("published_date"),
        "url",
    )
