"""Removal of passages that repeat line by line across a corpus.

Every three consecutive lines form a window.  A window that occurs more than
once anywhere keeps its first occurrence; the lines of all later ones are
removed, overlapping windows together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.common import stored


def repeated_windows(docs: DataFrame, size: int = 3) -> DataFrame:
    """Lines ``(doc_id, start, end)`` of windows that an earlier place already has.

    Places are ordered by ``doc_id``, then by line.  A window that overlaps its
    own first occurrence only gives the lines beyond that one.  Windows of
    blank lines only are no passage and never count.
    """
    lines = docs.filter("doc_id IS NOT NULL").select("doc_id", F.split("text", "\n").alias("lines")).filter(F.size("lines") >= size)

    def key(start):
        window = [F.get("lines", start + i) for i in range(size)]
        blank = F.trim(F.concat(*window)) == ""
        # Two hashes, since 64 bits alone would meet by chance in a very large corpus.
        return F.when(~blank, F.struct(F.xxhash64(*window).alias("h1"), F.xxhash64(F.lit(size), *reversed(window)).alias("h2")))

    starts = F.sequence(F.lit(0), F.size("lines") - size)
    windows = stored(
        lines.select("doc_id", F.posexplode(F.transform(starts, key)).alias("start", "key"))
        .filter("key IS NOT NULL")
        .select("key.h1", "key.h2", "doc_id", "start"),
        "windows",
    )
    place = F.struct("doc_id", "start")
    first = windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last")
    beyond = F.when(F.col("doc_id") == F.col("first.doc_id"), F.greatest("start", F.col("first.start") + size)).otherwise(F.col("start"))
    later = windows.join(first.drop("last"), ["h1", "h2"]).filter(place > F.col("first"))
    return later.select("doc_id", beyond.alias("start"), (F.col("start") + size - 1).alias("end"))


def remove_repeated_lines(docs: DataFrame, size: int = 3) -> DataFrame:
    """``docs`` with the lines of repeated windows taken out of ``text``.

    Every input row comes back with its columns, and with ``n_lines`` (before)
    and ``n_removed``, which replace columns of those names.  A text shorter
    than a window, a null text (0 lines) and a row without ``doc_id`` stay as
    they are.  Rows that share a ``doc_id`` count as one place, so repeated
    rows do not remove each other.
    """
    repeats = repeated_windows(docs, size).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("repeats"))
    lines = F.split("row.text", "\n")
    covered = F.flatten(F.transform("repeats", lambda r: F.sequence(r["start"], r["end"])))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
    rebuilt = F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n")
    others = {name: F.col(f"row.`{name}`") for name in docs.columns if name not in ("n_lines", "n_removed")}
    return (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(repeats, "doc_id", "left")
        .select("row", lines.alias("lines"), F.when(F.col("repeats").isNotNull(), kept).alias("kept"))
        .select(
            *(column.alias(name) for name, column in (others | {"text": F.coalesce(rebuilt, "row.text")}).items()),
            F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
            F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("n_removed"),
        )
    )
