"""Backups from which a table can be brought back as it stood at any past instant.

A backup holds every change that a table has received, with its time of
arrival, in one folder per month of arrival.  Beside them stands what the rows
of each month add up to, so that lost, altered or added rows are noticed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONTH = "_arrived"  # 202401 for January 2024


class DamagedBackup(Exception):
    """The rows of a backup are not those that were written."""


def _totals(rows: DataFrame) -> DataFrame:
    columns = sorted(c for c in rows.columns if c != MONTH)
    return rows.groupBy(MONTH).agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("hashes"))


def back_up(changes: DataFrame, arrived: str, folder: str) -> None:
    """Write all ``changes``, whose time of arrival is the column ``arrived``, to a new ``folder``.

    Changes without a time of arrival are kept, but belong to no instant.
    The totals are written last, so an unfinished backup can't be restored.
    """
    dated = changes.withColumn(MONTH, F.year(arrived) * 100 + F.month(arrived))
    dated.repartitionByRange(MONTH, arrived).write.mode("errorifexists").partitionBy(MONTH).parquet(f"{folder}/changes")
    _totals(changes.sparkSession.read.parquet(f"{folder}/changes")).write.parquet(f"{folder}/totals")


def changes_until(spark: SparkSession, folder: str, arrived: str, instant: dt.datetime) -> DataFrame:
    """The changes that had arrived by ``instant``, that moment included.

    Only months up to it are read.  Raises ``DamagedBackup`` unless all of them
    hold what was written.
    """
    last = instant.astimezone(dt.timezone.utc)
    needed = F.col(MONTH) <= last.year * 100 + last.month
    changes = spark.read.parquet(f"{folder}/changes").where(needed)
    written = spark.read.parquet(f"{folder}/totals").where(needed)
    found = _totals(changes)
    wrong = written.exceptAll(found).union(found.exceptAll(written)).select(MONTH).distinct()
    months = [str(row[0]) for row in wrong.orderBy(MONTH).collect()]
    if months:
        raise DamagedBackup(f"{folder}: months {', '.join(months)}")
    return changes.where(F.col(arrived) <= F.lit(instant)).drop(MONTH)
