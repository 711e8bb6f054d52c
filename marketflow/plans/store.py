"""Stored warehouse tables on plain Parquet with atomic, append-only commits.

A table folder holds data folders and numbered commit manifests.  A manifest
lists, for every partition value, the folders that hold that partition's rows,
one for each load; readers read the newest manifest only.  Writers never delete
or overwrite files: they write new data folders first and publish a new manifest
last, so a failed load leaves the previous contents fully readable.

* ``replace`` publishes a manifest that lists only the new data.
* ``upsert`` writes the incoming rows alone, beside what is stored, so its cost
  depends on the load and not on the table.  Readers take the row with the
  highest sequence of every key where a partition has several loads.
* ``compact`` joins the loads of such partitions into one, after which they are
  read as they are.

One writer per table is assumed.  Superseded folders stay until an operator
removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketflow.operators.bars import newest_per_key
from marketflow.plans import files

COMMITS = "_commits"
PART_DIR = "_part"
LOAD = "_load"  # number of the commit that brought a row


def _root(root: str) -> str:
    return root.rstrip("/")


def _latest_commit(spark: SparkSession, root: str) -> tuple[int, dict[str, list[str]]]:
    """Number and content (partition value -> folders) of the newest manifest."""
    folder = f"{_root(root)}/{COMMITS}"
    names = [name for name in files.list_names(spark, folder) if name.endswith(".txt")]
    if not names:
        return 0, {}
    newest = max(names)
    parts: dict[str, list[str]] = {}
    for line in files.read_text(spark, f"{folder}/{newest}").splitlines():
        if "\t" in line:
            value, path = line.split("\t", 1)
            parts.setdefault(value, []).append(path)
    return int(newest.split("-")[0]), parts


def _publish(spark: SparkSession, root: str, number: int, parts: dict[str, list[str]]) -> None:
    text = "".join(f"{value}\t{path}\n" for value, paths in sorted(parts.items()) for path in paths)
    name = f"{number:010d}-{uuid.uuid4().hex[:8]}.txt"
    files.write_text_atomically(spark, f"{_root(root)}/{COMMITS}/{name}", text)


def newest_rows(rows: DataFrame, keys: list[str], seq: str) -> DataFrame:
    """Per key the row with the highest ``seq``; on equal ``seq`` the one that was loaded first.

    So loading the same rows again changes nothing.
    """
    return newest_per_key(rows, keys, [seq, -F.col(LOAD)])


def read(
    spark: SparkSession,
    root: str,
    schema: StructType | None = None,
    keep_partition: Callable[[str], bool] | None = None,
    keys: list[str] | None = None,
    seq: str | None = None,
) -> DataFrame:
    """The table's current rows; an empty frame of ``schema`` when it has none.

    ``keep_partition`` (a predicate on the partition value as text) prunes
    partitions before anything is listed or read.  Tables that are loaded by
    ``upsert`` need its ``keys`` and ``seq``.
    """
    _, parts = _latest_commit(spark, root)
    if keep_partition is not None:
        parts = {k: v for k, v in parts.items() if keep_partition(k.removeprefix(PART_DIR + "="))}
    if not parts:
        if schema is None:
            raise FileNotFoundError(root)
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields, StructField(LOAD, LongType())]))
    single = {paths[0] for paths in parts.values() if len(paths) == 1}
    several = {path for paths in parts.values() if len(paths) > 1 for path in paths}
    found = [reader.parquet(*sorted(single))] if single else []
    if several:
        found.append(newest_rows(reader.parquet(*sorted(several)), keys, seq))
    return reduce(DataFrame.unionByName, found).drop(LOAD)


def _write_parts(
    df: DataFrame, root: str, number: int, partition_by: str | None, keys: list[str] | None = None
) -> dict[str, list[str]]:
    """Write ``df`` to a fresh data folder as load ``number``; return partition value -> folders.

    Rows are range-partitioned and sorted on (partition, keys) first, so each
    storage partition is written by a few tasks as a few large files sorted
    by key (their min/max statistics then prune key lookups), rather than by
    every task as many small files; a large partition still spreads over
    several tasks.
    """
    spark = df.sparkSession
    folder = f"{_root(root)}/data-{uuid.uuid4().hex}"
    order = ([partition_by] if partition_by else []) + list(keys or [])
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    df = df.withColumn(LOAD, F.lit(number).cast("bigint"))
    if partition_by is None:
        df.write.mode("errorifexists").parquet(folder)
        return {"": [folder]}
    # The partition value is kept inside the files too, so each partition
    # folder can be read on its own.
    (
        df.withColumn(PART_DIR, F.col(partition_by).cast("string"))
        .write.mode("errorifexists")
        .partitionBy(PART_DIR)
        .parquet(folder)
    )
    return {name: [f"{folder}/{name}"] for name in files.list_names(spark, folder) if name.startswith(PART_DIR + "=")}


def replace(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    partition_by: str | None = None,
    keys: list[str] | None = None,
) -> None:
    """Make ``df`` the table's whole content."""
    prepare(spark, df, root, partition_by, keys)()


def prepare(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    partition_by: str | None = None,
    keys: list[str] | None = None,
) -> Callable[[], None]:
    """Write ``df`` beside the table; the returned call makes it the whole content."""
    number = _latest_commit(spark, root)[0] + 1
    parts = _write_parts(df, root, number, partition_by, keys)
    return lambda: _publish(spark, root, number, parts)


def upsert(
    spark: SparkSession,
    incoming: DataFrame,
    root: str,
    keys: list[str],
    seq: str,
    partition_by: str | None = None,
) -> None:
    """Merge ``incoming`` into the table at ``root`` without touching what is stored there."""
    number, parts = _latest_commit(spark, root)
    new = _write_parts(newest_per_key(incoming, keys, [seq]), root, number + 1, partition_by, keys)
    _publish(spark, root, number + 1, parts | {value: parts.get(value, []) + paths for value, paths in new.items()})


def most_loads(spark: SparkSession, root: str) -> int:
    """The number of loads that reading has to merge in the partition that has most of them."""
    return max(map(len, _latest_commit(spark, root)[1].values()), default=0)


def compact(spark: SparkSession, root: str, keys: list[str], seq: str, partition_by: str | None = None) -> None:
    """Join the loads of every partition that has several, so that reading need not merge them."""
    number, parts = _latest_commit(spark, root)
    several = sorted(path for paths in parts.values() if len(paths) > 1 for path in paths)
    if several:
        rows = newest_rows(spark.read.parquet(*several), keys, seq)
        _publish(spark, root, number + 1, parts | _write_parts(rows, root, number + 1, partition_by, keys))
