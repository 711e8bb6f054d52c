"""Shared pieces of the streaming jobs: sources, batch-idempotent writes, and
safe start/stop.

Micro-batch writers run inside ``foreachBatch``, which may replay a batch
after a failure.  ``write_batch_once`` makes each batch's output a folder named
by the batch id that appears at once, when it is complete, and is skipped on
replay; an attempt that died before leaves only a hidden folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketflow.plans import files
from marketflow.session import use_utc


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A stream of the files landed in ``folder`` (oldest first)."""
    use_utc(spark)
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(folder)


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """A broker subscription (needs the Kafka connector on the classpath)."""
    use_utc(spark)
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    The default provider holds every key in executor heap; deduplication
    state grows with the stream, so it must be able to spill to local disk.
    A checkpoint records its provider, so a restarted query keeps its own.
    """
    if spark.conf.get(STATE_STORE_CONF, IN_MEMORY_STATE_STORE) == IN_MEMORY_STATE_STORE:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
        # Commit each batch as a change log rather than a full snapshot.
        spark.conf.set(CHANGELOG_CONF, "true")


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch-{batch_id:012d}"


def write_batch_once(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", **options) -> None:
    """Write one micro-batch's rows to its own folder, at most once.

    The folder appears by a rename when it is complete, so a batch that broke
    off half-way leaves nothing that a reader or a replay could take for it.
    """
    path = batch_folder(root, batch_id)
    if files.exists(df.sparkSession, path):
        return
    unfinished = f"{root.rstrip('/')}/_writing-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").format(fmt).options(**options).save(unfinished)
    files.move(df.sparkSession, unfinished, path)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Block until an ``availableNow`` query has processed everything, then stop it."""
    query.awaitTermination()
    stop(query)
    return query


def stop(query: StreamingQuery | None) -> None:
    """Stop a query; harmless when there is none or it already stopped."""
    if query is not None and query.isActive:
        query.stop()
