"""Session helpers shared by every job.

Jobs run with the session time zone pinned to UTC, because every "UTC date"
or "UTC wall time" rule in the warehouse is evaluated by Spark in the session
zone.  Written intermediate results go to the shared folder named by
``spark.checkpoint.dir``; each run takes its own fresh sub-folder so runs never
step on each other and nothing has to be cleaned up by pattern.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# A JSON object may name a field twice; the last value counts.
REPEATED_NAMES_CONF = "spark.sql.variant.allowDuplicateKeys"


def use_utc(spark: SparkSession) -> None:
    """Pin the session settings that reading depends on: UTC, and JSON with repeated names."""
    for name, value in (("spark.sql.session.timeZone", "UTC"), (REPEATED_NAMES_CONF, "true")):
        if spark.conf.get(name, None) != value:
            spark.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediates.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session that has no
    such setting gets a private folder of its own, as tests do; a cluster
    session without the setting is a configuration error, because a
    machine-local folder is not visible to every executor.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        sc = spark.sparkContext
        configured = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster session"
            )
        configured = tempfile.mkdtemp(prefix="marketflow-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-before-used folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the copy.

    A reliable checkpoint survives executor loss (unlike a local checkpoint)
    and pins the partitioning and row order of ``df`` for the steps that rely
    on them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(root: str, name: str) -> str:
    """Location of one input table below a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"
