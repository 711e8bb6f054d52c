"""Helpers that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.session import shared_dir, table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table below a data folder, read through Spark's own file systems."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    The copy cuts the lineage, survives lost executors, and fixes values such
    as generated row numbers for every later use.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lower_ascii(word: Column) -> Column:
    """Lower-case A-Z only; letters outside ASCII keep their case."""
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(
        F.translate(word, UPPER, UPPER.lower())
    )
