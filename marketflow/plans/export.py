"""CSV exports and logs.

CSV is written UTF-8 with a header in every part file, quotes escaped by
doubling, and null as an empty field; it is read back with the same schema
and ``multiLine`` so quoted newlines survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketflow.schemas import PRICES

# Spark trims surrounding white space of CSV fields by default; fields here
# must round-trip exactly, so trimming is off both ways.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Written files quote an empty string ("") and leave a null field empty.  On
# read, only the unquoted empty field is null: the null marker is set to a
# character that never stands alone in a field, so "" stays an empty string.
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "nullValue": "\u0000"}

PRICES_CSV = StructType([StructField("row_id", LongType(), True), *PRICES.fields])
PER_SYMBOL_CSV = StructType([StructField("index", LongType(), True), *PRICES.fields])

# Folder-name column of the per-symbol export; a copy, so stock_id stays in the files.
SYMBOL_DIR = "symbol"


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """One CSV file (for a one-ticker download, bounded by its trading days)."""
    df.coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def append_csv(df: DataFrame, path: str) -> None:
    """Append to a CSV log folder; every new part file carries its own header."""
    df.write.mode("append").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def write_per_symbol(df: DataFrame, path: str) -> None:
    """One folder of CSV files per symbol, rows sorted by date.

    Rows are clustered by symbol, so each symbol's rows are written by one
    task into one file of its folder; a symbol holds at most one row per
    trading day.
    """
    (
        df.withColumn(SYMBOL_DIR, F.col("stock_id"))
        .repartition(SYMBOL_DIR)
        .sortWithinPartitions(SYMBOL_DIR, "date")
        .write.mode("errorifexists")
        .options(**CSV_OPTIONS)
        .partitionBy(SYMBOL_DIR)
        .csv(path)
    )


def read_per_symbol(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType([*PER_SYMBOL_CSV.fields, StructField(SYMBOL_DIR, PRICES["stock_id"].dataType, True)])
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return df.select(*[f.name for f in PER_SYMBOL_CSV.fields])
