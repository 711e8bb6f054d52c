"""Readers of the landed input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow import schemas
from marketflow.session import table_path, use_utc


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table below ``root`` with its declared schema."""
    use_utc(spark)
    schema = schemas.INPUTS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_panels(spark: SparkSession, root: str) -> DataFrame:
    """Read the wide vendor downloads; measure columns come from the files."""
    use_utc(spark)
    return spark.read.parquet(table_path(root, "bar_panels"))


def bar_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "bar_feed")


def post_polls(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "post_polls")


def ticker_updates(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "ticker_updates")


def universe_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "universe_pages")


def vendor_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "vendor_payloads")


def post_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "post_messages")
