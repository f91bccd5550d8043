"""Shared pieces of the jobs: fixed clocks, writing and reading back tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorlot.session import use_utc, work_dir
from motorlot.sources.tables import read_table

# The clock the bundled jobs use: the end of the listings' three-month span.
REPORT_NOW = "2024-04-01 00:00:00"

# The form's default search: Opel and Land Rover built 2000-2018 up to $20,000.
FLAGSHIP_BRANDS = "Opel, Land Rover"


def start(spark: SparkSession) -> None:
    """Jobs compute listing times in UTC."""
    use_utc(spark)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (replacing ``path``) and return it read back, columns in order."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_current(df: DataFrame, path: str) -> DataFrame:
    """Write a current-listings table partitioned by market, each file sorted by
    publication time so Parquet row-group statistics let recency filters skip
    most of it; return it read back."""
    return write_and_read(df.sortWithinPartitions("market", "published"), path, partition_by=["market"])


def new_table_path(spark: SparkSession, name: str) -> str:
    return work_dir(spark, name)
