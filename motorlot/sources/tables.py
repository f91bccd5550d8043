"""Read the project's tables with their fixed schemas.

A table lives at ``<folder>/<name>.parquet`` (a file or a folder of part
files).  Readers never infer a schema: they pass the declared one, so a
column the file lacks reads as NULL and the scan only decodes the columns a
query keeps (Parquet column pruning and filter pushdown still apply).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from motorlot import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts.

    The stream source needs a folder or a glob; a table stored as a single
    file is addressed by a glob that matches exactly that file.
    """
    local = path[len("file:") :] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local) and not any(ch in local for ch in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Batch read of a named table.  ``fmt``/``options`` pass other sources through."""
    reader = spark.read.format(fmt).options(**options)
    if name in schemas.TABLES:
        reader = reader.schema(schemas.TABLES[name])
    return reader.load(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A named table as a stream: files already there, then new ones."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(table_path(folder, name)))


def scan_listings(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read a listings collection (version log or current table); Parquet by default.

    Other stores are reached through their Spark format name and options.
    """
    return spark.read.format(fmt).options(**options).load(path)
