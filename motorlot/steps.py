"""Intermediate tables in the shared checkpoint folder.

Writing a table cuts its lineage: a lost executor costs a re-read of files that
every other executor reaches, not a repeat of the work before.  What a step no
longer needs goes at once, so that disks hold the current step only.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from motorlot.session import work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The folders that this process wrote, by the table that reads them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries built and run inside lose their shuffle files when they end, not when the JVM collects garbage."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of its own and read it back."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    with shuffles_removed(spark):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that :func:`stored` returned; nothing may read it any more."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
