"""Drop stored copies of rows without shuffling the rows that have none.

Tables here may hold a few rows stored twice (same key, same content).  A
plain ``dropDuplicates`` would shuffle every row, bodies and messages
included.  Instead only the key columns are aggregated to find keys that
occur more than once; when that set is small (checked against a limit) it
is broadcast.  When the rows come straight from files, the aggregation also
names one surviving copy per repeated key by its file and row position, and
a single scan keeps every row except the other copies.  Otherwise rows with
a unique key pass straight through and only rows with a repeated key are
shuffled and deduplicated.  Past the limit the plain ``dropDuplicates`` is
used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of repeated keys that is broadcast (a few MB of keys).
BROADCAST_KEY_LIMIT = 100_000


def _file_position(df: DataFrame) -> Column | None:
    """``struct(file, row)`` of each row when ``df`` reads files directly, else None."""
    position = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        df.select(position).schema
    except AnalysisException:
        return None
    return position


def drop_copies(df: DataFrame, key: Sequence[str], limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """``df`` with one row per ``key`` value (rows sharing a key are copies)."""
    key = list(key)
    position = _file_position(df)
    if position is not None:
        winners = (
            df.select(*key, position.alias("_pos"))
            .groupBy(*key)
            .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_keep"))
            .where(F.col("_n") > 1)
            .select(*key, "_keep")
        )
        n_repeated = winners.limit(limit + 1).count()
        if n_repeated == 0:
            return df
        if n_repeated > limit:
            return df.dropDuplicates(key)
        keep = F.broadcast(winners)
        marked = df.withColumn("_pos", position)
        joined = marked.join(keep, [marked[k].eqNullSafe(keep[k]) for k in key], "left")
        return joined.where(F.col("_keep").isNull() | (F.col("_pos") == F.col("_keep"))).select(*[marked[c] for c in df.columns])
    repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*key)
    n_repeated = repeated.limit(limit + 1).count()
    if n_repeated == 0:
        return df
    if n_repeated > limit:
        return df.dropDuplicates(key)
    # A NULL key never matches in a join: route such rows with the repeated ones.
    keys = F.broadcast(repeated.withColumn("_repeated", F.lit(True)))
    marked = df.join(keys, [df[k].eqNullSafe(keys[k]) for k in key], "left").select(df["*"], F.col("_repeated"))
    single = marked.where(F.col("_repeated").isNull()).drop("_repeated")
    copies = marked.where(F.col("_repeated")).drop("_repeated").dropDuplicates(key)
    return single.unionByName(copies)
