"""Mixing of sources to target weights by hash thresholds.

Each document has a fixed random place between 0 and 2^60, the hash of its id.
Its source's target is a number of whole passes over the source plus a remainder,
and the documents placed below the source's threshold are taken once more.  The
thresholds come from histograms: words summed by source and hash range, then the
one range that holds a threshold is cut again until it holds one document.
Documents are filtered, never sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from motorlot.llm.store import stored

PLACE_BITS = 60
# Ranges that a histogram cuts the boundary range into, as a power of two.
STEP_BITS = 12


def targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``target`` for each row of ``source``, ``source_size``: ``share`` of all words, dealt by weight.

    No source gets more than ``most`` times its size; what is left over goes to
    the others by weight.  Sources take the weights in turn, by code point, NULL
    last.  The result equals min(most * size, level * weight) for the one level at
    which the targets use up the share.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row for each source
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    full = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    upto, everything = full.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy()
    ranked = sizes.withColumn("weight", turn).select(
        "*",
        (F.lit(share) * F.sum("source_size").over(everything)).alias("total"),
        (F.sum("source_size").over(upto) * most).alias("filled"),
        (F.sum("weight").over(everything) - F.sum("weight").over(upto)).alias("open"),
    )
    # The level if the sources before this one are full and it isn't.
    level = (F.col("total") - F.col("filled") + most * F.col("source_size")) / (F.col("open") + F.col("weight"))
    levels = ranked.withColumn("level", level).withColumn("is_full", F.expr(f"level * weight >= {most} * source_size"))
    final = F.max(F.when(~F.col("is_full"), F.col("level"))).over(everything)
    target = F.when(F.col("is_full"), most * F.col("source_size")).otherwise(final * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _range(place: Column, bits: int) -> Column:
    """The range of 2^(PLACE_BITS - bits) places that holds a place."""
    return F.shiftright(place, PLACE_BITS - bits)


def thresholds(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """``source``, ``threshold``: documents up to this place hold nearest to ``rest`` words."""
    edges = wanted.select("source", "rest", F.lit(0).cast("long").alias("range"))
    for bits in range(0, PLACE_BITS, STEP_BITS):
        inside = sized.withColumn("range", _range(F.col("place"), bits)).alias("d").join(
            edges.select("source", "rest", "range").alias("e"), F.expr("d.source <=> e.source and d.range = e.range")
        )
        parts = inside.groupBy("e.source", "rest", _range(F.col("place"), bits + STEP_BITS).alias("range")).agg(
            F.sum("size").alias("size"), F.min("place").alias("first"), F.max("place").alias("last")
        )
        running = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
        crossing = parts.withColumn("upto", running).where("upto > rest").groupBy("source").agg(
            F.min(F.struct("range", "upto", "size", "rest", "first", "last")).alias("b")
        )
        edges = stored(crossing.select("source", "b.range", F.expr("b.rest - b.upto + b.size").alias("rest"), "b.size", "b.first", "b.last"), "edges")
        if not edges.where("first < last").limit(1).count():
            break
    # The document at the threshold is in if that comes nearer to the target.
    return edges.select("source", F.when(F.expr("2 * rest > size"), F.col("last")).otherwise(F.col("first") - 1).alias("threshold"))


def _place(doc_id: Column) -> Column:
    return F.xxhash64(doc_id, F.lit("mix")).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def _plan(docs: DataFrame, weights: tuple[int, ...], share: float, most: float) -> tuple[DataFrame, DataFrame]:
    """Each document's size and place, and each source's whole passes and threshold."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", words.alias("size"), _place(F.col("doc_id")).alias("place")), "sizes")
    wanted = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))
    wanted = stored(wanted.withColumn("passes", passes).withColumn("rest", F.expr("target - passes * source_size")), "targets")
    edges = thresholds(sized, wanted.where("rest > 0"))
    joined = wanted.alias("w").join(edges.alias("t"), F.expr("w.source <=> t.source"), "left")
    return sized, stored(joined.select("w.source", "source_size", "target", "passes", F.coalesce("threshold", F.lit(-1)).alias("threshold")), "plan")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``times`` and ``taken`` of every document.

    ``times`` says how often the mix takes the document, ``taken`` is that many
    times its size.  NULL texts have size 0; NULL is a source of its own; rows
    that share a doc_id are taken equally often.  The same table gives the same mix.
    """
    sized, plan = _plan(docs, weights, share, most)
    times = F.expr("passes + if(place <= threshold, 1, 0)").alias("times")
    mixed = sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source")).select("d.doc_id", "d.source", "size", "source_size", "target", times)
    return mixed.withColumn("taken", F.col("times") * F.col("size"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The rows of ``docs``, with all their columns, each as often as :func:`mix_sources` takes it."""
    _, plan = _plan(docs, weights, share, most)
    plan = plan.select(F.col("source").alias("_source"), F.col("passes").alias("_passes"), F.col("threshold").alias("_threshold"))
    joined = docs.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    times = (F.col("_passes") + F.when(_place(F.col("doc_id")) <= F.col("_threshold"), 1).otherwise(0)).cast("int")
    return joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).select(*docs.columns)
