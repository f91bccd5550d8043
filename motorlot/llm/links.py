"""Classes of linked members from groups that share a key, without listing all pairs of a group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from motorlot.llm.graph import components
from motorlot.llm.store import discard, stored

# Earlier keys that a member carries along, to tell whether another one has met it already.
EARLIER = 8


def linked_classes(groups: DataFrame, possible: Callable[[str, str], Column], linked: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node``, ``component`` of all members that link with another member of one of their groups.

    ``groups`` has a ``key``, a long ``member``, an int ``place`` and whatever
    columns ``possible`` reads; repeated rows count once.  ``possible(x, y)`` is a
    cheap condition on two rows under the names x and y that every linked pair
    meets in the first group they share, by place and then key; that order has to be
    the same for all members.  ``linked`` takes pairs ``a``, ``b`` and returns those
    that link.

    First each group is tested against one member only, the one with the lowest
    place: in a large group of copies that leaves a single class.  Then only
    members outside the centre's class are tested against members of other
    classes, so no link between classes is missed and a group of n copies costs
    n tests, not n squared.  Members that share many groups meet in the first of
    them, not in each.
    """
    by_place = Window.partitionBy("key").orderBy("place", "member")
    rows = groups.select("*", F.lag("member").over(by_place).alias("before")).where("before is null or before != member").drop("before")
    beside = [F.lag("member", 2), F.lag("member"), F.lead("member"), F.lead("member", 2)]
    rows = rows.select(
        F.struct(*groups.columns).alias("x"), F.first(F.struct(*groups.columns)).over(by_place).alias("y"), F.array(*(m.over(by_place) for m in beside)).alias("beside"), "key"
    )
    centre = F.when(F.expr("x.member != y.member") & possible("x", "y"), F.col("y.member"))
    # In a group of two, the test against the centre is the only one.
    several = F.size(F.array_compact("beside")) > 1
    groups = stored(rows.select("x.*", centre.alias("centre"), several.alias("several")).where("centre is not null or several"), "groups")
    tested = stored(_pairs(groups.where("centre is not null"), "member", "centre"), "pairs")
    links = stored(linked(tested), "links")
    classes = stored(components(links), "classes")

    earlier = Window.partitionBy("member").orderBy("place", "key").rowsBetween(-EARLIER, -1)
    named = groups.where("several").drop("centre", "several").join(classes.withColumnRenamed("node", "member"), "member", "left")
    named = named.withColumns({"component": F.coalesce("component", "member"), "earlier": F.collect_list("key").over(earlier)})
    group = Window.partitionBy("key")
    main = F.min(F.struct("place", "member", "component")).over(group)["component"]
    split = named.withColumns({"main": main, "low": F.min("component").over(group), "high": F.max("component").over(group)})
    open_groups = split.where("low != high").drop("low", "high")
    apart = F.expr("x.component != y.component and (y.component = y.main or x.member < y.member) and not arrays_overlap(x.earlier, y.earlier)")
    rest = open_groups.where("component != main").alias("x").join(open_groups.alias("y"), "key").where(apart & possible("x", "y"))
    pairs = stored(_pairs(rest, "x.member", "y.member").join(tested, ["a", "b"], "left_anti"), "pairs")
    discard(groups)
    more = stored(linked(pairs), "links")
    return components(links.unionByName(more))


def _pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    """Distinct pairs of the members in two columns, the smaller first."""
    return rows.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def similar_pairs(pairs: DataFrame, pieces: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``pieces`` holds the sets cut at common borders: ``member``, ``fragment``,
    ``grams`` (distinct longs) and ``n``, the size of the whole set.  Overlaps
    are counted for each fragment by itself and summed for each pair.
    """
    one, other = (
        pieces.select(F.col("member").alias(k), "fragment", F.col("grams").alias(f"of_{k}"), F.col("n").alias(f"n_{k}")) for k in ("a", "b")
    )
    return (
        pairs.join(one, "a")
        .join(other, ["b", "fragment"])
        .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("of_a", "of_b")).alias("part"))
        .groupBy("a", "b")
        .agg(F.sum("part").alias("overlap"), F.max("n_a").alias("n_a"), F.max("n_b").alias("n_b"))
        .where(f"100 * overlap >= {percent} * (n_a + n_b - overlap)")
        .select("a", "b")
    )
