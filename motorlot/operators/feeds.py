"""Feed snapshots to advert items: RSS 2.0 and Atom in one pass.

Each snapshot body is parsed once with Spark's native ``from_xml`` against a
schema that covers both formats; the root element decides which half of the
result is used.  Bodies that are empty, not well-formed XML, or some other
document become quarantined rejects with a reason, and the batch carries on.
Items are produced with ``posexplode`` so each keeps its position in its
body.  No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlot.functions.text import strip_text
from motorlot.operators.copies import drop_copies
from motorlot.functions.time import iso_timestamp, rfc822_timestamp

# One schema for both feed formats.  Unknown elements are ignored; a body
# that is not well-formed XML puts its text into _corrupt.
FEED_XML_SCHEMA = (
    "channel struct<item: array<struct<title: string, link: string, description: string, "
    "category: array<string>, pubDate: string>>>, "
    "entry array<struct<title: string, link: array<struct<_href: string>>, content: string, "
    "summary: string, author: struct<name: string>, published: string, updated: string>>, "
    "_corrupt string"
)

# Name of the document element, with and without its prefix: skip the XML
# declaration, processing instructions, comments and a DOCTYPE.
ROOT_ELEMENT = r"(?s)^\x{FEFF}?\s*(?:(?:<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>\[]*(?:\[.*?\]\s*)?>)\s*)*<((?:[A-Za-z_][\w.\-]*:)?([A-Za-z_][\w.\-]*))"

# Text that isn't markup: comments and CDATA sections.
NOT_MARKUP = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>"
# The rest of a tag after its name; attribute values may hold a '>'.
TAG_REST = r"""\E(?=[\s/>])(?:[^>"']|"[^"]*"|'[^']*')*>"""
ONLY_INSTRUCTIONS = r"(?s)^\s*(?:<\?.*?\?>\s*)*$"
ATOM_ROOT = r"""<(?:[\w.\-]+:)?feed\b[^>]*\bxmlns(?::[\w.\-]+)?\s*=\s*["']http://www\.w3\.org/2005/Atom["']"""

# First path segment of the feed URL names the market ('ua', 'pl').
MARKET_SEGMENT = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*/([^/?#]+)"

ITEM_COLUMNS = ["feed_url", "fetched_at", "item_pos", "title", "link", "message", "category", "author", "published", "updated"]


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots stored twice (same feed and fetch time) count once.

    Only the two key columns are shuffled to find the copies; bodies of
    snapshots stored once are never shuffled.
    """
    return drop_copies(snapshots, ["feed_url", "fetched_at"])


def market_of(feed_url: Column) -> Column:
    return F.nullif(F.regexp_extract(feed_url, MARKET_SEGMENT, 1), F.lit(""))


def _one_root(markup: Column, name: Column) -> Column:
    """Whether the element ``name``, which opens the document, also ends it: ``from_xml`` stops where it closes."""
    tags = F.regexp_extract_all(markup, F.concat(F.lit(r"</?\Q"), name, F.lit(TAG_REST)), F.lit(0))
    closed, reopened = F.lit(-1), F.lit(-2)

    def depth(open_tags: Column, tag: Column) -> Column:
        ends = F.when(open_tags == 1, closed).otherwise(open_tags - 1)
        alone = F.when(open_tags == 0, closed).otherwise(open_tags)
        return F.when(open_tags < 0, reopened).when(tag.startswith("</"), ends).when(tag.endswith("/>"), alone).otherwise(open_tags + 1)

    after = F.call_function("substring_index", markup, F.element_at(tags, -1), F.lit(-1))
    return (F.size(tags) > 0) & (F.aggregate(tags, F.lit(0), depth) == closed) & after.rlike(ONLY_INSTRUCTIONS)


def _rss_item(it: Column) -> Column:
    return F.struct(
        F.lit(None).cast("string").alias("reason"),
        strip_text(it["title"]).alias("title"),
        strip_text(it["link"]).alias("link"),
        strip_text(it["description"]).alias("message"),
        strip_text(F.get(it["category"], 0)).alias("category"),
        F.lit(None).cast("string").alias("author"),
        rfc822_timestamp(it["pubDate"]).alias("published"),
        F.lit(None).cast("timestamp").alias("updated"),
    )


def _atom_entry(e: Column) -> Column:
    return F.struct(
        F.lit(None).cast("string").alias("reason"),
        strip_text(e["title"]).alias("title"),
        strip_text(F.get(e["link"], 0)["_href"]).alias("link"),
        strip_text(F.coalesce(e["content"], e["summary"])).alias("message"),
        F.lit(None).cast("string").alias("category"),
        strip_text(e["author"]["name"]).alias("author"),
        iso_timestamp(e["published"]).alias("published"),
        iso_timestamp(e["updated"]).alias("updated"),
    )


def _reject(reason: Column) -> Column:
    nothing = F.lit(None).cast("string")
    return F.array(
        F.struct(
            reason.alias("reason"),
            nothing.alias("title"),
            nothing.alias("link"),
            nothing.alias("message"),
            nothing.alias("category"),
            nothing.alias("author"),
            F.lit(None).cast("timestamp").alias("published"),
            F.lit(None).cast("timestamp").alias("updated"),
        )
    )


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse every body exactly once into rows of items or one reject row.

    Output: ``feed_url, fetched_at, item_pos, it, body`` where ``it`` is a
    struct with ``reason`` (NULL for an item; 'empty', 'malformed' or
    'not_a_feed' for a rejected snapshot) and the item fields, and
    ``body`` is the original text on reject rows only.  Items and
    rejects are told apart by the generated column only, so Catalyst cannot
    move the split below the parse and parse a body twice.
    """
    body = F.col("body")
    blank = body.isNull() | body.rlike(r"^\s*$")
    doc = F.when(~blank, F.from_xml(body, FEED_XML_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt"}))
    root = F.regexp_extract(body, ROOT_ELEMENT, 2)
    markup = F.regexp_replace(body, NOT_MARKUP, "")
    whole = _one_root(markup, F.regexp_extract(body, ROOT_ELEMENT, 1))
    root = F.when((root != "feed") | markup.rlike(ATOM_ROOT), root)
    parsed = snapshots.select(
        "feed_url", "fetched_at", "body", blank.alias("blank"), doc.alias("doc"), root.alias("root"), whole.alias("whole")
    )
    rows = (
        F.when(F.col("blank"), _reject(F.lit("empty")))
        .when(F.col("doc._corrupt").isNotNull() | ~F.col("whole"), _reject(F.lit("malformed")))
        .when(F.col("root") == "rss", F.transform(F.coalesce(F.col("doc.channel.item"), F.array()), _rss_item))
        .when(F.col("root") == "feed", F.transform(F.coalesce(F.col("doc.entry"), F.array()), _atom_entry))
        .otherwise(_reject(F.lit("not_a_feed")))
    )
    exploded = parsed.select("feed_url", "fetched_at", "body", F.posexplode(rows).alias("item_pos", "it"))
    # Keep the body only on reject rows, so items never repeat their body.
    return exploded.select(
        "feed_url", "fetched_at", "item_pos", "it", F.when(F.col("it.reason").isNotNull(), F.col("body")).alias("body")
    )


def items_of(parsed: DataFrame) -> DataFrame:
    """Items of both formats in one typed table, with the feed's market."""
    return parsed.where(F.col("it.reason").isNull()).select(
        "feed_url",
        "fetched_at",
        F.col("item_pos").cast("int").alias("item_pos"),
        *[F.col(f"it.{c}").alias(c) for c in ITEM_COLUMNS[3:]],
        market_of(F.col("feed_url")).alias("market"),
    )


def rejects_of(parsed: DataFrame) -> DataFrame:
    """Snapshots whose body yields no feed, with the reason and the original body."""
    return parsed.where(F.col("it.reason").isNotNull()).select("feed_url", "fetched_at", F.col("it.reason").alias("reason"), "body")


def feed_items(snapshots: DataFrame) -> DataFrame:
    """All items of distinct snapshots, both formats, with market."""
    return items_of(parse_snapshots(distinct_snapshots(snapshots)))


def feed_rejects(snapshots: DataFrame) -> DataFrame:
    return rejects_of(parse_snapshots(distinct_snapshots(snapshots)))


def rss_items(snapshots: DataFrame) -> DataFrame:
    """Items of RSS bodies only (root element ``rss``)."""
    return _only(snapshots, "rss")


def atom_entries(snapshots: DataFrame) -> DataFrame:
    """Entries of Atom bodies only (root element ``feed``)."""
    return _only(snapshots, "feed")


def _only(snapshots: DataFrame, root: str) -> DataFrame:
    marked = distinct_snapshots(snapshots).withColumn("_root", F.regexp_extract(F.col("body"), ROOT_ELEMENT, 2))
    return items_of(parse_snapshots(marked.where(F.col("_root") == root).drop("_root"))).drop("market")


def feed_link_ids(items: DataFrame) -> DataFrame:
    """Every stripped link seen in the feeds with its listing id, count and first fetch."""
    link = strip_text(F.col("link"))
    seen = items.select(link.alias("link"), "fetched_at").where(F.col("link").isNotNull() & (F.col("link") != ""))
    return seen.groupBy("link").agg(
        F.count(F.lit(1)).alias("n_items"), F.min("fetched_at").alias("first_fetched_at")
    ).select("link", F.sha2(F.col("link"), 256).alias("listing_id"), "n_items", "first_fetched_at")
