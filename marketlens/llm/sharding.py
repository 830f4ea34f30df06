"""Sharding through a weighted hash tree of regions, racks and shards.

A document descends the tree level by level. At each node every child draws a random number from the document's
key and its own path, divided by the weight below it; the smallest draw wins. A draw depends on nothing else, so
when weights change, documents move only into, out of or within the subtrees whose weights changed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import materialize

#: Documents of a shard are numbered in groups of about this many.
NUMBERED_TOGETHER = 50_000


class Shard(NamedTuple):
    """A shard, where it stands, and the share of documents it takes relative to the others."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, regions: int = 2, racks: int = 2) -> list[Shard]:
    """Equal shards numbered from 0, dealt over the regions and over each region's racks."""
    return [Shard(i, f"region{i % regions}", f"rack{i // regions % racks}") for i in range(shards)]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard. It stands in a region of its own, so that documents move only into it."""
    number = max(shard.number for shard in tree) + 1
    return [*tree, Shard(number, f"region of {number}", "rack0", weight)]


def _draw(key: Column, path: Column, weight: Column) -> Column:
    """An exponential draw: the smallest of several belongs to a child as often as its weight says."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("shard"), path, key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.ln(uniform) / weight


def place(key: Column, tree: list[Shard]) -> Column:
    """The number of the shard that ``key`` belongs to. Shards of weight zero take nothing."""
    at = F.lit("")
    paths = [("", f"/{s.region}", f"/{s.region}/{s.rack}", f"/{s.region}/{s.rack}/{s.number}") for s in tree]
    for level in range(3):
        below: dict[str, dict[str, float]] = {}
        for path, shard in zip(paths, tree):
            if shard.weight > 0:
                weights = below.setdefault(path[level], {})
                weights[path[level + 1]] = weights.get(path[level + 1], 0.0) + shard.weight
        children = F.create_map(*(column for parent, weights in below.items() for column in (
            F.lit(parent), F.array(*(F.struct(F.lit(child).alias("path"), F.lit(weight).alias("weight")) for child, weight in weights.items())))))
        draws = F.transform(F.element_at(children, at), lambda c: F.struct(_draw(key, c["path"], c["weight"]).alias("draw"), c["path"].alias("path")))
        at = F.array_min(draws)["path"]
    return F.substring_index(at, "/", -1).cast("int")


def shard_documents(docs: DataFrame, tree: list[Shard], next_tree: list[Shard] | None = None, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Each document's shard and its place there: ``doc_id, size, text_crc32, shard, slot, grown_shard``.

    The id and the tree alone decide the shard, so repeated ids lie together, as do all null ids. ``size`` is the text in
    UTF-8 bytes plus 1 and ``text_crc32`` its checksum; a null text counts as empty. ``slot`` numbers the documents of
    each shard from 0 without gaps, in an order that depends on their ids and texts only. ``grown_shard`` is the shard
    after a change to ``next_tree``, null without one. An empty table gives no rows; further columns are ignored.
    """
    key, text = F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    columns = ["doc_id", "size", "text_crc32", "shard", "grown_shard"]
    placed = docs.select(key.alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         place(key, tree).alias("shard"), (place(key, next_tree) if next_tree else F.lit(None).cast("int")).alias("grown_shard"))
    # Rows alike in all columns are counted, and become single rows again once they have their numbers.
    alike = materialize(placed.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")), "sharded")
    groups = max(1, alike.count() // NUMBERED_TOGETHER)
    grouped = alike.withColumn("_group", F.pmod(F.xxhash64(F.lit("slot"), *columns), F.lit(groups)))
    before = lambda total, window: F.coalesce(F.sum(total).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # A few numbers per shard and group: how many documents earlier groups hold.
    starts = materialize(grouped.groupBy("shard", "_group").agg(F.sum("_copies").alias("_held")).select(
        "shard", "_group", before("_held", Window.partitionBy("shard").orderBy("_group")).alias("_start")), "shard-groups")
    first = F.col("_start") + before("_copies", Window.partitionBy("shard", "_group").orderBy("doc_id", "size", "text_crc32"))
    numbered = grouped.join(starts, ["shard", "_group"]).withColumn("_first", first)
    # Many copies are spread in two steps, so that no row carries a long list.
    step = F.lit(10_000).cast("long")
    parts = numbered.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, step)))
    each = F.sequence(F.col("_part"), F.least(F.col("_part") + step, F.col("_copies")) - 1)
    return parts.withColumn("_copy", F.explode(each)).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_first") + F.col("_copy")).alias("slot"), "grown_shard")
