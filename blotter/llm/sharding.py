"""Shards of near-equal size, by a K-d tree over document metadata.

Every node of the tree is cut at a weighted median along the metadata
dimension in which it is widest, until each leaf holds one shard's bytes.
Medians come from histograms that Spark aggregates for all nodes of a level
at once.  Equal texts share all dimensions and so always share a shard.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.staging import read_table, stage

ROW_OVERHEAD = 16
DIMENSIONS = ("by_length", "by_source", "by_lang")
#: A coordinate is a class of the dimension (10 bits) and a hash of the text (24 bits).
CLASSES, HASH_BITS, STEP_BITS = 1024, 24, 12
#: Rows numbered by one task at a time.
NUMBERED_ROWS = 100_000


@dataclass
class Node:
    """A box of the tree that still holds ``shards`` shards, or its cut."""

    shards: int
    first: int
    weight: float = 0
    cut: tuple[str, int] | None = None
    below: Node | None = None
    above: Node | None = None

    def leaf_of(self) -> Column:
        """The leaf of a row, named by its first shard."""
        if not self.cut:
            return F.lit(self.first)
        return F.when(F.col(self.cut[0]) <= self.cut[1], self.below.leaf_of()).otherwise(self.above.leaf_of())


def _coordinates(groups: DataFrame) -> DataFrame:
    part = lambda k: F.pmod(F.xxhash64("same", F.lit(k)), F.lit(1 << HASH_BITS))
    place = lambda cls, k: (F.pmod(cls, F.lit(CLASSES)) * (1 << HASH_BITS) + part(k)).cast("long")
    length = F.floor(F.log2(F.col("length").cast("double")) * 24).cast("long")
    return groups.select("same", "weight", place(length, 1).alias("by_length"),
                         place(F.xxhash64("source"), 2).alias("by_source"), place(F.xxhash64("lang"), 3).alias("by_lang"))


def _histogram(groups: DataFrame, tree: Node, cut_along: dict[int, str], within: dict[int, tuple[int, int]],
               shift: int) -> dict[int, list[tuple[int, float]]]:
    """Weight per node and step of its dimension, in order, inside the given range of each node."""
    along = F.lit(None).cast("long")
    inside = F.lit(False)
    for node, name in cut_along.items():
        low, high = within[node]
        here = F.col("node") == node
        along = F.when(here, F.col(name)).otherwise(along)
        inside = inside | (here & F.col(name).between(low, high))
    rows = (groups.withColumn("node", tree.leaf_of()).where(inside)
            .groupBy("node", F.shiftright(along, shift).alias("step")).agg(F.sum("weight").alias("w")).collect())
    out = defaultdict(list)
    for node, step, weight in sorted((r["node"], r["step"], float(r["w"])) for r in rows):
        out[node].append((step, weight))
    return out


def grow_tree(groups: DataFrame, shards: int) -> Node:
    """Cut all nodes of a level at once until each leaf is one shard."""
    root = Node(shards, 0)
    open_nodes = {0: root} if shards > 1 else {}
    spread = None
    while open_nodes:
        ends = [f(F.shiftright(d, HASH_BITS)).alias(f"{n}_{d}") for d in DIMENSIONS for n, f in (("lo", F.min), ("hi", F.max))]
        boxes = {r["node"]: r for r in groups.withColumn("node", root.leaf_of()).groupBy("node")
                 .agg(F.sum("weight").alias("w"), *ends).collect()}
        if not boxes:
            return root
        widths = {n: {d: b[f"hi_{d}"] - b[f"lo_{d}"] for d in DIMENSIONS} for n, b in boxes.items()}
        spread = spread or {d: max(widths[0][d], 1) for d in DIMENSIONS}
        live = {n: node for n, node in open_nodes.items() if n in boxes}
        along = {n: max(DIMENSIONS, key=lambda d: widths[n][d] / spread[d]) for n in live}
        want = {n: float(boxes[n]["w"]) * (node.shards // 2) / node.shards for n, node in live.items()}
        within = {n: (0, CLASSES << HASH_BITS) for n in live}
        cuts: dict[int, int] = {}
        for shift in (HASH_BITS, HASH_BITS - STEP_BITS, HASH_BITS - 2 * STEP_BITS):
            found = _histogram(groups, root, along, within, shift)
            for n, steps in found.items():
                before = 0.0
                for step, weight in steps:
                    if before + weight >= want[n] or step == steps[-1][0]:
                        break
                    before += weight
                # The median lies in this step; the last step goes to the side that it suits better.
                cuts[n] = (step << shift) + ((1 << shift) - 1 if before + weight - want[n] <= want[n] - before else -1)
                want[n] -= before
                within[n] = (step << shift, (step + 1 << shift) - 1)
        open_nodes = {}
        for n, node in live.items():
            half = node.shards // 2
            node.cut = along[n], cuts[n]
            node.below, node.above = Node(half, node.first), Node(node.shards - half, node.first + half)
            open_nodes |= {c.first: c for c in (node.below, node.above) if c.shards > 1}
    return root


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every document.

    ``size`` is the text's UTF-8 length plus 16; a null text counts as no
    bytes and has checksum null.  Equal texts are never parted, so a text
    whose copies exceed a shard's share gets a shard of its own and the rest
    is spread over the others.  ``slot`` numbers each shard's rows from 0.
    ``docs`` needs doc_id, text, source and lang; other columns are ignored.
    An empty table gives an empty result.
    """
    text = F.col("text").cast("binary")
    rows = stage(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), "source", "lang",
        # A null text equals no other, so its row is a group of its own.
        F.when(F.col("text").isNull(), F.concat(F.lit("n"), F.col("doc_id").cast("string")))
        .otherwise(F.concat_ws(".", F.xxhash64("text"), F.crc32(text), F.octet_length("text"))).alias("same")),
        "shard-rows")
    groups = stage(_coordinates(rows.groupBy("same").agg(
        F.sum("size").alias("weight"), F.max("size").alias("length"), F.min("source").alias("source"),
        F.min("lang").alias("lang"))), "shard-groups")
    left = groups.agg(F.sum("weight")).first()[0] or 0
    large: list[str] = []
    for g in groups.orderBy(F.desc("weight"), "same").select("same", "weight").limit(shards - 1).collect():
        if g["weight"] * (shards - len(large)) <= left:
            break
        large.append(g["same"])
        left -= g["weight"]
    alone = {same: shards - 1 - k for k, same in enumerate(large)}
    rest = groups.where(~F.col("same").isin(large)) if large else groups
    shard = grow_tree(rest, shards - len(large)).leaf_of()
    for same, k in alone.items():
        shard = F.when(F.col("same") == same, F.lit(k)).otherwise(shard)
    dealt = stage(rows.join(groups.select("same", shard.cast("int").alias("shard")), "same")
                  .select("doc_id", "size", "text_crc32", "shard"), "shard-dealt")
    return number_rows(dealt)


def number_rows(dealt: DataFrame) -> DataFrame:
    """Add ``slot``, counting each shard's rows from 0 in bounded parts."""
    parts = max(1, dealt.count() // NUMBERED_ROWS)
    rows = dealt.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (rows.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
              .select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("doc_id"))
    return (rows.join(counts, ["shard", "_part"]).withColumn("slot", (place - 1 + F.col("_before")).cast("long"))
            .drop("_part", "_before"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document's place among ``shards`` shards of near-equal bytes."""
    return shard_by_bytes(read_table(spark, data_dir, "documents"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
