"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.staging import stage

#: Parts into which the links of one node are dealt.
SPOTS = 256


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component``: the smallest node reachable from each linked node.

    ``links`` holds pairs of longs in any direction, repeated or not.  Nodes
    without links to others, and links with a null end, are left out.  Each
    round points neighbours at the smallest node they know of; the rounds end
    when the links no longer change, after about log(nodes) rounds.  Every
    round is written to shared storage, so nothing is recomputed from the start.
    """
    hi, lo = F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")
    now = stage(links.where(F.col(a) != F.col(b)).select(hi, lo).distinct(), "links")
    seen = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if mark == seen or not mark[0]:
            return now.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                now.select("lo", "lo").distinct())
        seen = mark
        # Only a neighbour that isn't the smallest around has a smaller one to offer.  A node of many
        # links is asked once per spot, so its links are spread over as many tasks.
        spotted = now.withColumn("spot", F.pmod(F.xxhash64("hi"), F.lit(SPOTS)))
        lower = now.groupBy("hi").agg(F.min("lo").alias("m")).withColumnRenamed("hi", "lo")
        answers = spotted.select("lo", "spot").distinct().join(lower, "lo")
        large = spotted.join(answers, ["lo", "spot"], "left").select("hi", F.coalesce("m", "lo").alias("lo")).distinct()
        root = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(root, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .union(root).distinct())
        now = stage(small, "links")


def local_roots(linked: np.ndarray) -> np.ndarray:
    """Index of the first row reachable from each row of a symmetric boolean matrix."""
    n = len(linked)
    root = np.full(n, -1)
    for start in range(n):
        if root[start] >= 0:
            continue
        root[start] = start
        front = np.array([start])
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
            root[front] = start
    return root
