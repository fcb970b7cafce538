"""Exact search for the highest inner products, pruned by segment statistics.

A vector is cut into segments of which the mean and the deviation are kept.
They bound the distance of two vectors from below, and so their inner
product from above.  Few segments rule out most rows cheaply, more segments
most of the others, and only the survivors are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.staging import read_table

#: Queries held by every task at once; more are answered in further passes.
QUERY_BLOCK = 4096
ROW_BLOCK = 2048
#: Queries compared with a block of rows at once, which bounds a task's memory.
QUERY_SLICE = 64
SEGMENTS = (4, 16)
#: Whole numbers below this are exact as doubles.
EXACT = float(1 << 53)


def segment_statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations per segment, scaled so that products of rows bound inner products."""
    parts = np.array_split(rows, min(segments, rows.shape[1]), axis=1)
    scale = [np.sqrt(p.shape[1]) for p in parts]
    return np.stack([s * p.mean(axis=1) for s, p in zip(scale, parts)]
                    + [s * p.std(axis=1) for s, p in zip(scale, parts)], axis=1)


def inner_products(a: np.ndarray, b: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Products of the rows ``a[q]`` and ``b[r]`` of whole numbers, exact within the range of a long."""
    largest = max(np.abs(a).max(initial=0), 1) * max(np.abs(b).max(initial=0), 1) * a.shape[1]
    if largest >= EXACT:
        return np.array([sum(int(x) * int(y) for x, y in zip(a[i], b[j])) for i, j in zip(q, r)], dtype=object).clip(
            -(1 << 63), (1 << 63) - 1).astype(np.int64)
    if len(q) * 16 > len(a) * len(b):
        # For many pairs a product of the matrices is faster than gathering their rows.
        return (a @ b.T)[q, r].astype(np.int64)
    return np.einsum("ij,ij->i", a[q], b[r]).astype(np.int64)


class TopProducts:
    """The best ``k`` rows found so far for each of a few queries."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, k: int) -> None:
        self.ids, self.rows, self.k = ids, rows, k
        self.statistics = [segment_statistics(rows, s) for s in SEGMENTS]
        self.found = np.empty((0, 3), np.int64)
        self.least = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, rows: np.ndarray, statistics: list[np.ndarray]) -> None:
        """Compare a block of rows; only rows that may reach a query's list are multiplied in full."""
        possible = np.ones((len(self.ids), len(ids)), bool)
        for own, theirs in zip(self.statistics, statistics):
            slack = 0.5 + 1e-9 * np.abs(own).max(initial=0) * np.abs(theirs).max(initial=0) * own.shape[1]
            possible &= own @ theirs.T + slack >= self.least[:, None]
        q, r = np.nonzero(possible)
        other = self.ids[q] != ids[r]
        q, r = q[other], r[other]
        score = inner_products(self.rows, rows, q, r)
        high = score >= self.least[q]
        q, r, score = q[high], r[high], score[high]
        found = np.concatenate([self.found, np.stack([q, score, ids[r]], axis=1)])
        found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
        first = np.searchsorted(found[:, 0], found[:, 0])
        place = np.arange(len(found)) - first
        self.found = found[place < self.k]
        last = found[place == self.k - 1]
        self.least[last[:, 0]] = last[:, 1]


def whole_vectors(table: DataFrame, scale: int) -> DataFrame:
    """``vec_id, x`` with ``x = floor(scale * component)``; rows with a null or non-finite part are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    rows = table.select("vec_id", F.col("embedding").cast("array<double>").alias("e")).where("e is not null")
    return rows.where(F.forall("e", finite)).select("vec_id", "e").selectExpr(
        "vec_id", f"transform(e, x -> double(floor({scale}D * x))) as x")


def top_products(table: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest integer inner products of each query.

    ``table`` has vec_id (distinct) and embedding.  Components become
    ``floor(scale * x)``.  Every row but the query's own is a candidate; ties
    go to the smaller vec_id; a query with fewer candidates returns them all.
    Vectors that are null or hold null or non-finite parts take no part, and
    vectors of different lengths aren't compared.  Products beyond the range
    of a long are set to its limit.
    """
    spark = table.sparkSession
    vectors = whole_vectors(table, scale)
    queries = whole_vectors(table.where(is_query), scale)
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    answers = None
    for block in range(blocks):
        mine = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        shared = spark.sparkContext.broadcast(
            {n: (g["vec_id"].to_numpy(), np.stack(g["x"].to_list())) for n, g in mine.groupby(mine["x"].map(len)) if n})

        def search(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            best = {n: [TopProducts(ids[i:i + QUERY_SLICE], rows[i:i + QUERY_SLICE], k)
                        for i in range(0, len(ids), QUERY_SLICE)] for n, (ids, rows) in shared.value.items()}
            for frame in frames:
                for n, group in frame.groupby(frame["x"].map(len)):
                    for i in range(0, len(group) if n in best else 0, ROW_BLOCK):
                        part = group.iloc[i:i + ROW_BLOCK]
                        ids, rows = part["vec_id"].to_numpy(), np.stack(part["x"].to_list())
                        statistics = [segment_statistics(rows, s) for s in SEGMENTS]
                        for b in best[n]:
                            b.add(ids, rows, statistics)
            for b in (b for some in best.values() for b in some):
                yield pd.DataFrame({"query_id": b.ids[b.found[:, 0]], "vec_id": b.found[:, 2], "score": b.found[:, 1]})

        found = vectors.mapInPandas(search, "query_id long, vec_id long, score long")
        answers = found if answers is None else answers.union(found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest products of every hundredth vector against all others."""
    return top_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
