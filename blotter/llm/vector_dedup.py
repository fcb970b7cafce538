"""Near-duplicate vectors by Euclidean (p-stable) hashing and exact cosine checks.

Vectors are scaled to length one.  Each table hashes a vector to the rounded
places of several random projections; vectors that meet in a bucket of any
table are compared exactly.  Buckets of any size are split into block pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import connected_components, local_roots
from blotter.llm.shingles import mix
from blotter.llm.staging import block_pairs, map_blocks, read_table, stage

#: With these, two vectors of cosine 0.95 meet in a table with probability
#: 0.09 and in one of the tables with 0.95, at 0.98 with 0.24 and 0.999;
#: unrelated ones meet in a table with probability 0.000002.
TABLES = 32
PROJECTIONS = 18
WIDTH = 2.0
BLOCK_ROWS = 1024


def bucket_hashes(rows: np.ndarray, seed: int = 11) -> np.ndarray:
    """One bucket number per row and table."""
    random = np.random.default_rng(seed)
    lines = random.standard_normal((rows.shape[1], TABLES * PROJECTIONS))
    places = np.floor((rows @ lines + random.uniform(0, WIDTH, TABLES * PROJECTIONS)) / WIDTH)
    places = places.astype(np.int64).view(np.uint64).reshape(len(rows), TABLES, PROJECTIONS)
    h = np.full((len(rows), TABLES), rows.shape[1], np.uint64)
    for k in range(PROJECTIONS):
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + places[:, :, k])
    return h.view(np.int64)


def _hashed(vectors: DataFrame) -> DataFrame:
    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, group in frame.groupby(frame["unit"].map(len)):
                yield group.assign(buckets=list(bucket_hashes(np.stack(group["unit"].to_list()))))

    return vectors.mapInPandas(hashed, "class_id long, copies long, unit array<double>, buckets array<long>")


def near_duplicate_vectors(table: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every vector.

    Vectors link when the cosine of their double-precision values reaches
    ``cosine``; labels and other columns play no part.  ``n_links`` counts
    the other vectors linked directly, ``component_id`` is the smallest
    vec_id reachable by links and ``kept`` marks it.  Vectors that are null,
    zero or hold null or non-finite parts link with nothing, and neither do
    vectors of different lengths.  Equal vectors are compared once.
    """
    rows = table.select("vec_id", F.col("embedding").cast("array<double>").alias("e"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    # Dividing by the largest part first keeps the squares within the range of a double.
    valid = (rows.where(F.col("e").isNotNull()).where(F.forall("e", finite))
             .withColumn("top", F.array_max(F.transform("e", F.abs))).where("top > 0")
             .withColumn("e", F.expr("transform(e, x -> x / top + 0D)")))
    valid = valid.withColumn("norm", F.expr("sqrt(aggregate(e, 0D, (s, x) -> s + x * x))"))
    valid = valid.select("vec_id", F.expr("transform(e, x -> x / norm)").alias("unit"))
    keys = stage(valid.select("vec_id", F.sha2(F.to_json(F.struct("unit")).cast("binary"), 256).alias("same"), "unit"),
                 "vector-keys")
    classes = keys.groupBy("same").agg(F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("copies"),
                                       F.any_value("unit").alias("unit"))
    hashed = stage(_hashed(classes.select("class_id", "copies", "unit")), "vector-buckets")
    places = hashed.select("class_id", F.posexplode("buckets").alias("table_no", "bucket"))
    shared = places.groupBy("table_no", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")

    def compare(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        unit, met, ids = np.stack(rows["unit"]), np.stack(rows["buckets"]), rows["class_id"]
        linked = unit @ unit.T >= cosine
        np.fill_diagonal(linked, False)
        if not linked.any():
            return {"class_id": ids[:0], "n": ids[:0], "root": ids[:0]}
        root = local_roots(linked)
        first, second = rows["block_pair"][0].split("-")
        if first != second:  # pairs within one block are counted where it meets itself
            linked &= rows["block"][:, None] != rows["block"][None, :]
        for earlier in range(rows["table_no"][0]):  # a pair counts in the first table where it meets
            linked &= met[:, earlier][:, None] != met[:, earlier][None, :]
        n = (linked @ rows["copies"].astype(np.float64)).astype(np.int64)
        some = (n > 0) | (root != np.arange(len(ids)))
        return {"class_id": ids[some], "n": n[some], "root": ids[root][some]}

    pairs = block_pairs(places.join(shared, ["table_no", "bucket"]), ["table_no", "bucket"], "class_id", BLOCK_ROWS)
    links = stage(map_blocks(pairs.join(hashed, "class_id"), ["table_no", "bucket", "block_pair"], compare,
                             "class_id long, n long, root long"), "vector-links")
    counted = links.groupBy("class_id").agg(F.sum("n").alias("n"))
    found = connected_components(links, "class_id", "root")
    by_class = (classes.select("same", "class_id", "copies").join(counted, "class_id", "left")
                .join(found, F.col("class_id") == F.col("node"), "left")
                .select("same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "class_id").alias("component_id")))
    return (rows.select("vec_id").join(keys.select("vec_id", "same"), "vec_id", "left").join(by_class, "same", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes over the whole embeddings table."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
