"""Read input tables, write intermediate tables, and split large groups into blocks.

Intermediate tables go to the shared folder named by ``spark.checkpoint.dir``,
so a lost executor costs only the tasks that it ran.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from weakref import WeakKeyDictionary

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import new_run_dir, table_path

#: Hash positions in a key filter: the broadcast table has at most this many rows.
FILTER_POSITIONS = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stage`` returned, once all that reads them is written itself."""
    for table in tables:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def _position(column: Column) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_POSITIONS))


def keep_likely(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose key may be among ``wanted[key]``, without a shuffle of ``df``.

    Keys are compared by one of ``FILTER_POSITIONS`` hash positions, so the
    broadcast side is bounded.  No wanted row is lost; a few others stay and
    the caller's own join drops them.
    """
    positions = wanted.select(_position(F.col(key)).alias("_position")).distinct()
    return df.join(F.broadcast(positions), _position(df[key]) == positions["_position"], "left_semi")


def split_likely(df: DataFrame, key: str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that ``keep_likely`` keeps, and all others: no key of these is among ``wanted[key]``.

    A change to the wanted rows then moves few others over the network.
    """
    positions = F.broadcast(wanted.select(_position(F.col(key)).alias("_position")).distinct())
    part = lambda how: df.join(positions, _position(df[key]) == positions["_position"], how)
    return part("left_semi"), part("left_anti")


def block_pairs(df: DataFrame, group: Sequence[str], row_id: str, block_rows: int,
                size_class: str | None = None) -> DataFrame:
    """Deal each group's rows to pairs of blocks of about ``block_rows`` rows.

    Any two rows of a group meet in a block pair, so a group of any size is
    compared by many bounded tasks.  With ``size_class`` only rows whose
    classes differ by one at most meet.  Adds ``block_pair`` (a key within
    the group) and ``block`` (the row's own block in it).
    """
    cls = F.col(size_class).cast("long") if size_class else F.lit(0).cast("long")
    rows = df.withColumn("_class", cls)
    keys = [*group, "_class"]
    counts = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias("_blocks"))
    near = counts
    if size_class:
        beside = lambda step, name: counts.select(*group, (F.col("_class") + step).alias("_class"),
                                                  F.col("_blocks").alias(name))
        near = (counts.join(beside(-1, "_above"), keys, "left").join(beside(1, "_below"), keys, "left")
                .fillna(0, ["_above", "_below"]))
    else:
        near = counts.withColumns({"_above": F.lit(0), "_below": F.lit(0)})
    own = F.pmod(F.xxhash64(row_id, F.lit(7)), F.col("_blocks")).cast("int")
    name = lambda c, b: F.concat_ws(".", c, b)
    upto = lambda n: F.when(F.col(n) > 0, F.sequence(F.lit(0), F.col(n) - 1)).otherwise(F.array().cast("array<int>"))
    c = F.col("_class")
    pairs = F.concat(
        F.transform(upto("_blocks"), lambda b: F.concat_ws("-", name(c, F.least(b, F.col("_own"))),
                                                          name(c, F.greatest(b, F.col("_own"))))),
        F.transform(upto("_above"), lambda b: F.concat_ws("-", name(c, F.col("_own")), name(c + 1, b))),
        F.transform(upto("_below"), lambda b: F.concat_ws("-", name(c - 1, b), name(c, F.col("_own")))))
    return (rows.join(near, keys).withColumn("_own", own)
            .withColumn("block", name(c, F.col("_own"))).withColumn("block_pair", F.explode(pairs))
            .drop("_class", "_blocks", "_above", "_below", "_own"))


def map_blocks(df: DataFrame, keys: Sequence[str], compute: Callable[[dict[str, np.ndarray]], dict[str, np.ndarray]],
               schema: str) -> DataFrame:
    """Call ``compute`` with the columns of each bounded set of rows that share ``keys``.

    Like a grouped pandas function, but thousands of small groups cost one
    pass over each partition and not one call of the worker each.
    """
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: pd.DataFrame | None = None
        for frame in _with_end(frames):
            last = frame is None
            if not last:
                rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            if rest is None or not len(rest):
                continue
            key = rest["_run"].to_numpy()
            edges = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1)] + [len(rest)] * last
            columns = {c: rest[c].to_numpy() for c in rest.columns}
            out = [compute({c: v[a:b] for c, v in columns.items()}) for a, b in zip(edges[:-1], edges[1:])]
            if out:
                yield pd.DataFrame({n: np.concatenate([o[n] for o in out]) for n in names})
            rest = rest.iloc[edges[-1]:]

    keyed = df.withColumn("_run", F.concat_ws("|", *keys))
    return keyed.repartition("_run").sortWithinPartitions("_run").mapInPandas(run, schema)


def _with_end(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from frames
    yield None
