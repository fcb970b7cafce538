"""Exact and approximate quantiles, and interquartile-range fences.

Exact quantiles use distributed histogram refinement instead of collecting
every distinct value into one task: each pass buckets the candidate range of
every target into ``bins`` buckets with one aggregation (partial counts on
the map side, at most ``targets x bins`` rows to the driver), keeps the bucket
holding the target rank, and narrows the range to that bucket's actual
minimum and maximum.  When the candidate bucket holds one value, or few
enough rows, the answer is read off exactly.  Memory stays bounded however
many distinct values the column has, and a hot value holding a third of the
rows resolves in one pass because its bucket's minimum equals its maximum.

The q-quantile is the smallest value v with at least ``q * N`` of the N
non-null values ``<= v``: always a real data value, never interpolated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUANTILE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType(), False),
    T.StructField("prob", T.DoubleType(), False),
    T.StructField("value", T.DoubleType(), True),
])

FENCE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType(), False),
    T.StructField("q1", T.DoubleType(), True),
    T.StructField("q3", T.DoubleType(), True),
    T.StructField("lo", T.DoubleType(), True),
    T.StructField("hi", T.DoubleType(), True),
])


def long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` for every non-null value of ``cols``."""
    return (df.select(*[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot([], list(cols), "column_name", "value")
            .where(F.col("value").isNotNull()))


@dataclass
class _Target:
    column: str
    prob: float
    rank: int
    lo: float | None = None
    hi: float | None = None
    below: int = 0
    rows: int = 0
    value: float | None = None
    done: bool = False


def _target_rank(prob: float, n: int) -> int:
    return max(1, math.ceil(Fraction(str(prob)) * n))


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.25, 0.75),
                    bins: int = 4096, finish_rows: int = 100_000,
                    max_passes: int = 64) -> list[tuple[str, float, float | None]]:
    """Exact lower quantiles of each column; ``[(column_name, prob, value)]``.

    Each pass is one distributed aggregation over the values still in play;
    the values are kept (memory, spilling to disk) for the few passes.
    """
    values = long_values(df, cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _exact_quantiles(values, cols, probs, bins, finish_rows, max_passes)
    finally:
        values.unpersist()


def _exact_quantiles(values: DataFrame, cols, probs, bins, finish_rows, max_passes):
    stats = {r["column_name"]: r for r in
             values.groupBy("column_name").agg(F.count("*").alias("n"), F.min("value").alias("lo"),
                                               F.max("value").alias("hi")).collect()}
    targets: list[_Target] = []
    for c in cols:
        for p in probs:
            s = stats.get(c)
            if s is None or s["n"] == 0:
                targets.append(_Target(c, p, 0, done=True))
                continue
            t = _Target(c, p, _target_rank(p, s["n"]), s["lo"], s["hi"], 0, s["n"])
            if t.lo == t.hi:
                t.value, t.done = t.lo, True
            targets.append(t)

    for _ in range(max_passes):
        open_targets = [(i, t) for i, t in enumerate(targets) if not t.done]
        if not open_targets:
            break
        small = [(i, t) for i, t in open_targets if t.rows <= finish_rows]
        large = [(i, t) for i, t in open_targets if t.rows > finish_rows]
        if small:
            _finish(values, small)
        if large:
            _refine(values, large, bins)
    for t in targets:
        if not t.done:
            raise RuntimeError(f"quantile of {t.column} did not converge")
    return [(t.column, float(t.prob), t.value) for t in targets]


def _in_range(t: _Target):
    return (F.col("column_name") == t.column) & F.col("value").between(t.lo, t.hi)


def _refine(values: DataFrame, open_targets, bins: int) -> None:
    tagged = []
    for i, t in open_targets:
        width = t.hi - t.lo
        bucket = F.least(F.floor((F.col("value") - F.lit(t.lo)) / F.lit(width) * F.lit(bins)),
                         F.lit(bins - 1)).cast("int")
        tagged.append(F.when(_in_range(t), F.struct(F.lit(i).alias("t"), bucket.alias("b"))))
    hist = (values.select(F.explode(F.array(*tagged)).alias("k"), "value")
            .where(F.col("k").isNotNull())
            .groupBy(F.col("k.t").alias("t"), F.col("k.b").alias("b"))
            .agg(F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
            .collect())
    by_target: dict[int, list] = {}
    for r in hist:
        by_target.setdefault(r["t"], []).append(r)
    for i, t in open_targets:
        running = t.below
        for r in sorted(by_target.get(i, []), key=lambda r: r["b"]):
            if running + r["n"] >= t.rank:
                t.below, t.lo, t.hi, t.rows = running, r["lo"], r["hi"], r["n"]
                if t.lo == t.hi:
                    t.value, t.done = t.lo, True
                break
            running += r["n"]


def _finish(values: DataFrame, open_targets) -> None:
    cond = None
    tagged = []
    for i, t in open_targets:
        tagged.append(F.when(_in_range(t), F.lit(i)))
        cond = _in_range(t) if cond is None else cond | _in_range(t)
    counts = (values.where(cond)
              .select(F.explode(F.array(*tagged)).alias("t"), "value")
              .where(F.col("t").isNotNull())
              .groupBy("t", "value").count().collect())
    by_target: dict[int, list] = {}
    for r in counts:
        by_target.setdefault(r["t"], []).append(r)
    for i, t in open_targets:
        running = t.below
        for r in sorted(by_target.get(i, []), key=lambda r: r["value"]):
            running += r["count"]
            if running >= t.rank:
                t.value, t.done = r["value"], True
                break


def quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.25, 0.75),
              rel_error: float = 0.0) -> DataFrame:
    """``column_name, prob, value`` rows; exact when ``rel_error`` is 0."""
    spark = df.sparkSession
    if rel_error > 0:
        return approx_quantiles(df, cols, probs, accuracy=max(1, int(math.ceil(1.0 / rel_error))))
    rows = exact_quantiles(df, cols, probs)
    return spark.createDataFrame(rows, QUANTILE_SCHEMA)


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.25, 0.75),
                     accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate quantiles (rank error about ``N / accuracy``).

    Every result is an actual value of the column.
    """
    values = long_values(df, cols)
    agg = values.groupBy("column_name").agg(
        F.percentile_approx("value", list(probs), accuracy).alias("qs"))
    return agg.select(
        "column_name",
        F.posexplode("qs").alias("i", "value"),
    ).select(
        "column_name",
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("prob"),
        F.col("value").cast("double").alias("value"),
    )


def fences_from_quartiles(rows: Sequence[tuple[str, float, float | None]],
                          factor: float = 1.5) -> dict[str, tuple[float, float, float, float]]:
    """``{column: (q1, q3, lo, hi)}`` from exact quartile rows."""
    by_col: dict[str, dict[float, float | None]] = {}
    for col, prob, value in rows:
        by_col.setdefault(col, {})[prob] = value
    out = {}
    for col, qs in by_col.items():
        q1, q3 = qs.get(0.25), qs.get(0.75)
        if q1 is None or q3 is None:
            out[col] = (q1, q3, None, None)
            continue
        iqr = q3 - q1
        out[col] = (q1, q3, q1 - factor * iqr, q3 + factor * iqr)
    return out


def iqr_fences(df: DataFrame, cols: Sequence[str] = ("lon", "lat"),
               factor: float = 1.5) -> dict[str, tuple[float, float, float, float]]:
    """Per column, ``lo = q1 - factor * (q3 - q1)`` and ``hi = q3 + factor * (q3 - q1)``."""
    return fences_from_quartiles(exact_quantiles(df, cols, (0.25, 0.75)), factor)


def fences_frame(spark: SparkSession, fences: dict[str, tuple]) -> DataFrame:
    """The fences as a ``column_name, q1, q3, lo, hi`` DataFrame."""
    return spark.createDataFrame([(c, *v) for c, v in fences.items()], FENCE_SCHEMA)


def filter_within_fences(df: DataFrame, fences: dict[str, tuple]) -> DataFrame:
    """Rows inside every column's fences, bounds inclusive; nulls drop out."""
    cond = F.lit(True)
    for col, (_, _, lo, hi) in fences.items():
        if lo is None or hi is None:
            cond = F.lit(False)
            break
        cond = cond & F.col(col).between(F.lit(lo), F.lit(hi))
    return df.where(cond)


def filter_iqr_outliers(df: DataFrame, cols: Sequence[str] = ("lon", "lat"), factor: float = 1.5,
                        fence_source: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` inside every column's IQR fences, bounds inclusive.

    Fences come from ``fence_source`` (default ``df`` itself), all computed
    on that unfiltered table, never on each other's result.
    """
    source = df if fence_source is None else fence_source
    return filter_within_fences(df, iqr_fences(source.select(*cols), cols, factor))
