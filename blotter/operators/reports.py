"""Counting reports over the clean incident table.

Every report is a grouped count with partial (map-side) aggregation, so a
hot key such as one address holding a third of all rows is reduced inside
each map task before the shuffle.  Sorting happens only on the small final
results.  Top-k reports break ties explicitly so results are repeatable.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import weekday_of
from blotter.functions.labels import percent_label, rounded_percent

DEFAULT_PROBE_DATES = ("2015-12-15", "2016-12-15", "2017-12-15", "2018-10-15")
DEFAULT_DISTRICTS = ("SOUTHERN", "MISSION", "NORTHERN")
PIVOT_CATEGORIES: dict[str, str] = {
    "LARCENY/THEFT": "larceny_theft",
    "ASSAULT": "assault",
    "NON-CRIMINAL": "non_criminal",
    "BURGLARY": "burglary",
    "ROBBERY": "robbery",
}


def sql_over_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Publish ``df`` as the temporary view ``name`` and run ``query`` on it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)


def sort_and_limit(df: DataFrame, keys: Sequence[Column | str], limit: int | None = None) -> DataFrame:
    """Sort by ``keys`` (columns may carry ``asc``/``desc``), optionally keeping the first rows.

    With a limit Spark keeps only each task's first rows (``TakeOrderedAndProject``).
    """
    out = df.orderBy(*keys)
    return out.limit(limit) if limit is not None else out


def counts(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Row count per key combination, ``n bigint``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def count_by_category(df: DataFrame) -> DataFrame:
    """``category, n``: non-null incident numbers per category, largest first."""
    return (df.groupBy("category").agg(F.count("incident_id").alias("n"))
            .orderBy(F.desc("n"), "category"))


def count_by_district(df: DataFrame) -> DataFrame:
    """``district, n`` largest first."""
    return counts(df, "district").orderBy(F.desc("n"), "district")


def count_by_month(df: DataFrame) -> DataFrame:
    """``year, month, n`` in time order; empty months are absent."""
    return counts(df, F.year("occurred_at").alias("year"), F.month("occurred_at").alias("month")) \
        .orderBy("year", "month")


def count_by_day(df: DataFrame) -> DataFrame:
    """``date, n`` in date order."""
    return counts(df, F.to_date("occurred_at").alias("date")).orderBy("date")


def count_by_hour(df: DataFrame) -> DataFrame:
    """``hour, n`` in hour order."""
    return counts(df, F.hour("occurred_at").alias("hour")).orderBy("hour")


def count_by_weekday(df: DataFrame) -> DataFrame:
    """``weekday, n`` with Monday = 0 and Sunday = 6."""
    return counts(df, weekday_of(F.col("occurred_at")).alias("weekday")).orderBy("weekday")


def filter_weekday(df: DataFrame, weekday: int = 6, ts: str = "occurred_at") -> DataFrame:
    """Rows on one day of the week (Monday = 0 ... Sunday = 6)."""
    return df.where(weekday_of(F.col(ts)) == weekday)


def filter_dates(df: DataFrame, dates: Sequence[str], ts: str = "occurred_at") -> DataFrame:
    """Rows whose calendar date is one of ``dates``."""
    return df.where(F.to_date(ts).isin([F.lit(d).cast("date") for d in dates]))


def filter_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` is one of ``values`` (exact match)."""
    return df.where(F.col(col).isin(list(values)))


def count_by_hour_on_dates(df: DataFrame, dates: Sequence[str] = DEFAULT_PROBE_DATES) -> DataFrame:
    """``year, date, hour, n`` for the chosen days, in time order."""
    picked = filter_dates(df, dates)
    return (counts(picked, F.to_date("occurred_at").alias("date"), F.hour("occurred_at").alias("hour"))
            .select(F.year("date").alias("year"), "date", "hour", "n")
            .orderBy("year", "date", "hour"))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows by ``order`` (ties must be broken by ``order``).

    Uses ``TakeOrderedAndProject``: each task keeps only its own top ``k``.
    """
    out = df.orderBy(*order).limit(k)
    if rank_col:
        out = out.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return out


def top_districts(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` districts with most rows; ties by label ascending."""
    return counts(df, "district").orderBy(F.desc("n"), F.asc("district")).limit(k)


def count_by_category_hour(df: DataFrame, districts: Sequence[str] = DEFAULT_DISTRICTS) -> DataFrame:
    """``category, hour, n`` pooled over the listed districts, by hour then n desc."""
    picked = filter_values(df, "district", districts)
    return (counts(picked, "category", F.hour("occurred_at").alias("hour"))
            .orderBy("hour", F.desc("n"), "category"))


def top_district_drilldown(df: DataFrame, k: int = 3) -> DataFrame:
    """Counts by category and hour over the ``k`` busiest districts.

    The rows are counted once, by district, category and hour; the busiest
    districts are then found among these few counts, ties by name.
    """
    cells = counts(df.where(F.col("district").isNotNull()), "district", "category", F.hour("occurred_at").alias("hour"))
    totals = cells.withColumn("total", F.sum("n").over(Window.partitionBy("district")))
    place = F.dense_rank().over(Window.orderBy(F.desc("total"), "district"))
    return (totals.withColumn("place", place).where(F.col("place") <= k)
            .groupBy("category", "hour").agg(F.sum("n").alias("n")).orderBy("hour", F.desc("n"), "category"))


def mean_cell_count(cells: DataFrame, by: str) -> DataFrame:
    """Mean of the non-empty cells' ``n`` per ``by`` value with a 95% interval.

    ``ci = mean -/+ 1.96 * s / sqrt(n_cells)``; null for a single cell.  The
    sample variance comes from exact integer sums,
    ``(c * sum(n^2) - sum(n)^2) / (c * (c - 1))``, so it carries no
    floating-point cancellation and does not depend on the order rows are
    added in.
    """
    exact = "decimal(38,0)"
    agg = cells.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.sum(F.col("n").cast(exact)).alias("s1"),
        F.sum((F.col("n").cast("decimal(19,0)") * F.col("n").cast("decimal(19,0)")).cast(exact)).alias("s2"),
    )
    c = F.col("n_cells")
    mean = F.col("s1").cast("double") / c
    spread = (c.cast(exact) * F.col("s2") - F.col("s1") * F.col("s1")).cast("double")
    sd = F.sqrt(spread / (c * (c - 1)).cast("double"))
    half = F.when(c > 1, F.lit(1.96) * sd / F.sqrt(c.cast("double")))
    return agg.select(by, "n_cells", mean.alias("mean"),
                      (mean - half).alias("ci_lo"),
                      (mean + half).alias("ci_hi")).orderBy(by)


def pivot_year_month(monthly: DataFrame) -> DataFrame:
    """Year rows by month columns ``m01 .. m12``; empty cells are null."""
    cols = [F.max(F.when(F.col("month") == m, F.col("n"))).alias(f"m{m:02d}") for m in range(1, 13)]
    return monthly.groupBy("year").agg(*cols).orderBy("year")


def pivot_hour_category(cells: DataFrame, categories: Mapping[str, str] = PIVOT_CATEGORIES) -> DataFrame:
    """Hour rows by one column per listed category; empty cells are null.

    Every hour with any cell appears, even when no listed category has one.
    """
    cols = [F.max(F.when(F.col("category") == label, F.col("n"))).alias(name)
            for label, name in categories.items()]
    return cells.groupBy("hour").agg(*cols).orderBy("hour")


def category_share(df: DataFrame) -> DataFrame:
    """``category, n, pct, pct_label``: percent of all rows, largest first.

    The total is a window over the grouped rows (one per category).
    """
    grouped = df.groupBy("category").agg(F.count("incident_id").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    pct = rounded_percent(F.col("n"), total)
    return (grouped.select("category", "n", pct.alias("pct"))
            .withColumn("pct_label", percent_label(F.col("pct")))
            .orderBy(F.desc("n"), "category"))


def first_rows(df: DataFrame, order: Sequence[Column], limit: int = 5,
               position: str = "position") -> DataFrame:
    """The first ``limit`` rows in ``order``, numbered from 1."""
    head = df.orderBy(*order).limit(limit)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(position), *df.columns)


def month_over_year_change(monthly: DataFrame) -> DataFrame:
    """Change against the same month one year earlier, where both exist."""
    prev = monthly.select((F.col("year") + 1).alias("year"), "month", F.col("n").alias("prev_n"))
    return (monthly.join(prev, ["year", "month"], "inner")
            .select("year", "month", "n", "prev_n",
                    ((F.col("n") - F.col("prev_n")) / F.col("prev_n")).alias("change"))
            .orderBy("year", "month"))


def peak_hour_per_group(df: DataFrame, by: str) -> DataFrame:
    """Per group, the busiest hour (smallest on ties), its count and share.

    Hourly counts are aggregated first; the peak is then a ``max`` over a
    struct of (count, -hour), so no group is ever collected into one task.
    """
    hourly = counts(df, by, F.hour("occurred_at").alias("hour"))
    best = hourly.groupBy(by).agg(
        F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour"))).alias("best"),
        F.sum("n").alias("total"),
    )
    return best.select(by, (-F.col("best.neg_hour")).cast("int").alias("hour"),
                       F.col("best.n").alias("n"),
                       (F.col("best.n") / F.col("total")).alias("share"))


def top_n_per_group(counted: DataFrame, group: str, item: str, n: int = 3,
                    rank_col: str = "rank") -> DataFrame:
    """The ``n`` largest ``item`` rows per ``group`` by count, ties by item.

    Runs on already-aggregated counts, so each window partition holds one
    row per distinct item of the group, never the raw rows.
    """
    w = Window.partitionBy(group).orderBy(F.desc("n"), F.asc(item))
    return (counted.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= n)
            .select(group, rank_col, item, "n"))


def busiest_points(df: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` exact (lon, lat) locations by row count, ranked from 1."""
    order = [F.desc("n"), F.asc("lon"), F.asc("lat")]
    return first_rows(counts(df, "lon", "lat"), order, top, "rank")


def count_by_year_category(df: DataFrame) -> DataFrame:
    """``year, category, n, share`` where share is of the year's rows."""
    grouped = counts(df, F.year("occurred_at").alias("year"), "category")
    total = F.sum("n").over(Window.partitionBy("year"))
    return grouped.select("year", "category", "n", (F.col("n") / total).alias("share")) \
        .orderBy("year", F.desc("n"), "category")


def distinct_per_group(df: DataFrame, by: str, distinct_cols: Sequence[str]) -> DataFrame:
    """``n_rows`` and exact distinct ``distinct_cols`` combinations per ``by``."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(*[F.col(c) for c in distinct_cols]).alias("n_incidents"),
    )


def resolution_rate(df: DataFrame, by: str = "category", resolution: str = "resolution",
                    unresolved: Sequence[str] = ("NONE", "Open or Active")) -> DataFrame:
    """Share of rows per group whose resolution is present and not an open label."""
    resolved = F.col(resolution).isNotNull() & ~F.col(resolution).isin(list(unresolved))
    return (df.groupBy(by)
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(resolved).cast("bigint").alias("n_resolved"))
            .withColumn("resolution_rate", F.col("n_resolved") / F.col("n")))
