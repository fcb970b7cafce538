"""Counting reports over the clean table (and the drilldown built on it)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.calendar import weekday_of
from blotter.operators import reports as R
from blotter.operators.sketches import approx_distinct_per_group, heavy_hitters
from blotter.plans.stages import INCIDENT_STAGES_SQL, IncidentTables, tables_for


def count_by_category(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None) -> DataFrame:
    """Clean incidents per category, largest first (rows, not distinct incidents)."""
    return R.count_by_category(tables_for(spark, data_dir, tables).clean)


COUNT_BY_CATEGORY_SQL = INCIDENT_STAGES_SQL + \
    "SELECT category, CAST(count(incident_id) AS BIGINT) AS n FROM clean GROUP BY category ORDER BY n DESC, category"


def count_by_district(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None) -> DataFrame:
    """Clean incidents per police district, largest first."""
    return R.count_by_district(tables_for(spark, data_dir, tables).clean)


COUNT_BY_DISTRICT_SQL = INCIDENT_STAGES_SQL + \
    "SELECT district, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY district ORDER BY n DESC, district"


def count_by_month(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None) -> DataFrame:
    """Monthly counts across all years in time order; empty months are absent."""
    return R.count_by_month(tables_for(spark, data_dir, tables).clean)


_MONTHLY = """
monthly AS (
  SELECT CAST(year(occurred_at) AS INTEGER) AS year, CAST(month(occurred_at) AS INTEGER) AS month,
         CAST(count(*) AS BIGINT) AS n
  FROM clean GROUP BY ALL)
"""
COUNT_BY_MONTH_SQL = INCIDENT_STAGES_SQL + ", " + _MONTHLY + "SELECT * FROM monthly ORDER BY year, month"


def count_by_day(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None) -> DataFrame:
    """Daily counts over the whole period in date order."""
    return R.count_by_day(tables_for(spark, data_dir, tables).clean)


COUNT_BY_DAY_SQL = INCIDENT_STAGES_SQL + \
    "SELECT CAST(occurred_at AS DATE) AS date, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY ALL ORDER BY date"


def count_by_hour(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None) -> DataFrame:
    """Counts by hour of day over all clean rows."""
    return R.count_by_hour(tables_for(spark, data_dir, tables).clean)


COUNT_BY_HOUR_SQL = INCIDENT_STAGES_SQL + \
    "SELECT CAST(hour(occurred_at) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY ALL ORDER BY hour"


def count_by_weekday(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None) -> DataFrame:
    """Counts by day of week, Monday = 0 to Sunday = 6."""
    return R.count_by_weekday(tables_for(spark, data_dir, tables).clean)


COUNT_BY_WEEKDAY_SQL = INCIDENT_STAGES_SQL + \
    "SELECT CAST(isodow(occurred_at) - 1 AS INTEGER) AS weekday, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY ALL ORDER BY weekday"


def count_by_hour_on_probe_dates(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None,
                                 dates: Sequence[str] = R.DEFAULT_PROBE_DATES) -> DataFrame:
    """Hourly profile of four chosen days, one per year, in time order."""
    return R.count_by_hour_on_dates(tables_for(spark, data_dir, tables).clean, dates)


COUNT_BY_HOUR_ON_PROBE_DATES_SQL = INCIDENT_STAGES_SQL + """
SELECT CAST(year(CAST(occurred_at AS DATE)) AS INTEGER) AS year, CAST(occurred_at AS DATE) AS date,
       CAST(hour(occurred_at) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n
FROM clean
WHERE CAST(occurred_at AS DATE) IN (DATE '2015-12-15', DATE '2016-12-15', DATE '2017-12-15', DATE '2018-10-15')
GROUP BY ALL ORDER BY year, date, hour
"""


def top_districts(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None,
                  k: int = 3) -> DataFrame:
    """The ``k`` districts with most clean incidents; ties by label."""
    return R.top_districts(tables_for(spark, data_dir, tables).clean, k)


TOP_DISTRICTS_SQL = INCIDENT_STAGES_SQL + \
    "SELECT district, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY district ORDER BY n DESC, district LIMIT 3"


def category_hour_in_listed_districts(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None,
                                      districts: Sequence[str] = R.DEFAULT_DISTRICTS) -> DataFrame:
    """Counts by category and hour, pooling a fixed list of districts."""
    return R.count_by_category_hour(tables_for(spark, data_dir, tables).clean, districts)


CATEGORY_HOUR_IN_LISTED_DISTRICTS_SQL = INCIDENT_STAGES_SQL + """
SELECT category, CAST(hour(occurred_at) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n
FROM clean WHERE district IN ('SOUTHERN', 'MISSION', 'NORTHERN')
GROUP BY ALL ORDER BY hour, n DESC, category
"""


def top_district_drilldown(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None,
                           k: int = 3) -> DataFrame:
    """Find the ``k`` busiest districts, then count their rows by category and hour."""
    return R.top_district_drilldown(tables_for(spark, data_dir, tables).clean, k)


_DRILLDOWN = """
top AS (SELECT district FROM clean GROUP BY district ORDER BY count(*) DESC, district LIMIT 3),
cells AS (
  SELECT category, CAST(hour(occurred_at) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n
  FROM clean WHERE district IN (SELECT district FROM top) GROUP BY ALL)
"""
TOP_DISTRICT_DRILLDOWN_SQL = INCIDENT_STAGES_SQL + ", " + _DRILLDOWN + \
    "SELECT * FROM cells ORDER BY hour, n DESC, category"


def mean_cell_count_by_hour(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None) -> DataFrame:
    """Average per-category cell count for each hour of the drilldown, with a 95% interval."""
    cells = R.top_district_drilldown(tables_for(spark, data_dir, tables).clean, 3)
    return R.mean_cell_count(cells, "hour")


def _mean_cells_sql(by: str) -> str:
    return INCIDENT_STAGES_SQL + ", " + _DRILLDOWN + f"""
, g AS (SELECT {by}, count(*) AS c, CAST(sum(n) AS HUGEINT) AS s1, CAST(sum(n * n) AS HUGEINT) AS s2
        FROM cells GROUP BY {by})
, m AS (SELECT {by}, c, CAST(s1 AS DOUBLE) / c AS mean,
               sqrt(CAST(c * s2 - s1 * s1 AS DOUBLE) / CAST(c * (c - 1) AS DOUBLE)) AS sd FROM g)
SELECT {by}, CAST(c AS BIGINT) AS n_cells, mean,
       CASE WHEN c > 1 THEN mean - 1.96e0 * sd / sqrt(CAST(c AS DOUBLE)) END AS ci_lo,
       CASE WHEN c > 1 THEN mean + 1.96e0 * sd / sqrt(CAST(c AS DOUBLE)) END AS ci_hi
FROM m ORDER BY {by}
"""


MEAN_CELL_COUNT_BY_HOUR_SQL = _mean_cells_sql("hour")


def mean_cell_count_by_category(spark: SparkSession, data_dir: str,
                                tables: IncidentTables | None = None) -> DataFrame:
    """Average per-hour cell count for each category of the drilldown, with a 95% interval."""
    cells = R.top_district_drilldown(tables_for(spark, data_dir, tables).clean, 3)
    return R.mean_cell_count(cells, "category")


MEAN_CELL_COUNT_BY_CATEGORY_SQL = _mean_cells_sql("category")


def pivot_year_month(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None) -> DataFrame:
    """Year-by-month matrix of counts; months without rows are null."""
    return R.pivot_year_month(R.count_by_month(tables_for(spark, data_dir, tables).clean))


PIVOT_YEAR_MONTH_SQL = INCIDENT_STAGES_SQL + ", " + _MONTHLY + "SELECT year, " + ", ".join(
    f"max(CASE WHEN month = {m} THEN n END) AS m{m:02d}" for m in range(1, 13)) + \
    " FROM monthly GROUP BY year ORDER BY year"


def pivot_hour_category(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None) -> DataFrame:
    """Hour-by-category matrix of the drilldown for the chosen categories."""
    cells = R.top_district_drilldown(tables_for(spark, data_dir, tables).clean, 3)
    return R.pivot_hour_category(cells, R.PIVOT_CATEGORIES)


PIVOT_HOUR_CATEGORY_SQL = INCIDENT_STAGES_SQL + ", " + _DRILLDOWN + "SELECT hour, " + ", ".join(
    f"max(CASE WHEN category = '{label}' THEN n END) AS {name}" for label, name in R.PIVOT_CATEGORIES.items()) + \
    " FROM cells GROUP BY hour ORDER BY hour"


def category_share(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None) -> DataFrame:
    """Each category's percentage of clean incidents with a printable label."""
    return R.category_share(tables_for(spark, data_dir, tables).clean)


CATEGORY_SHARE_SQL = INCIDENT_STAGES_SQL + """
, g AS (SELECT category, CAST(count(incident_id) AS BIGINT) AS n FROM clean GROUP BY category)
, p AS (SELECT category, n, round_even(CAST(n AS DOUBLE) / sum(n) OVER () * 100e0 * 100e0, 0) / 100e0 AS pct FROM g)
SELECT category, n, pct, CAST(pct AS VARCHAR) || ' %' AS pct_label FROM p ORDER BY n DESC, category
"""


def first_drilldown_rows(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None) -> DataFrame:
    """The first five drilldown rows in report order, numbered 1 to 5."""
    cells = R.top_district_drilldown(tables_for(spark, data_dir, tables).clean, 3)
    return R.first_rows(cells, [F.asc("hour"), F.desc("n"), F.asc("category")], 5, "position") \
        .select("position", "category", "hour", "n")


FIRST_DRILLDOWN_ROWS_SQL = INCIDENT_STAGES_SQL + ", " + _DRILLDOWN + """
SELECT CAST(row_number() OVER (ORDER BY hour, n DESC, category) AS INTEGER) AS position, category, hour, n
FROM cells ORDER BY hour, n DESC, category LIMIT 5
"""


def month_over_year_change(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None) -> DataFrame:
    """Monthly counts against the same month of the previous year."""
    return R.month_over_year_change(R.count_by_month(tables_for(spark, data_dir, tables).clean))


MONTH_OVER_YEAR_CHANGE_SQL = INCIDENT_STAGES_SQL + ", " + _MONTHLY + """
SELECT a.year, a.month, a.n, b.n AS prev_n, CAST(a.n - b.n AS DOUBLE) / b.n AS change
FROM monthly a JOIN monthly b ON b.year = a.year - 1 AND b.month = a.month
ORDER BY a.year, a.month
"""


def peak_hour_per_district(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None) -> DataFrame:
    """For each district, the busiest hour of day (smallest on ties) and its share."""
    return R.peak_hour_per_group(tables_for(spark, data_dir, tables).clean, "district")


PEAK_HOUR_PER_DISTRICT_SQL = INCIDENT_STAGES_SQL + """
, h AS (SELECT district, CAST(hour(occurred_at) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY ALL)
, r AS (SELECT *, row_number() OVER (PARTITION BY district ORDER BY n DESC, hour) AS rk,
               sum(n) OVER (PARTITION BY district) AS total FROM h)
SELECT district, hour, n, CAST(n AS DOUBLE) / total AS share FROM r WHERE rk = 1
"""


def busiest_points(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None,
                   top: int = 20) -> DataFrame:
    """The exact locations with most incidents, where reports pile up."""
    return R.busiest_points(tables_for(spark, data_dir, tables).clean, top)


BUSIEST_POINTS_SQL = INCIDENT_STAGES_SQL + """
, g AS (SELECT lon, lat, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY lon, lat)
SELECT CAST(row_number() OVER (ORDER BY n DESC, lon, lat) AS INTEGER) AS rank, lon, lat, n
FROM g ORDER BY n DESC, lon, lat LIMIT 20
"""


def distinct_incidents_by_category(spark: SparkSession, data_dir: str,
                                   tables: IncidentTables | None = None) -> DataFrame:
    """Rows and distinct incidents (feed, incident number) per category."""
    return R.distinct_per_group(tables_for(spark, data_dir, tables).clean, "category", ["feed", "incident_id"])


DISTINCT_INCIDENTS_BY_CATEGORY_SQL = INCIDENT_STAGES_SQL + """
SELECT category, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT (feed, incident_id)) AS BIGINT) AS n_incidents
FROM clean GROUP BY category
"""


def count_by_year_category(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None) -> DataFrame:
    """Counts per year and category with the category's share of the year."""
    return R.count_by_year_category(tables_for(spark, data_dir, tables).clean)


COUNT_BY_YEAR_CATEGORY_SQL = INCIDENT_STAGES_SQL + """
, g AS (SELECT CAST(year(occurred_at) AS INTEGER) AS year, category, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY ALL)
SELECT year, category, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY year) AS share FROM g
ORDER BY year, n DESC, category
"""


def approx_distinct_incidents_by_district(spark: SparkSession, data_dir: str,
                                          tables: IncidentTables | None = None) -> DataFrame:
    """Rows and an HLL estimate of distinct incidents per district."""
    return approx_distinct_per_group(tables_for(spark, data_dir, tables).clean, "district", ["feed", "incident_id"])


def approx_busiest_categories_by_month(spark: SparkSession, data_dir: str,
                                       tables: IncidentTables | None = None) -> DataFrame:
    """Categories holding at least 5% of a month's rows, from a frequent-items sketch."""
    clean = tables_for(spark, data_dir, tables).clean
    keyed = clean.select(F.year("occurred_at").alias("year"), F.month("occurred_at").alias("month"), "category")
    return heavy_hitters(keyed, ["year", "month"], "category", 0.05)


def count_by_weekday_hour(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None) -> DataFrame:
    """Counts by weekday (Monday = 0) and hour of day: the data behind a patrol heat map."""
    clean = tables_for(spark, data_dir, tables).clean
    return R.counts(clean, weekday_of(F.col("occurred_at")).alias("weekday"),
                    F.hour("occurred_at").alias("hour")).orderBy("weekday", "hour")


COUNT_BY_WEEKDAY_HOUR_SQL = INCIDENT_STAGES_SQL + """
SELECT CAST(isodow(occurred_at) - 1 AS INTEGER) AS weekday, CAST(hour(occurred_at) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS n
FROM clean GROUP BY ALL ORDER BY weekday, hour
"""


def busiest_location_share_by_month(spark: SparkSession, data_dir: str,
                                    tables: IncidentTables | None = None) -> DataFrame:
    """Per month, the exact location with most incidents and its share of the month.

    Reports taken at one place (a station, say) show up as a location with
    an outsized share.  Per-location counts are aggregated first, then each
    month keeps its busiest location through a ``max`` over a struct of
    (count, -lon, -lat), so ties go to the smallest longitude, then latitude.
    """
    clean = tables_for(spark, data_dir, tables).clean
    per_point = R.counts(clean, F.year("occurred_at").alias("year"), F.month("occurred_at").alias("month"),
                         "lon", "lat")
    best = per_point.groupBy("year", "month").agg(
        F.max(F.struct("n", (-F.col("lon")).alias("neg_lon"), (-F.col("lat")).alias("neg_lat"))).alias("top"),
        F.sum("n").alias("month_n"))
    return best.select("year", "month", (-F.col("top.neg_lon")).alias("lon"), (-F.col("top.neg_lat")).alias("lat"),
                       F.col("top.n").alias("n"), F.col("month_n"),
                       (F.col("top.n") / F.col("month_n")).alias("share")).orderBy("year", "month")


BUSIEST_LOCATION_SHARE_BY_MONTH_SQL = INCIDENT_STAGES_SQL + """
, g AS (SELECT CAST(year(occurred_at) AS INTEGER) AS year, CAST(month(occurred_at) AS INTEGER) AS month,
               lon, lat, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY ALL)
, r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY n DESC, lon, lat) AS rk,
               sum(n) OVER (PARTITION BY year, month) AS month_n FROM g)
SELECT year, month, lon, lat, n, CAST(month_n AS BIGINT) AS month_n, CAST(n AS DOUBLE) / month_n AS share
FROM r WHERE rk = 1 ORDER BY year, month
"""


def category_trend_by_district(spark: SparkSession, data_dir: str,
                               tables: IncidentTables | None = None) -> DataFrame:
    """Year-over-year change of each category's count within each district.

    One row per (district, category, year) whose count and the previous
    year's count are both non-zero; ``change`` is the fraction of change.
    """
    clean = tables_for(spark, data_dir, tables).clean
    yearly = R.counts(clean, "district", "category", F.year("occurred_at").alias("year"))
    prev = yearly.select("district", "category", (F.col("year") + 1).alias("year"), F.col("n").alias("prev_n"))
    return (yearly.join(prev, ["district", "category", "year"], "inner")
            .select("district", "category", "year", "n", "prev_n",
                    ((F.col("n") - F.col("prev_n")) / F.col("prev_n")).alias("change")))


CATEGORY_TREND_BY_DISTRICT_SQL = INCIDENT_STAGES_SQL + """
, y AS (SELECT district, category, CAST(year(occurred_at) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n
        FROM clean GROUP BY ALL)
SELECT a.district, a.category, a.year, a.n, b.n AS prev_n, CAST(a.n - b.n AS DOUBLE) / b.n AS change
FROM y a JOIN y b ON b.district = a.district AND b.category = a.category AND b.year = a.year - 1
"""
