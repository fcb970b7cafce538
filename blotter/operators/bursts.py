"""Bursts: several incidents at one place, each soon after the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import hour_start, micros_between

MICROS_PER_MINUTE = 60_000_000


def incident_bursts(rows: DataFrame) -> DataFrame:
    """``cell_x, cell_y, started_at, ended_at, n_incidents`` of runs with two incidents or more.

    Rows (cell_x, cell_y, occurred_at, incident_id) of one place belong to one run
    while each follows at most 60 minutes after the one before.  Rows of one clock
    hour always do, so only hours are put in order and not the rows of a busy place.
    """
    place = ["cell_x", "cell_y"]
    hourly = rows.withColumn("hour", hour_start(F.col("occurred_at")))
    in_order = Window.partitionBy(*place).orderBy("hour")
    follows = micros_between(F.lag("last").over(in_order), F.col("first")) <= F.lit(60 * MICROS_PER_MINUTE)
    hours = (hourly.groupBy(*place, "hour").agg(F.min("occurred_at").alias("first"), F.max("occurred_at").alias("last"))
             .withColumn("begins", F.when(F.coalesce(follows, F.lit(False)), None).otherwise(F.col("first")))
             .withColumn("started_at", F.last("begins", ignorenulls=True).over(in_order)))
    return (hourly.select(*place, "hour", "incident_id").distinct()
            .join(hours.select(*place, "hour", "started_at", "last"), [*place, "hour"])
            .groupBy(*place, "started_at")
            .agg(F.max("last").alias("ended_at"), F.countDistinct("incident_id").alias("n_incidents"))
            .where("n_incidents > 1"))
