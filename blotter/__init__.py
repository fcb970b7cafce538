"""Spark-native analytics for timestamped, geolocated police incident records.

The package merges two differently shaped incident feeds into one canonical
table, profiles and cleans it, reports counts and shares by category,
district and time, tests incidents against polygons, and finds hotspots with
k-means clustering.  Every operator is a function from DataFrames to
DataFrames built on Spark SQL expressions and MLlib, so the same code runs on
a laptop and on a large cluster.

Layout:

* ``blotter.sources``   -- readers for the feeds and the study-area polygons.
* ``blotter.functions`` -- column expressions: parsing, calendar parts,
  labels, polygon containment.
* ``blotter.operators`` -- DataFrame operators: conforming, snapshots,
  cleaning, profiling, quantiles, reports, spatial joins, clustering,
  sketches.
* ``blotter.plans``     -- named jobs of ``(spark, data_dir)`` that read the
  tables and return a result DataFrame, plus the refresh job.
* ``blotter.streaming`` -- Structured Streaming jobs over the current feed.
"""

__version__ = "0.1.0"
