"""Read the two incident feeds and the study areas with declared schemas.

Feeds arrive either as Parquet exports or as header CSV files.  Every text
field is read as text, exactly as delivered; parsing happens later in
``blotter.operators.conform``.  Columns are selected by name, never by
position, and a run fails when a required column is absent (a declared
schema alone would silently fill a missing column with nulls).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingColumnsError(ValueError):
    """A feed lacks columns that the conforming step needs."""


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S = T.StringType()

# Legacy export: one row per offence; every field but the row id is text.
LEGACY_SCHEMA = _schema([
    ("pd_id", T.LongType()), ("incidnt_num", S), ("category", S), ("descript", S),
    ("day_of_week", S), ("date", S), ("time", S), ("pd_district", S),
    ("resolution", S), ("address", S), ("x", S), ("y", S),
])
LEGACY_REQUIRED = ("pd_id", "incidnt_num", "category", "pd_district", "date", "time", "x", "y")

# Current feed: concatenated daily extracts, text fields as delivered.
CURRENT_SCHEMA = _schema([
    ("row_id", T.LongType()), ("incident_datetime", S), ("incident_date", S),
    ("incident_time", S), ("incident_year", S), ("incident_day_of_week", S),
    ("report_datetime", S), ("incident_id", T.LongType()), ("incident_number", S),
    ("cad_number", S), ("report_type_code", S), ("report_type_description", S),
    ("filed_online", S), ("incident_code", S), ("incident_category", S),
    ("incident_subcategory", S), ("incident_description", S), ("resolution", S),
    ("intersection", S), ("police_district", S), ("analysis_neighborhood", S),
    ("latitude", S), ("longitude", S), ("data_loaded_at", T.TimestampNTZType()),
])
CURRENT_REQUIRED = ("row_id", "incident_datetime", "incident_number", "incident_category",
                    "police_district", "latitude", "longitude", "data_loaded_at")

STUDY_AREA_SCHEMA = _schema([
    ("area_id", T.LongType()), ("area_code", S), ("area_name", S), ("area_kind", S),
    ("ring", T.ArrayType(T.StructType([
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("lat", T.DoubleType(), True),
    ]), True)),
])
STUDY_AREA_REQUIRED = ("area_id", "area_name", "area_kind", "ring")


def scan_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a header CSV with every column as nullable text (no inference).

    Quoted fields may hold the delimiter; an empty field is null and white
    space is kept as delivered.  ``multi_line`` allows quoted line breaks
    but makes each file a single split, so it is off by default.
    """
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("multiLine", multi_line).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def _plain(name: str) -> str:
    return "".join(c for c in name.lower() if c.isalnum())


def _known_names(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename published headers such as ``Incident Number`` to the declared names.

    Headers match by their letters and digits alone; exact names come first.
    """
    present = set(df.columns)
    wanted = {_plain(f.name): f.name for f in schema.fields if f.name not in present}
    return df.select([F.col(f"`{c}`").alias(wanted.pop(_plain(c), c) if c not in schema.names else c) for c in df.columns])


def _require(df: DataFrame, required: tuple[str, ...], what: str) -> None:
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def _declared(df: DataFrame, schema: T.StructType, required: tuple[str, ...], what: str,
              columns: tuple[str, ...] | None = None) -> DataFrame:
    """Select the declared columns by name and give them the declared types."""
    df = _known_names(df, schema)
    _require(df, required, what)
    wanted = [f for f in schema.fields if (columns is None or f.name in columns)]
    cols = []
    for field in wanted:
        if field.name in df.columns:
            col = F.col(f"`{field.name}`")
            if df.schema[field.name].dataType != field.dataType:
                col = col.cast(field.dataType)
            cols.append(col.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(cols)


def _read(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "csv":
        return scan_csv(spark, path, multi_line=True)  # descriptions may hold line breaks
    return spark.read.format(fmt).load(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A feed delivered as one large unsplittable file (a single Parquet row
    group, say) would otherwise be parsed by one task.  Large inputs made of
    many files already have enough splits and are left alone, so this never
    adds a shuffle at scale.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(cores) if splits < cores else df


def read_legacy_feed(spark: SparkSession, path: str, fmt: str = "parquet",
                     columns: tuple[str, ...] | None = None) -> DataFrame:
    """The legacy export with its declared schema; ``columns`` narrows the read."""
    return spread(_declared(_read(spark, path, fmt), LEGACY_SCHEMA, LEGACY_REQUIRED, "legacy feed", columns))


def read_current_feed(spark: SparkSession, path: str, fmt: str = "parquet",
                      columns: tuple[str, ...] | None = None) -> DataFrame:
    """The current feed's concatenated extracts with their declared schema."""
    return spread(_declared(_read(spark, path, fmt), CURRENT_SCHEMA, CURRENT_REQUIRED, "current feed", columns))


def read_study_areas(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Study-area polygons: id, code, name, kind and an outer ring of (lon, lat)."""
    return _declared(_read(spark, path, fmt), STUDY_AREA_SCHEMA, STUDY_AREA_REQUIRED, "study areas")
