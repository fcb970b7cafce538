"""Latest-version snapshots of a feed delivered as repeated extracts.

A record may be delivered by many extracts; the snapshot keeps, per key,
the row from the newest load.  It is one aggregation: ``max`` over a struct
led by the load time picks the newest version, and because the maximum is
computed partially on the map side a key repeated across many extracts (or
one very hot key) shuffles at most one row per map task.  Rows sharing key
and load time are identical copies, so the choice never depends on the
order rows or extracts are read in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str = "record_id", order: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value."""
    others = [c for c in df.columns if c not in (key, order)]
    packed = F.struct(F.col(order).alias(order), *[F.col(c) for c in others])
    newest = df.groupBy(key).agg(F.max(packed).alias("_newest"))
    return newest.select(F.col(key), *[F.col(f"_newest.{c}").alias(c) for c in [order, *others]]).select(*df.columns)


def upsert_latest(snapshot: DataFrame, changes: DataFrame, key: str = "record_id",
                  order: str = "loaded_at") -> DataFrame:
    """Merge ``changes`` into ``snapshot``: a newer version replaces the stored one.

    An older version never replaces a newer one, and applying the same
    changes twice leaves the result unchanged.
    """
    return latest_by_key(snapshot.unionByName(changes.select(*snapshot.columns)), key, order)
