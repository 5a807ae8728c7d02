"""As-of joins: each row with the latest record that was there at its time.

Both sides are put in one order per key and scanned once. A busy key would
make that scan one long task, so it is cut into stretches of time: each is
scanned on its own, and what it starts with is carried over from the stretches
before it, of which there is one summary row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_at(rows: DataFrame, records: DataFrame, key: str, at: str, record: Column, out: str, stretch: int = 3600) -> DataFrame:
    """``rows`` with the greatest ``record`` of the same ``key`` whose ``at`` is not later than theirs, or NULL.

    ``record`` is a struct computed from ``records``; its first fields decide
    which one is the latest. ``stretch`` is in seconds. Rows without a key find nothing.
    """
    columns = [c for c in rows.columns if c not in (key, at)]
    own = rows.select(key, at, F.lit(1).alias("_side"), F.struct(*columns).alias("_row"))
    known = records.where(F.col(key).isNotNull()).select(key, at, F.lit(0).alias("_side"), record.alias("_record"))
    both = own.unionByName(known, allowMissingColumns=True)
    both = both.withColumn("_stretch", F.floor(F.unix_seconds(at) / stretch))
    # At the same time a record comes before a row.
    here = Window.partitionBy(key, "_stretch").orderBy(at, "_side").rowsBetween(Window.unboundedPreceding, 0)
    scanned = both.withColumn("_here", F.max("_record").over(here))
    ends = known.groupBy(key, F.floor(F.unix_seconds(at) / stretch).alias("_stretch")).agg(F.max("_record").alias("_end"))
    starts = both.select(key, "_stretch").distinct().join(ends, [key, "_stretch"], "left")
    before = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(key, "_stretch", F.max("_end").over(before).alias("_start"))
    found = scanned.where("_side = 1").join(starts, [key, "_stretch"], "left")
    return found.select(key, at, "_row.*", F.greatest("_start", "_here").alias(out))
