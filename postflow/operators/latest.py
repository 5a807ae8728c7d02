"""Keep the latest record per key, as an overwrite-by-key store does.

Implemented as a ``max_by`` aggregate rather than a ranking window: the
aggregate runs partially on the map side, so a key that holds a large share
of the rows (a viral post) is reduced to one row per task before the shuffle
instead of landing whole in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (compared left to right).

    Rows tied on the whole order tuple must be equal for the result to be
    deterministic; make the order a total order (for topics: timestamp,
    partition, offset). ``count_as`` adds the number of rows of the key.
    """
    payload = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*payload), F.struct(*order)).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    extra = [count_as] if count_as else []
    return out.select(*keys, *[F.col("_latest")[c].alias(c) for c in payload], *extra)


def earliest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the least ``order`` tuple."""
    payload = [c for c in df.columns if c not in keys]
    out = df.groupBy(*keys).agg(F.min_by(F.struct(*payload), F.struct(*order)).alias("_first"))
    return out.select(*keys, *[F.col("_first")[c].alias(c) for c in payload])
