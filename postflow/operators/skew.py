"""Joins that stay balanced when one key holds a large share of the rows.

``big`` has many rows per key, ``small`` at most one row per key (a lookup
table: a label per group, an id to remove). A shuffle join sends all rows of
a key to one task, so a key holding a third of ``big`` becomes one straggler.
Here keys holding at least ``count(big) / max_hot_keys`` rows are hot; there
can be at most ``max_hot_keys`` of them, so the hot keys and the rows of
``small`` for them have a size bound known in advance and are broadcast. Hot
rows of ``big`` are joined in place with that broadcast (no shuffle of
``big`` at all); the remaining rows use an ordinary shuffle join, in which no
key holds more than ``count(big) / max_hot_keys`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HOW = ("inner", "left", "left_anti", "left_semi")


def hot_keys(big: DataFrame, key: str, max_hot_keys: int = 10_000) -> DataFrame:
    """Keys of ``big`` holding at least 1/``max_hot_keys`` of its rows (at most ``max_hot_keys`` rows)."""
    total = big.count()
    threshold = max(1, -(-total // max_hot_keys))
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where((F.col("_rows") >= threshold) & F.col(key).isNotNull()).select(key)


def split_by_hot(big: DataFrame, hot: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows of hot keys, all other rows); ``hot`` is broadcast, it is bounded by construction."""
    return big.join(F.broadcast(hot), key, "left_semi"), big.join(F.broadcast(hot), key, "left_anti")


def hot_split_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    max_hot_keys: int = 10_000,
    hot: DataFrame | None = None,
) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys of ``big`` joined against a bounded broadcast.

    ``small`` must hold at most one row per key. Pass ``hot`` (from
    ``hot_keys``) to reuse it across calls; ``big`` is read several times, so
    pass a materialised table.
    """
    if how not in _HOW:
        raise ValueError(f"how must be one of {_HOW}")
    hot = hot if hot is not None else hot_keys(big, key, max_hot_keys)
    big_hot, big_cold = split_by_hot(big, hot, key)
    small_hot = small.join(F.broadcast(hot), key, "left_semi")
    return big_hot.join(F.broadcast(small_hot), key, how).unionByName(big_cold.join(small, key, how))
