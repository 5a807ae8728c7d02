"""Relational tables over JDBC: a parallel ranged read and a batched append.

The JDBC driver of the database must be on the cluster's class path. Reads
are split into ``partitions`` ranges of a numeric column, so each executor
reads its own slice; appends go out in batches from every partition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_ranged(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a whole table in ``partitions`` parallel ranges of ``column`` (bounds only split the read)."""
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=dict(properties or {}),
    )


def bounds_query(table: str, column: str) -> str:
    """A subquery giving the range of ``column``, to choose the split bounds of ``read_ranged``."""
    return f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) AS b"


def append(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    partitions: int | None = None,
) -> None:
    """Append rows without keys or deduplication, in batches of ``batch_size`` per connection."""
    props = {"batchsize": str(batch_size), **dict(properties or {})}
    if partitions:
        props["numPartitions"] = str(partitions)
    df.write.jdbc(url, table, mode="append", properties=props)
