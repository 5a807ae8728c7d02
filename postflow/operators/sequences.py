"""Ordered scans over long sequences without putting a whole sequence in one task.

A ranking window partitioned by a key sends every row of that key to one
task; a viral post or a busy topic partition then becomes one straggler task.
These operators cut each sequence into chunks (by offset range or by time),
scan each chunk with a bounded window, summarise every chunk into one row,
scan the (much smaller) table of chunk summaries, and join the carried value
back. Every task holds at most one chunk of rows or one sequence's chunk
summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prior_running_max(
    df: DataFrame,
    group: Sequence[str],
    seq: str,
    value: str,
    chunk_size: int = 1 << 20,
    out: str = "prior_max",
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same group with a lower ``seq``.

    ``seq`` must be unique within a group (topic offsets are). Chunks are
    ``chunk_size`` consecutive sequence numbers.
    """
    chunk = F.floor(F.col(seq) / F.lit(chunk_size)).alias("_chunk")
    base = df.withColumn("_chunk", chunk)
    before = Window.partitionBy(*group, "_chunk").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    local = base.withColumn("_local_prior", F.max(value).over(before))
    summary = base.groupBy(*group, "_chunk").agg(F.max(value).alias("_chunk_max"))
    earlier_chunks = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*group, "_chunk", F.max("_chunk_max").over(earlier_chunks).alias("_carry"))
    joined = local.join(carry, on=[*group, "_chunk"], how="left")
    return joined.withColumn(out, F.greatest("_local_prior", "_carry")).drop("_chunk", "_local_prior", "_carry")


def change_versions(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    content: Column,
    chunk: Column,
) -> DataFrame:
    """Number the runs of equal ``content`` along each key's ordered sequence.

    Adds ``version`` (1, 2, ...): a new version starts at a key's first row
    and at every row whose content differs from the previous row's (NULL
    fields compare equal). ``chunk`` must be non-decreasing along ``order``
    (for example the time bucket of the first order column).

    Rows are scanned per (key, chunk); each chunk is summarised by its first
    and last content and its inner changes; the summaries of a key are scanned
    to decide whether each chunk's first row starts a version and how many
    versions start in earlier chunks.
    """
    base = df.withColumn("_content", content).withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(*order)
    local = base.withColumn("_prev", F.lag("_content").over(in_chunk)).withColumn(
        "_pos", F.row_number().over(in_chunk)
    )
    local = local.withColumn(
        "_inner_new",
        F.when((F.col("_pos") > 1) & ~F.col("_prev").eqNullSafe(F.col("_content")), 1).otherwise(0),
    ).withColumn("_inner_running", F.sum("_inner_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    ordering = F.struct(*order)
    summary = local.groupBy(key, "_chunk").agg(
        F.min_by("_content", ordering).alias("_first"),
        F.max_by("_content", ordering).alias("_last"),
        F.sum("_inner_new").alias("_inner"),
    )
    chunks = Window.partitionBy(key).orderBy("_chunk")
    prev_last = F.lag("_last").over(chunks)
    summary = summary.withColumn(
        "_first_new", F.when(prev_last.isNull() | ~prev_last.eqNullSafe(F.col("_first")), 1).otherwise(0)
    )
    summary = summary.withColumn("_marks", F.col("_first_new") + F.col("_inner")).withColumn(
        "_before", F.coalesce(F.sum("_marks").over(chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    out = local.join(summary.select(key, "_chunk", "_first_new", "_before"), on=[key, "_chunk"])
    version = F.col("_before") + F.col("_first_new") + F.col("_inner_running")
    return out.withColumn("version", version.cast("bigint")).drop(
        "_content", "_chunk", "_prev", "_pos", "_inner_new", "_inner_running", "_first_new", "_before"
    )


def running_sum(df: DataFrame, key: str, order: str, value: Column, chunk: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including each one.

    ``order`` must be unique within a key, and ``chunk`` non-decreasing along it.
    """
    base = df.withColumn("_value", value).withColumn("_chunk", chunk)
    here = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = base.withColumn("_here", F.sum("_value").over(here))
    sums = base.groupBy(key, "_chunk").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = sums.select(key, "_chunk", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    joined = local.join(carry, [key, "_chunk"])
    return joined.withColumn(out, F.col("_before") + F.col("_here")).drop("_value", "_chunk", "_here", "_before")
