"""Row positions, paging, previews and reproducible samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.session import checkpointed

# Offsets up to this many rows are served by a bounded top-k; deeper pages number every row.
_SHALLOW_PAGE = 100_000
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number within a task in its low 33 bits


def with_positions(df: DataFrame, order: Sequence[str], out: str = "position", partitions: int | None = None) -> DataFrame:
    """Add the zero-based position of every row in ``order`` (which must be a total order).

    Range-partitions and sorts the rows, numbers them inside each task, counts
    each task's rows and adds the counts of all earlier tasks. The counts table
    has one row per partition. The numbered rows are checkpointed so the count
    and the numbering see the same partitioning.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = checkpointed(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_task", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)
    )
    counts = tagged.groupBy("_task").agg(F.count(F.lit(1)).alias("_rows"))
    starts = counts.select(
        "_task",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_start"),
    )
    # One row per partition: a size bound known before the join.
    out_df = tagged.join(F.broadcast(starts), on="_task")
    return out_df.withColumn(out, (F.col("_start") + F.col("_local")).cast("bigint")).drop(
        "_mid", "_task", "_local", "_start"
    )


def page_rows(df: DataFrame, order: Sequence[str], position: int, count: int = 1, out: str = "position") -> DataFrame:
    """Rows at zero-based positions ``position`` .. ``position + count - 1`` in ``order``."""
    if position < 0 or count < 0:
        raise ValueError("position and count must be non-negative")
    if position + count <= _SHALLOW_PAGE:
        top = df.orderBy(*order).limit(position + count)
        ranked = top.withColumn(out, (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint"))
        return ranked.where(F.col(out) >= position)
    numbered = with_positions(df, order, out)
    return numbered.where((F.col(out) >= position) & (F.col(out) < position + count))


def preview_rows(df: DataFrame, order: Sequence[str], n: int = 20, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank from 1 (a bounded top-k)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: Sequence[str]) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of ``seed`` and ``key``.

    The decision depends on nothing else, so reruns, retries and any
    partitioning keep the same rows, and copies of a row share their fate.
    """
    unit = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return df.where(unit < F.lit(fraction))


def md5_draw_positions(spark: SparkSession, seed: int, draws: int, rows: int) -> DataFrame:
    """Draws 0..draws-1, each at position = first 8 hex digits of md5('<seed>:<draw>') mod ``rows``."""
    if rows <= 0:
        return spark.range(0).select(F.col("id").alias("draw"), F.col("id").alias("position"))
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")))
    first8 = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return spark.range(draws).select(F.col("id").alias("draw"), F.pmod(first8, F.lit(rows)).alias("position"))


def sample_with_replacement(df: DataFrame, order: Sequence[str], seed: int, draws: int) -> DataFrame:
    """``draws`` rows drawn uniformly with replacement, reproducible from ``seed`` on any cluster.

    The columns of ``order`` identify a row and are never NULL. Only they are
    sorted and numbered; whole rows are looked up for what was drawn.
    """
    picks = md5_draw_positions(df.sparkSession, seed, draws, df.count())
    # The draw table is bounded by ``draws``; it is the side that is broadcast, both times.
    drawn = with_positions(df.select(*order), order).join(F.broadcast(picks), on="position")
    return df.join(F.broadcast(drawn), on=list(order)).select("draw", "position", *df.columns)


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows where ``condition`` holds, testing it on the already computed columns.

    A plain ``where`` on a column derived by an expensive projection (JSON
    parsing, validation) is pushed below that projection with the expression
    inlined, so every row is parsed once for the filter and again for the
    output. Emitting each kept row from a zero-or-one element array through
    a generator keeps the test above the projection and the work single.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(condition, F.array(row))))
