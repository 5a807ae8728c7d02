"""Exact medians of groups of any size, without sorting a group in one task.

Equal values are counted first. The median is then found from its highest bits
down: each step counts the values that begin with the bits found so far by
their next 16 bits, and goes on where the middle rank falls. So a task sees at
most 65,536 counts of a group, however many rows the group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.operators.skew import hot_keys, hot_split_join
from postflow.session import checkpointed

_STEPS = (48, 32, 16, 0)


def exact_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """(group, rows, median): the median of the whole numbers in ``value``, the mean of the middle two for even counts.

    Rows without a group or a value are left out.
    """
    known = rows.select(group, F.col(value).cast("bigint").alias("_value")).dropna()
    counts = checkpointed(known.groupBy(group, "_value").agg(F.count(F.lit(1)).alias("_n")))
    hot = checkpointed(hot_keys(counts, group))
    totals = checkpointed(counts.groupBy(group).agg(F.sum("_n").alias("rows")))
    middle = F.array_distinct(F.array(F.floor((F.col("rows") - 1) / 2), F.floor(F.col("rows") / 2)))
    # One row per wanted rank: its place among the values that begin with the bits in _bits.
    wanted = totals.select(group, F.explode(middle).alias("_rank"), F.lit(0).cast("bigint").alias("_bits"))
    bits = F.lit(0).cast("bigint")
    for step in _STEPS:
        begun = wanted.groupBy(group).agg(F.collect_set("_bits").alias("_begun"))  # one or two
        held = hot_split_join(counts, begun, group, hot=hot).where(F.array_contains("_begun", bits))
        next_bits = F.shiftright("_value", step)
        sizes = held.groupBy(group, bits.alias("_bits"), next_bits.alias("_next")).agg(F.sum("_n").alias("_n"))
        upto = F.sum("_n").over(Window.partitionBy(group, "_bits").orderBy("_next"))
        placed = sizes.withColumn("_before", upto - F.col("_n"))
        here = (F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_n"))
        found = wanted.join(placed, [group, "_bits"]).where(here)
        wanted = checkpointed(found.select(group, (F.col("_rank") - F.col("_before")).alias("_rank"), F.col("_next").alias("_bits")))
        bits = next_bits
    medians = wanted.groupBy(group).agg(F.avg("_bits").alias("median"))
    return totals.join(medians, group).select(group, "rows", "median")
