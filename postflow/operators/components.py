"""Connected components of items linked in pairs or through shared group keys.

Links are contracted with alternating star steps. A large-star step hangs every
larger neighbour of an item on the least item it knows; a small-star step hangs
its smaller neighbours there. Distances at least halve in practice, so a chain
of n items needs about log(n) rounds, and the loop ends only when the links no
longer change: every item then points at the least item of its component.

Minima per item are partial aggregates, and handing a minimum back to the
neighbours is a plain join whose result is shuffled again, which adaptive
execution may split when one item holds a large share of the links. Every
round's links are checkpointed, so a lost executor never replays more than one
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.skew import hot_split_join
from postflow.session import checkpointed


def _stars(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links (hi, lo) with hi > lo."""
    both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy("hi").agg(F.min(F.least("hi", "lo")).alias("least"))
    # Seen from each item: its larger neighbours move to the least item around it.
    large = (
        both.where(F.col("lo") > F.col("hi"))
        .join(least, "hi")
        .select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        .distinct()
    )
    parent = large.groupBy("hi").agg(F.min("lo").alias("least"))
    siblings = (
        large.join(parent, "hi")
        .where(F.col("lo") > F.col("least"))
        .select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    )
    return siblings.unionByName(parent.select("hi", F.col("least").alias("lo"))).distinct()


def _state(links: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    mark = F.xxhash64("hi", "lo")
    row = links.agg(F.count(F.lit(1)), F.bit_xor(mark), F.bit_xor(F.xxhash64(mark))).first()
    return tuple(row)


def linked_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(item, component) for every item linked to another one; component is its least item.

    ``links`` holds undirected pairs in any order; repeated pairs, pairs of one
    item with itself and pairs with a NULL side are ignored.
    """
    a, b = F.col(left), F.col(right)
    edges = checkpointed(
        links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    )
    before = _state(edges)
    while before[0]:
        edges = checkpointed(_stars(edges))
        after = _state(edges)
        if after == before:
            break
        before = after
    heads = edges.select("lo").distinct().select(F.col("lo").alias("item"), F.col("lo").alias("component"))
    return edges.select(F.col("hi").alias("item"), F.col("lo").alias("component")).unionByName(heads)


def connected_components(
    memberships: DataFrame, item: str, group: str, max_hot_keys: int = 10_000
) -> DataFrame:
    """(item, component, component_size) for every item that appears in ``memberships``.

    Two items are linked when they share a group; each member is linked to the
    least member of its group, so no pair list is built.
    """
    members = checkpointed(
        memberships.select(F.col(item).alias("item"), F.col(group).alias("grp"))
        .where(F.col("item").isNotNull() & F.col("grp").isNotNull())
        .distinct()
    )
    heads = members.groupBy("grp").agg(F.min("item").alias("head"))
    links = hot_split_join(members, heads, "grp", max_hot_keys=max_hot_keys)
    linked = linked_components(links, "item", "head")
    labels = checkpointed(
        members.select("item")
        .distinct()
        .join(linked, "item", "left")
        .select("item", F.coalesce("component", "item").alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return hot_split_join(labels, sizes, "label", max_hot_keys=max_hot_keys).select(
        F.col("item"), F.col("label").alias("component"), "component_size"
    )
