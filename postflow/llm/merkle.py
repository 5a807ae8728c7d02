"""A Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

Rows are leaves. Within a group (such as a language) the leaves stand in order
of their ids, and every ``arity`` consecutive nodes become their parent until
one is left, the group's subroot. The subroots, in order of their groups, are
joined in the same way up to the root. A run at the end may hold fewer nodes;
a run of one is hashed like any other.

Every level is one self-join: a node looks up its siblings by their computed
indices, and the first node of each run then emits the parent. No task ever
holds more than its share of a level, however large a group is. Levels are
written as tables, so a lost executor costs one level at most.

A digest H is the SHA-256 of lower-case hexadecimal digests put together; they
are kept as 32 bytes here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.operators.rows import with_positions
from postflow.operators.skew import hot_split_join
from postflow.session import run_folder

#: The siblings on the way from a node to the root: those of its run before and after it, level by level.
PATH = "array<struct<before:binary,after:binary>>"

#: So many levels are joined in one job on the way down, which bounds what the plan of a job takes.
_JOINS = 4


def field(value: Column) -> Column:
    """A value as it enters a leaf: its length in bytes, a colon and its text, so that no two rows read alike; - if NULL."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(values: Sequence[Column]) -> Column:
    """The digest of a row with these values."""
    return F.unhex(F.sha2(F.concat(*map(field, values)), 256))


def digest_of(digests: Column) -> Column:
    """H of binary digests that were put together."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, run: digest_of(F.concat(run["before"], node, run["after"])))


def proof(path: Column) -> Column:
    """All siblings of a path, level by level, each level from left to right."""
    return F.aggregate(path, F.lit(b""), lambda found, run: F.concat(found, run["before"], run["after"]))


def _written(nodes: DataFrame) -> DataFrame:
    """``nodes`` as a table in the shared folder. Unlike a checkpoint it brings no constraints along, which double with every level."""
    folder = run_folder(nodes.sparkSession, "manifest")
    nodes.write.parquet(folder)
    return nodes.sparkSession.read.schema(nodes.schema).parquet(folder)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their index within ``part`` and the number of leaves there."""
    placed = with_positions(leaves, ["part", "doc_id", "digest"])
    sizes = placed.groupBy("part").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("size"))
    joined = hot_split_join(placed, _written(sizes), "part")
    return _written(joined.withColumn("index", F.col("position") - F.col("first")).drop("position", "first"))


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with the digests of their run before and after them."""
    slot = F.pmod("index", F.lit(arity))
    nothing = F.lit(b"")
    before, after = [nothing], [nothing]
    found = nodes
    for step in range(1, arity):
        wraps = slot + step >= arity
        other = F.col("index").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("index") + step - F.when(wraps, arity).otherwise(0)
        sibling = nodes.select("part", F.col("index").alias("_at"), F.col("digest").alias(f"_{step}"))
        found = found.withColumn("_at", other).join(sibling, ["part", "_at"], "left").drop("_at")
        here = F.coalesce(F.col(f"_{step}"), nothing)
        before.append(F.when(wraps, here).otherwise(nothing))
        after.append(F.when(wraps, nothing).otherwise(here))
    made = found.withColumns({"before": F.concat(*before), "after": F.concat(*after)})
    return made.drop(*(f"_{step}" for step in range(1, arity)))


def _grow(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels below the top with their siblings, and the top: one node per part.

    ``nodes`` hold part, index, size and digest. A part that is down to one
    node waits, unchanged, for the larger ones.
    """
    levels = []
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        level = _written(_with_siblings(nodes, arity))
        levels.append(level)
        parent = digest_of(F.concat("before", "digest", "after"))
        nodes = level.where(F.pmod("index", F.lit(arity)) == 0).select(
            "part",
            F.floor(F.col("index") / arity).alias("index"),
            F.ceil(F.col("size") / arity).alias("size"),
            F.when(F.col("size") == 1, F.col("digest")).otherwise(parent).alias("digest"),
        )
        most = -(-most // arity)
    return levels, nodes


def _descend(levels: list[DataFrame], top: DataFrame, arity: int, given: Sequence[str]) -> DataFrame:
    """The nodes of the lowest level with the columns ``given`` of their part's top node, and their whole path."""
    for height, level in reversed(list(enumerate(levels))):
        run = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast(PATH))
        above = top.select("part", F.col("index").alias("_at"), F.col("path").alias("_above"), *given)
        found = level.withColumn("_at", F.floor(F.col("index") / arity)).join(above, ["part", "_at"])
        top = found.withColumn("path", F.concat(run, "_above")).drop("_at", "_above", "before", "after")
        if height and height % _JOINS == 0:
            top = _written(top)
    return top


def manifest(
    rows: DataFrame,
    fields: Sequence[str],
    id_col: str = "doc_id",
    group_col: str = "lang",
    arity: int = 2,
    carry: dict[str, Column] | None = None,
) -> DataFrame:
    """(doc_id, leaf, subroot, root, path, *carry), one row per row of ``rows``; digests are binary.

    ``fields`` are the columns that the digest of a row covers, in this order.
    ``path`` lists the siblings on the way to the root, for ``folded`` and
    ``proof``. ``carry`` adds columns computed from the row.

    A NULL id or group orders before all others; rows with the same id are
    ordered by their digests, so equal rows may trade places without effect.
    An empty table has no root and no rows.
    """
    if arity < 2:
        raise ValueError("a parent needs at least two children")
    extra = carry or {}
    leaves = rows.select(
        # A NULL group comes first, and still is a key that joins.
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("part"),
        F.col(id_col).cast("bigint").alias("doc_id"),
        leaf_digest([F.col(c) for c in fields]).alias("digest"),
        F.struct(F.lit(0).alias("_"), *(c.alias(name) for name, c in extra.items())).alias("carried"),
    )
    levels, subroots = _grow(_numbered(leaves), arity)
    subroots = _written(subroots)

    groups = with_positions(subroots.select(F.lit(0).alias("part"), F.col("part").alias("group"), "digest"), ["group"], "index")
    groups = groups.withColumn("size", F.lit(subroots.count()))
    upper, root = _grow(groups, arity)
    root = root.withColumns({"root": F.col("digest"), "path": F.array().cast(PATH)})
    found = _descend(upper, root, arity, ["root"])
    known = found.select(F.col("group").alias("part"), F.col("digest").alias("subroot"), "root", "path")
    placed = _descend(levels, subroots.join(known, "part"), arity, ["subroot", "root"])
    carried = (F.col("carried")[name].alias(name) for name in extra)
    return placed.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", *carried)
