"""Near-duplicate vectors by cross-polytope hashing.

Hashing. A vector is rotated by sign flips and fast Hadamard transforms; the
axis it then lies closest to, with its sign, is one cross-polytope hash. Close
vectors mostly share it. Each table joins ``HASHES`` such hashes into a bucket,
and a vector also looks into the ``PROBES`` buckets it missed most narrowly.

Pairs that meet in a bucket are compared exactly, inside the task that holds
the bucket. No pair leaves it: a task reports how many links each vector has
and, for components, one link from each vector to the least vector it is
connected with there. A pair may meet in several buckets; it counts in the
first table where it can meet, which both vectors' bucket lists tell.

Equal vectors are compared once, with the number of their copies. Buckets
above ``BLOCK`` vectors are cut into blocks, and each pair of blocks is a
bucket of its own, so a crowded bucket spreads over many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.components import linked_components
from postflow.session import checkpointed

TABLES, HASHES, PROBES, BLOCK = 10, 2, 2, 1000
_WORK = 1 << 18


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(n, -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return x / np.sqrt(width)


def buckets(vectors: np.ndarray, seed: int = 7) -> np.ndarray:
    """Bucket numbers by row, table and probe; probe 0 is the vector's own bucket."""
    n, dims = vectors.shape
    width = 1 << max(1, (dims - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :dims] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(TABLES, HASHES, 3, width))
    out = np.empty((n, TABLES, 1 + PROBES), dtype=np.int32)
    rows = np.arange(n)
    for t in range(TABLES):
        best, other, gap = [], [], []
        for h in range(HASHES):
            turned = padded
            for flip in signs[t, h]:
                turned = _hadamard(turned * flip)
            both = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            size = np.abs(np.take_along_axis(turned, both, axis=1))
            both = np.where((size[:, :1] >= size[:, 1:]), both, both[:, ::-1])
            vertex = 2 * both + (np.take_along_axis(turned, both, axis=1) < 0)
            best.append(vertex[:, 0])
            other.append(vertex[:, 1])
            gap.append(np.abs(size[:, 0] - size[:, 1]))
        own = np.stack(best, axis=1)
        order = np.argsort(np.stack(gap, axis=1), axis=1)  # the narrowest miss first
        weights = (2 * width) ** np.arange(HASHES)
        out[:, t, 0] = own @ weights
        for p in range(PROBES):
            near = own.copy()
            near[rows, order[:, p]] = np.stack(other, axis=1)[rows, order[:, p]]
            out[:, t, 1 + p] = near @ weights
    return out


def _meet(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether two vectors can meet in each table: one's own bucket is among the other's."""
    return (a[:, :, :1] == b).any(axis=2) | (b[:, :, :1] == a).any(axis=2)


def _compare(rows: pa.Table, threshold: float, dims: int) -> pa.Table:
    """Links found in the buckets of one task: (head, links, least) by vector."""
    cell = rows["cell"].to_numpy()
    order = np.argsort(cell, kind="stable")
    cell = cell[order]
    head, copies, table, probe, block, crossed = (
        rows[c].to_numpy()[order] for c in ("head", "copies", "place", "probe", "block", "crossed")
    )
    x = np.frombuffer(b"".join(rows["unit"].to_pylist()), dtype=np.float64).reshape(-1, dims)[order]
    codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), dtype=np.int32).reshape(-1, TABLES, 1 + PROBES)[order]
    links = np.zeros(len(cell), dtype=np.int64)
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    alive, step = np.arange(len(cell)), 1
    while len(alive):  # every pair of a bucket, by the distance of its rows
        alive = alive[alive + step < len(cell)]
        alive = alive[cell[alive] == cell[alive + step]]
        for at in range(0, len(alive), _WORK):
            i = alive[at : at + _WORK]
            j = i + step
            fit = ((probe[i] == 0) | (probe[j] == 0)) & ((block[i] != block[j]) == crossed[i]) & (head[i] != head[j])
            i, j = i[fit], j[fit]
            near = np.einsum("ij,ij->i", x[i], x[j]) >= threshold
            i, j = i[near], j[near]
            if not len(i):
                continue
            a, b, t, each = codes[i], codes[j], table[i], np.arange(len(i))
            first = _meet(a, b).argmax(axis=1) == t
            # In one table two vectors may meet in both their buckets: the one of the smaller head counts.
            own_i, own_j = a[each, t, 0], b[each, t, 0]
            twice = (own_i != own_j) & (a[each, t] == own_j[:, None]).any(1) & (b[each, t] == own_i[:, None]).any(1)
            here = np.where(probe[i] == 0, own_i, own_j)
            first &= ~twice | (here == np.where(head[i] < head[j], own_i, own_j))
            i, j = i[first], j[first]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            left.append(i)
            right.append(j)
        step += 1
    a, b = np.concatenate(left), np.concatenate(right)
    least = head.copy()
    while len(a):
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        if (before == least).all():
            break
    found = links > 0
    return pa.table({"head": head[found], "links": links[found], "least": least[found]})


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = 0.98,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per row of ``vectors``.

    Vectors of the same non-NULL label link when their cosine, in double
    precision, reaches ``threshold``. n_links counts the other rows linked
    directly, component_id is the smallest id reachable, and kept marks the row
    with that id. Vectors that are NULL, empty, zero, or hold NULL or non-finite
    numbers link with nothing; so do rows without an id, whose component is
    NULL. Vectors of different lengths never link. Rows that repeat an id with
    different vectors report the links of all of them.
    """
    x = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(label_col).alias("label"), x.alias("x"))
    sound = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("x", lambda v: v != 0)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))
    # Adding zero turns -0.0 into 0.0, so that equal vectors are equal keys.
    rows = checkpointed(rows.select("vec_id", "label", F.when(usable, F.transform("x", lambda v: v + 0.0)).alias("x")))
    classes = checkpointed(
        rows.where("x IS NOT NULL")
        .groupBy("label", "x")
        .agg(F.min("vec_id").alias("head"), F.count(F.lit(1)).alias("copies"))
        .withColumn("dims", F.size("x"))
    )
    found = []
    for dims in (r[0] for r in classes.select("dims").distinct().collect()):
        found.append(_links(classes.where(F.col("dims") == dims), dims, threshold))
    if not found:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    links = checkpointed(links)
    others = links.groupBy("head").agg(F.sum("links").alias("links"))
    # Heads are the least ids of their classes; a repeated id joins the classes that hold it.
    shared = rows.where("x IS NOT NULL").join(classes.select("label", "x", "head"), ["label", "x"]).select("vec_id", "head")
    chains = links.select("head", "least").unionByName(shared.select("head", F.col("vec_id").alias("least")))
    components = linked_components(chains, "head", "least").withColumnRenamed("item", "vec_id")
    counted = classes.join(others, "head", "left").select(
        "label", "x", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    result = rows.join(counted, ["label", "x"], "left").join(components, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def _links(classes: DataFrame, dims: int, threshold: float) -> DataFrame:
    """(head, links, least) of the different vectors, all of ``dims`` numbers; several rows per vector."""
    parts = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def hashed(batches):
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            size = np.abs(x).max(axis=1, keepdims=True)  # first to a size whose square is a sound number
            unit = x / size
            unit /= np.sqrt(np.einsum("ij,ij->i", unit, unit))[:, None]
            codes = buckets(unit)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(1),
                    batch.column(2),
                    batch.column(3),
                    pa.array([u.tobytes() for u in unit], pa.binary()),
                    pa.array([c.tobytes() for c in codes], pa.binary()),
                    pa.array(codes.reshape(len(x), -1).tolist(), pa.list_(pa.int32())),
                ],
                names=["head", "copies", "label", "unit", "codes", "listed"],
            )

    label = dict(classes.dtypes)["label"]
    marked = checkpointed(
        classes.select("x", "head", "copies", "label").mapInArrow(
            hashed, f"head bigint, copies bigint, label {label}, unit binary, codes binary, listed array<int>"
        )
    )
    marked = marked.withColumn("mark", F.xxhash64("unit"))  # a repeated id may hold different vectors
    places = marked.select("head", "label", "mark", F.posexplode("listed").alias("n", "bucket")).select(
        "head",
        "label",
        "mark",
        F.floor(F.col("n") / (1 + PROBES)).cast("int").alias("place"),
        (F.col("n") % (1 + PROBES)).alias("probe"),
        F.xxhash64("label", F.floor(F.col("n") / (1 + PROBES)), "bucket").alias("cell"),
    )
    sizes = (
        places.groupBy("cell")
        .agg(F.count(F.lit(1)).alias("members"), F.count_if(F.col("probe") == 0).alias("owners"))
        .where("members > 1 AND owners > 0")
        .select("cell", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    )
    # A vector of block b takes part in the pairs (b, 0), (b, 1), ...; one bucket per pair of blocks.
    met = places.join(sizes, "cell").withColumn("block", F.pmod(F.xxhash64("head"), "blocks").cast("int"))
    dealt = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "head",
        "label",
        "mark",
        "place",
        "probe",
        "block",
        (F.col("block") != F.col("other")).alias("crossed"),
        F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
    )
    rows = dealt.join(marked.drop("listed"), ["head", "label", "mark"])
    tasks = rows.withColumn("task", F.pmod("cell", F.lit(4 * parts)).cast("int")).drop("label", "mark")
    return tasks.groupBy("task").applyInArrow(
        lambda found: _compare(found, threshold, dims), "head bigint, links bigint, least bigint"
    )
