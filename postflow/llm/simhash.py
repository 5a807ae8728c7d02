"""SimHash near-duplicates found with tables of distances to pivot fingerprints.

A fingerprint has 64 bits; a bit is set when more than half of the text's
shingle hashes have it set. Two texts are linked when their fingerprints differ
in at most ``max_bits`` bits.

Search. For each distinct fingerprint the Hamming distances to ``PIVOTS``
reference fingerprints are computed once, separately over the four quarters of
the word. Distances to a pivot differ by at most the number of differing bits
(triangle inequality), and two differing bits touch at most two quarters, so a
linked pair has identical pivot distances in at least two quarters. Those
distance tuples are the join keys. Of the pairs that meet, those whose whole
pivot distances differ by more than ``max_bits`` in any coordinate are
discarded, and the survivors are verified on the fingerprints themselves.

Crowded cells. Near copies of one text can put very many different fingerprints
into one cell. Cells above ``crowd`` members are not paired up: two
fingerprints within two bits share a neighbour one flip away from both, so each
member is listed under itself and its 64 one-bit neighbours, where at most 65
fingerprints can ever meet, and is linked to the least one listed there. That
is exact and linear in the members of the cell.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.texts import map_texts
from postflow.operators.components import linked_components
from postflow.session import checkpointed

SEED = 42
QUARTERS = 4
#: Reference fingerprints: 64-bit hashes of their numbers, read as signed integers.
PIVOTS = [int(np.uint64(xxhash.xxh64_intdigest(bytes([i]), SEED)).astype(np.int64)) for i in range(12)]
_BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a UTF-8 text; 0 for NULL and for texts without words.

    A-Z is lower-cased, words are split at ASCII white space, and repeated
    shingles count every time. A text of fewer words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _BLOCK):
        block = hashes[at : at + _BLOCK]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(doc_id, bits) with one row per row of ``docs``; bits is the signed 64-bit fingerprint."""

    def run(texts: list[bytes | None]) -> dict:
        return {"bits": np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.int64)}

    return map_texts(docs, run, "bits bigint", id_col, text_col, as_bytes=True)


def _pivot_table(distinct: DataFrame) -> DataFrame:
    """(bits, whole, keys): distances to every pivot, and one key per pair of quarters."""
    width = 64 // QUARTERS
    masks = [((1 << width) - 1) << (width * q) for q in range(QUARTERS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    near = distinct.select(
        "bits",
        *(
            F.array(
                *(F.bit_count(F.col("bits").bitwiseXOR(F.lit(p)).bitwiseAND(F.lit(m))).cast("tinyint") for p in PIVOTS)
            ).alias(f"q{q}")
            for q, m in enumerate(signed)
        ),
    )
    whole = F.array(*(sum((F.col(f"q{q}")[i] for q in range(1, QUARTERS)), F.col("q0")[i]) for i in range(len(PIVOTS))))
    keys = F.array(*(F.xxhash64(F.lit(f"{a}{b}"), f"q{a}", f"q{b}") for a, b in combinations(range(QUARTERS), 2)))
    return near.select("bits", whole.alias("whole"), keys.alias("keys"))


def close_pairs(distinct: DataFrame, max_bits: int = 2, crowd: int = 200) -> DataFrame:
    """(a, b): links that connect every two fingerprints of ``distinct.bits`` within ``max_bits``.

    Pairs of crowded cells are represented by links to a common member; every
    link returned joins fingerprints that are connected through close pairs.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2: wider searches need more quarters")
    table = _pivot_table(distinct)
    cells = checkpointed(table.select("bits", "whole", F.explode("keys").alias("cell")))
    sizes = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    small, large = sizes.where(F.col("members") <= crowd), sizes.where(F.col("members") > crowd)

    met = cells.join(small.select("cell"), "cell")
    other = met.select("cell", F.col("bits").alias("b"), F.col("whole").alias("whole_b"))
    apart = F.array_max(F.zip_with("whole", "whole_b", lambda x, y: F.abs(x - y)))
    pairs = (
        met.select("cell", F.col("bits").alias("a"), "whole")
        .join(other, "cell")
        .where((F.col("a") < F.col("b")) & (apart <= max_bits))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .select("a", "b")
    )

    # Around one middle word at most 65 fingerprints meet; all are within two bits of each other.
    crowded = cells.join(large.select("cell"), "cell", "left_semi").select("bits").distinct()
    if max_bits == 1:
        flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: _flipped(F.col("bits"), i))
        beside = crowded.select("bits", F.explode(flips).alias("b"))
        linked = beside.join(crowded.select(F.col("bits").alias("b")), "b", "left_semi")
        return pairs.unionByName(linked.select(F.col("bits").alias("a"), "b"))
    around = F.concat(
        F.array("bits"), F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: _flipped(F.col("bits"), i))
    )
    listed = crowded.select("bits", F.explode(around).alias("middle"))
    groups = listed.groupBy("middle").agg(F.collect_list("bits").alias("near")).where(F.size("near") > 1)
    linked = groups.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a != b")
    return pairs.unionByName(linked).distinct()


def _flipped(bits: F.Column, i: F.Column) -> F.Column:
    return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), i))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per row of ``docs``.

    component_id is the smallest id reachable through links. Rows without an id
    keep a fingerprint and take the component of rows with the same one, or
    NULL when there is none. Repeated rows are equal texts and share a
    component. An empty table gives an empty result.
    """
    marked = checkpointed(fingerprints(docs, id_col, text_col, shingle_words))
    grouped = _grouped(marked, max_bits)
    least = grouped.groupBy("grp").agg(F.min("head").alias("component_id"))
    named = grouped.join(least, "grp").select("bits", "component_id")
    return marked.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _grouped(marked: DataFrame, max_bits: int) -> DataFrame:
    """(bits, head, grp): the group of each fingerprint that a row with an id has, and the smallest such id."""
    classes = checkpointed(marked.groupBy("bits").agg(F.min("doc_id").alias("head")).where("head IS NOT NULL"))
    pairs = close_pairs(classes.select("bits"), max_bits)
    heads = linked_components(pairs, "a", "b").withColumnsRenamed({"item": "bits", "component": "grp"})
    return classes.join(heads, "bits", "left").withColumn("grp", F.coalesce("grp", "bits"))


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row of ``docs`` for each group: one that has the group's smallest id.

    Rows that share an id but not a group are told apart by their fingerprints,
    so neither text is lost. Rows without an id cannot be named and stay.
    """
    named = docs.where(F.col(id_col).isNotNull())
    marked = checkpointed(fingerprints(named, id_col, text_col, shingle_words))
    first = _grouped(marked, max_bits).groupBy("grp").agg(F.min(F.struct("head", "bits")).alias("row"))
    chosen = checkpointed(first.select(F.col("row.head").alias(id_col), F.col("row.bits").alias("_bits_")))
    kept = named.join(chosen.select(id_col).distinct(), id_col, "left_semi")
    repeated = checkpointed(marked.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("doc_id").alias(id_col)))
    if not repeated.isEmpty():
        again = kept.join(repeated, id_col, "left_semi").withColumn("_text_", F.xxhash64(F.col(text_col).cast("string")))
        bits = fingerprints(again, "_text_", text_col, shingle_words).distinct().toDF("_text_", "_bits_")
        told = again.join(bits, "_text_").join(chosen, [id_col, "_bits_"], "left_semi").dropDuplicates([id_col, "_bits_"])
        kept = kept.join(repeated, id_col, "left_anti").unionByName(told.select(*docs.columns))
    return kept.unionByName(docs.where(F.col(id_col).isNull()))
