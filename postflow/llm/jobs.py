"""The corpus jobs: each applies one operator to its table of a corpus folder.

Every job is ``job(spark, root)`` and reads ``<root>/<table>.parquet``. Where a
job reports digests instead of texts or token ids, they are derived here from
what the operator returns, so that results can be compared without storing the
corpus again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import alignment, licenses, packing, personal_data, pieces, quality, repeats, simhash, vectors, word_bpe
from postflow.sources.tables import read_table


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash over 3-word shingles and its group of documents within 2 bits."""
    return simhash.near_duplicate_groups(read_table(spark, root, "documents"), shingle_words=3, max_bits=2)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens."""
    packed = packing.pack_documents(read_table(spark, root, "documents"), packing.default_path(), 1024, end_id=2)
    return packed.withColumnRenamed("checksum", "ids_crc32")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of the text decoded from them."""
    path = word_bpe.default_path()
    decoded = word_bpe.decode_ids(word_bpe.encode_texts(read_table(spark, root, "documents"), path), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of each document in sentencepiece pieces, and digests of its token ids and of the text decoded from them."""
    path = pieces.default_path()
    decoded = pieces.decode_ids(pieces.encode_texts(read_table(spark, root, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
        "corrected",
    )


def vocabulary_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the byte-level tokens of each document line up with its sentencepiece pieces."""
    return alignment.align_vocabularies(read_table(spark, root, "documents"), packing.default_path(), pieces.default_path())


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the 13-word runs that an earlier document holds."""
    kept = repeats.remove_repeats(read_table(spark, root, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's number of links at cosine 0.98 within its label, and its component."""
    return vectors.near_vectors(read_table(spark, root, "embeddings"), threshold=0.98)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, root, "labels").where(~held_out)
    scored = quality.score_quality(docs, quality.train(docs, labels))
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document states."""
    return licenses.scan_licenses(read_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in each document, with counts and a digest of the strict finds."""
    docs = read_table(spark, root, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    strict = F.filter("spans", lambda s: s["strict"])

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
