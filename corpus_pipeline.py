"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns them in
the same columns; the last one returns where each piece of them is packed.
Between stages the documents are written and read again, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import packing, personal_data, quality, repeats, simhash
from postflow.session import run_folder
from postflow.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the corpus's labels, finds to be of low quality."""
    return quality.keep_good(docs, quality.train(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group within 2 bits of SimHash over 3-word shingles."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of 13 words or more that an earlier document holds."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = repeats.remove_repeats(docs, window=13, layout=True, carry=others)
    return _as_before(cut.select("doc_id", F.col("kept").alias("text"), "carried.*"), docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses, IP numbers, card and phone numbers by their kind."""
    return _as_before(personal_data.redact(docs, personal_data.train(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokenised documents into sequences of 1024 tokens."""
    return packing.pack_documents(docs, packing.default_path(), capacity=1024, end_id=2)


def _as_before(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with n_chars counted anew."""
    return changed.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        at = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(at)
        docs = spark.read.parquet(at)
    return docs
