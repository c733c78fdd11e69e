"""From raw documents to packed training sequences.

``run(spark, folder)`` applies the stages below in order to the ``documents``
table of a folder.  Every stage works on all rows that the one before kept;
its result is written to the session's shared storage and read again.  All
stages but the last return the columns of the documents unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm import decontamination, exact_dedup, packing, quality, shingle_join
from depotlens.llm.tables import read_documents, read_labels, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that a classifier learnt from the folder's ``labels`` accepts.

    Empty texts are judged like all others, and rows that repeat a text stay
    or go together.
    """
    scored = quality.score(docs, quality.fit(docs, read_labels(spark, folder)))
    return scored.where("quality_score >= 0.5").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each distinct text, the one with the largest ID; null counts as empty."""
    return exact_dedup.distinct_texts(docs, exact_dedup.new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest ID.

    Rows that share an ID stay or go together, and rows without one stay.
    """
    found = shingle_join.near_duplicates(docs)
    gone = stored(found.where("doc_id <> component_id").select("doc_id"), "near-copies")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no item of the folder's ``benchmark``, verbatim or re-parameterised."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    leaks = stored(decontamination.find_leaks(docs, items).select("version").distinct(), "leaks")
    rows = docs.select(F.struct("*").alias("row"), decontamination.text_version("doc_id").alias("version"))
    return rows.join(leaks, "version", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents as pieces of sequences of at most 2048 tokens."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of all documents of the folder that pass every stage."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
