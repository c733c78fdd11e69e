"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text seen so far, bucketed and
sorted by the text's SHA-256.  New documents are reduced to one row per
digest, anti-joined with the index by merging the sorted buckets (the index
itself is never shuffled), and the digests that were not in it are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm.tables import read_documents, stored
from depotlens.sources.sinks import new_location

INDEX_SCHEMA = "digest binary, keep_id bigint"


class DigestIndex:
    """The digests of all texts accepted so far, as a bucketed table of the session's catalog.

    ``buckets`` fixes the number of hash buckets for the life of the table;
    choose it so that one bucket of the full index fits a task.  A catalog
    with a metastore keeps the table for later sessions.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int | None = None):
        self.spark, self.table = spark, table
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if not spark.catalog.tableExists(table):
            empty = spark.createDataFrame([], INDEX_SCHEMA)
            self._writer(empty).option("path", path).saveAsTable(table)

    def _writer(self, rows: DataFrame):
        return rows.write.format("parquet").bucketBy(self.buckets, "digest").sortBy("digest")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, rows: DataFrame) -> None:
        dealt = rows.select("digest", "keep_id").repartition(self.buckets, "digest")
        self._writer(dealt).mode("append").saveAsTable(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for every row of ``docs`` whether it stays, and add its text to ``index``.

    Texts are equal when their bytes are; null counts as the empty text.  Of
    equal texts within ``docs`` the row with the largest ``doc_id`` stays (a
    null ``doc_id`` only if all are null), unless the index already holds the
    text: then the row kept earlier stays.  Rows that repeat both text and
    ``doc_id`` share one decision, so delivering a table again gives the same
    result.  An empty table gives an empty result; other columns of ``docs``
    are ignored.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``: the ID of the
    row that stays, the number of rows of ``docs`` with this text, whether
    this row stays, and the digest in hex.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"))
    groups = stored(
        rows.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        ),
        "text-groups",
    )
    index.append(groups.hint("merge").join(index.read(), "digest", "left_anti"))
    kept = groups.drop("keep_id").hint("merge").join(index.read(), "digest")
    return rows.join(stored(kept, "kept-texts"), "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def distinct_texts(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay by ``deduplicate``, with all their columns.

    Of rows that repeat both text and ``doc_id`` one stays.
    """
    decided = deduplicate(docs, index).where("kept")
    key = ["digest", "id", "unnamed"]
    id_key = [F.coalesce("doc_id", F.lit(0)).alias("id"), F.isnull("doc_id").alias("unnamed")]
    kept = stored(decided.select(F.col("text_sha256").alias("digest"), *id_key).distinct(), "kept-rows")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.sha2(text, 256).alias("digest"), *id_key, F.struct("*").alias("row"))
    return rows.join(kept, key).dropDuplicates(key).select("row.*")


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the session's shared storage."""
    name = f"text_digests_{uuid.uuid4().hex}"
    return DigestIndex(spark, name, new_location(spark, name))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The decision for every document of the folder, starting from an empty index."""
    return deduplicate(read_documents(spark, folder), new_index(spark))
