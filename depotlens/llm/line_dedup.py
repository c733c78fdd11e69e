"""Removal of lines that recur across documents, counted in levelled sorted runs.

Each batch of documents is reduced to one row per line key with the number of
documents that hold it.  Keys that earlier runs already know to be frequent
are anti-joined away, and the rest is stored as a new run, bucketed and
sorted by the key's hash.  Once a level holds ``fanout`` runs they are merged
into one run of the next level, so a key is rewritten a logarithmic number of
times and a batch is compared with few runs.
"""

from __future__ import annotations

import uuid
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm.tables import read_documents, stored
from depotlens.sources.sinks import new_location

SPACE = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["k1", "k2"]


def line_keys(text: Column) -> Column:
    """The lines of ``text`` as an array of two 64-bit hashes each, null for a blank line.

    A line's key is the line without ASCII white space at its ends and with
    A-Z in lower case.
    """
    lines = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), "\n", -1)

    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(SPACE))
        hashes = F.struct(
            F.xxhash64(F.lit(1), bare).alias("k1"), F.xxhash64(F.lit(2), bare).alias("k2")
        )
        return F.when(bare != "", hashes)

    return F.transform(lines, key)


class LineRuns:
    """Document counts of line keys in levelled sorted runs, as tables of the session's catalog."""

    def __init__(self, spark: SparkSession, name: str, path: str, min_docs: int, fanout: int = 4):
        self.spark, self.name, self.path = spark, name, path
        self.min_docs, self.fanout = min_docs, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self.made = 0

    def _write(self, counts: DataFrame, level: int) -> None:
        table = f"{self.name}_l{level}_r{self.made}"
        self.made += 1
        dealt = counts.select(*KEY, "docs").repartition(self.buckets, *KEY)
        writer = dealt.write.format("parquet").bucketBy(self.buckets, *KEY).sortBy(*KEY)
        writer.option("path", f"{self.path}/{table}").saveAsTable(table)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(table)

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(t) for level in self.levels for t in level]

    def _merge(self, tables: list[str]) -> DataFrame:
        """The runs' counts added up.

        Their files are read without the buckets: Spark may take a union of
        bucketed tables for dealt by key when it is not, and then leaves a
        key's counts apart.
        """
        runs = [self.spark.read.parquet(f"{self.path}/{t}") for t in tables]
        return reduce(DataFrame.unionByName, runs).groupBy(*KEY).agg(F.sum("docs").alias("docs"))

    def add(self, docs: DataFrame) -> None:
        """Count the lines of a batch of documents that no earlier batch held."""
        keys = F.array_distinct(line_keys(F.col("text")))
        counts = (
            docs.select(F.explode(keys).alias("key"))
            .where("key is not null")
            .groupBy("key.k1", "key.k2")
            .agg(F.count(F.lit(1)).alias("docs"))
        )
        for run in self.runs():
            frequent = run.where(F.col("docs") >= self.min_docs)
            counts = counts.join(frequent.hint("merge"), KEY, "left_anti")
        self._write(counts, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = self._merge(self.levels[level])
            self.levels[level] = []
            self._write(merged, level + 1)
            level += 1

    def frequent(self) -> DataFrame:
        """The keys of lines that at least ``min_docs`` documents hold."""
        return self._merge([t for level in self.levels for t in level]).where(F.col("docs") >= self.min_docs).select(*KEY)


def drop_lines(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """``docs`` without the lines whose key is in ``frequent``.

    Returns ``doc_id, text, n_lines, n_dropped``: the lines that stay, joined
    by line feeds, the number of lines before, and of those dropped.  A null
    or empty text has one empty line, which stays.  Rows that repeat a
    ``doc_id`` are treated each by their own text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    version = F.xxhash64("doc_id", "text").alias("version")
    lines = rows.select(version, F.posexplode(line_keys(F.col("text"))).alias("line", "key"))
    hits = lines.where("key is not null").select("version", "line", "key.k1", "key.k2")
    drops = (
        hits.join(frequent, KEY)
        .groupBy("version")
        .agg(F.collect_set("line").alias("drops"))
    )
    joined = rows.withColumn("version", version).join(drops, "version", "left")
    return joined.select("doc_id", "text", "drops").mapInArrow(
        _without_lines, "doc_id bigint, text string, n_lines bigint, n_dropped bigint"
    )


def _without_lines(batches):
    for batch in batches:
        ids, texts, drops = batch.columns
        kept, total, dropped = [], [], []
        for text, drop in zip(texts, drops):
            lines = text.as_py().split("\n")
            gone = set(drop.as_py() or ())
            kept.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text.as_py())
            total.append(len(lines))
            dropped.append(len(gone))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(dropped, pa.int64())],
            ["doc_id", "text", "n_lines", "n_dropped"],
        )


def repeated_lines(
    spark: SparkSession, folder: str, min_docs: int = 10, batches: int = 5
) -> DataFrame:
    """Every document of the folder without the lines that ``min_docs`` documents share.

    The documents are counted in ``batches`` batches by a hash of their ID, more
    than a level of runs holds, so the first runs are merged before the last
    batch is compared with them.  Returns ``doc_id, n_lines, n_dropped,
    kept_sha256``, the last a digest of the text that stays.
    """
    docs = read_documents(spark, folder)
    name = f"line_runs_{uuid.uuid4().hex}"
    runs = LineRuns(spark, name, new_location(spark, name), min_docs)
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    for k in range(batches):
        runs.add(docs.where(batch == k))
    kept = drop_lines(docs, stored(runs.frequent(), "frequent-lines"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
