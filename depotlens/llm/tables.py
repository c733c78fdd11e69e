"""Helpers shared by the corpus operators: inputs, stored steps and samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.sources.sinks import new_location


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared storage and read back.

    Later steps then neither recompute it nor depend on the executors that
    made it, and joins on it start from fresh exchanges, which adaptive
    execution can split where a key is hot.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """The document's cross-validation fold: crc32 of its ID as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def bounded_sample(df: DataFrame, group: str, per_group: int, by: Column) -> DataFrame:
    """About ``per_group`` rows of each value of ``group``, chosen by a hash of ``by``.

    A fixed hash makes the sample the same on every run.  The number of rows
    varies by its square root around ``per_group``; a group with fewer rows is
    taken whole.  The sample's IDs are therefore few enough to broadcast.  ``group`` must have few values (a class or a language).
    """
    counts = df.where(F.col(group).isNotNull()).groupBy(group).count().collect()
    if not counts:
        return df.limit(0)
    shares = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, per_group / r[1]))])
    place = F.pmod(F.xxhash64(F.lit("sample"), by), F.lit(1 << 30)) / float(1 << 30)
    return df.where(F.col(group).isNotNull() & (place < shares[F.col(group)]))
