"""Table sinks and the shared storage location of written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder for tables this library writes on its own.

    That is the session's checkpoint folder (``spark.checkpoint.dir``, or the
    one set with ``setCheckpointDir``), which a cluster places on storage that
    all its machines share.  A session in local mode without one gets a new
    temporary folder; on a cluster the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="depotlens-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


# Folders that this process named and may remove again.
_made: set[str] = set()


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under ``storage_root`` for one run of a job."""
    path = f"{storage_root(spark)}/depotlens/{name}-{uuid.uuid4().hex}"
    _made.add(path)
    return path


def drop_location(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``new_location`` named in this process, once no plan reads it any more."""
    if path not in _made:
        raise ValueError(f"not made by this process: {path}")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    _made.remove(path)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    dynamic: bool = False,
) -> None:
    """Write ``df`` as Parquet, replacing the table (or, with ``dynamic``, only its partitions)."""
    w = df.write.mode(mode)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_report(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Deliver a result table as Parquet or as CSV with a header row."""
    if fmt == "csv":
        df.write.mode("overwrite").option("header", True).csv(path)
    elif fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
    else:
        raise ValueError(f"unsupported report format: {fmt}")
