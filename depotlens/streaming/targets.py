"""Keep the targets table equal to the newest whole-sheet export.

Every export file of the targets sheet is a complete snapshot, edited in
place between exports, so appending would double-count.  Exports arrive as
rows (``export_id``, ``exported_at``, ``file_name``, ``body``) in Parquet
files under a landing folder; a Structured Streaming query takes them in and,
for each micro-batch, replaces the stored table when the batch holds an
export newer than the stored one.  Newer means a later ``exported_at``, and
among equal times the larger ``export_id``.  Taking the files one at a
time, all at once or with restarts therefore ends with the same table, and
the checkpoint keeps the file progress so no export is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from depotlens.operators.cleaning import TARGET_AMOUNT_COLUMNS
from depotlens.functions.expressions import parse_amount, parse_sheet_date
from depotlens.sources.exports import read_target_exports

SNAPSHOT_COLUMNS = [
    "export_id", "record", "period", "period_type", *TARGET_AMOUNT_COLUMNS,
]


def clean_export_records(records: DataFrame) -> DataFrame:
    """Type parsed export records as the cleaned targets table: dates and decimals."""
    return records.select(
        "export_id",
        "record",
        parse_sheet_date("period").alias("period"),
        "period_type",
        *[parse_amount(c).alias(c) for c in TARGET_AMOUNT_COLUMNS],
    )


def newest_export(exports: DataFrame) -> DataFrame:
    """The single newest export row: latest ``exported_at``, then largest ``export_id``."""
    best = exports.agg(
        F.max_by(F.struct("export_id", "exported_at", "body"),
                 F.struct("exported_at", "export_id")).alias("e")
    )
    return best.where(F.col("e").isNotNull()).select("e.*")


def snapshot_of(exports: DataFrame) -> DataFrame:
    """The cleaned records of the newest export among ``exports``, with its ``exported_at``."""
    top = newest_export(exports)
    cleaned = clean_export_records(read_target_exports(top.select("export_id", "body")))
    return cleaned.join(top.select("export_id", "exported_at"), "export_id")


def _version_path(dest: str) -> str:
    return f"{dest.rstrip('/')}_version"


def _stored_version(spark: SparkSession, dest: str):
    try:
        row = spark.read.parquet(_version_path(dest)).collect()
    except AnalysisException:
        return None
    return (row[0]["exported_at"], row[0]["export_id"]) if row else None


def apply_exports(spark: SparkSession, exports: DataFrame, dest: str) -> bool:
    """Replace the table at ``dest`` if ``exports`` holds a newer export; True if replaced.

    Only the version of the newest export (two scalars) and that of the
    stored table reach the driver; parsing and writing stay on the executors.
    """
    top = newest_export(exports).select("exported_at", "export_id").collect()
    if not top:
        return False
    candidate = (top[0]["exported_at"], top[0]["export_id"])
    stored = _stored_version(spark, dest)
    if stored is not None and candidate <= stored:
        return False
    chosen = exports.where(F.col("export_id") == F.lit(candidate[1]))
    snapshot_of(chosen).write.mode("overwrite").parquet(dest)
    # Kept apart from the rows, because an export can be without any.
    version = chosen.select("exported_at", "export_id").distinct()
    version.write.mode("overwrite").parquet(_version_path(dest))
    return True


def start_targets_refresh(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    dest: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "10 minutes",
    max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Start taking in export files from ``landing`` and refreshing the table at ``dest``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    exports = reader.parquet(landing).select("export_id", "exported_at", "file_name", "body")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        apply_exports(batch.sparkSession, batch, dest)

    writer = exports.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def read_snapshot(spark: SparkSession, dest: str) -> DataFrame:
    """The stored targets snapshot without its version column."""
    return spark.read.parquet(dest).select(*SNAPSHOT_COLUMNS)
