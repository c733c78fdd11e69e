"""Continuous ingestion of order sheet rows and per-day sales totals.

Sheet rows arrive as Parquet files in a landing folder.  Both jobs are
Structured Streaming queries whose progress lives in a checkpoint folder:

* ``start_orders_ingest`` cleans each arriving row exactly as the batch
  ingestion does and appends it to the cleaned table, partitioned by year
  and month.  The file sink commits each micro-batch in its metadata log, so
  a stop and restart neither loses nor repeats rows.  Rows dated earlier
  than rows already seen are cleaned like any other and land in their own
  month; nothing is dropped for lateness.
* ``start_daily_sales`` keeps per-day totals in the streaming state store
  and rewrites the small per-day table after every micro-batch, so a late
  row updates the day it is dated.  The state holds one row per calendar
  day, which does not grow with order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depotlens.functions.expressions import null_token, sum0
from depotlens.operators.cleaning import clean_orders
from depotlens.sources.schemas import ORDER_ENTRIES_SCHEMA, ORDER_TEXT_COLUMNS


def read_order_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Order sheet rows arriving as Parquet files under ``landing``, null tokens made null."""
    reader = spark.readStream.schema(ORDER_ENTRIES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(landing)
    return raw.select("sheet_row", *[null_token(c).alias(c) for c in ORDER_TEXT_COLUMNS])


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval
    )


def start_orders_ingest(
    spark: SparkSession,
    landing: str,
    aliases: DataFrame,
    dest: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start cleaning arriving order rows into the table at ``dest``."""
    cleaned = clean_orders(read_order_stream(spark, landing, max_files_per_trigger), aliases)
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("year", "month")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start(dest)


def daily_totals(o: DataFrame) -> DataFrame:
    """Rows and money sums per order date; nulls count as 0."""
    return o.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        sum0("gmv").alias("gmv"),
        sum0("revenue").alias("revenue"),
        sum0("profit").alias("profit"),
    )


def start_daily_sales(
    spark: SparkSession,
    landing: str,
    aliases: DataFrame,
    dest: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start maintaining per-day sales totals at ``dest`` from arriving order rows.

    Each micro-batch emits the complete per-day table from the state store,
    which replaces the stored table; replaying a batch after a failure
    writes the same table again.
    """
    cleaned = clean_orders(read_order_stream(spark, landing, max_files_per_trigger), aliases)
    totals = daily_totals(cleaned)

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(dest)

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace)
    )
    return _trigger(writer, available_now, interval).start()
