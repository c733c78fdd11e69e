"""Batch jobs that store tables: ingestion, the sales tracker report, the KPI
history and the outreach lists.

Each job takes explicit destination paths.  The ``*_run`` functions take a
folder of raw sheet tables, write to a fresh folder under the session's
shared storage (``sources.sinks.storage_root``) and return the stored table,
so the result read back is exactly what a downstream reader sees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.periods import DEFAULT_AS_OF, to_date
from depotlens.operators import cube, customers, sales, summaries
from depotlens.operators.cleaning import ORDER_COLUMNS, clean_orders, clean_targets, rejected_orders
from depotlens.plans import inputs
from depotlens.sources.sinks import drop_location, new_location, write_table

# Ingestion -------------------------------------------------------------------


def ingest_orders(
    raw: DataFrame, aliases: DataFrame, orders_path: str, rejected_path: str | None = None
) -> None:
    """Clean the raw orders sheet and replace the cleaned table, partitioned by year and month.

    Rows whose date does not parse or whose payment is not above zero are
    written beside it with the reason, when ``rejected_path`` is given.
    Cleaning is a narrow stage, so each task writes the month partitions of
    its own rows.  Both outputs derive from ``raw``, which is scanned once per
    output; read a sheet that can't be split with ``tasks``
    (the rejected rows read only the three raw columns they show).
    """
    write_table(clean_orders(raw, aliases), orders_path, ["year", "month"])
    if rejected_path is not None:
        write_table(rejected_orders(raw), rejected_path)


def ingest_targets(raw: DataFrame, targets_path: str) -> None:
    """Type the raw targets sheet and replace the cleaned targets table."""
    write_table(clean_targets(raw), targets_path)


def read_cleaned_orders(spark: SparkSession, path: str, stream_path: str | None = None) -> DataFrame:
    """The stored cleaned orders, in the column order of ``clean_orders``.

    ``stream_path`` is the table that streaming ingestion appends to; it may
    not exist yet.  The two are kept apart because a table written by a
    stream lists its own files, and readers see no others.
    """
    stored = spark.read.parquet(path).select(*ORDER_COLUMNS)
    if stream_path is None:
        return stored
    try:
        arrived = spark.read.parquet(stream_path)
    except AnalysisException:
        return stored
    return stored.unionByName(arrived.select(*ORDER_COLUMNS))


def ingest_orders_run(spark: SparkSession, folder: str) -> DataFrame:
    root = new_location(spark, "ingest")
    ingest_orders(
        inputs.raw_orders(spark, folder),
        inputs.rider_aliases(spark, folder),
        f"{root}/orders",
        f"{root}/rejected",
    )
    return read_cleaned_orders(spark, f"{root}/orders")


def rejected_order_rows_run(spark: SparkSession, folder: str) -> DataFrame:
    root = new_location(spark, "ingest")
    ingest_orders(
        inputs.raw_orders(spark, folder),
        inputs.rider_aliases(spark, folder),
        f"{root}/orders",
        f"{root}/rejected",
    )
    return spark.read.parquet(f"{root}/rejected").select(
        "sheet_row", "reason", "date_of_order", "total_payment"
    )


def ingest_targets_run(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{new_location(spark, 'targets')}/targets"
    ingest_targets(inputs.raw_targets(spark, folder), path)
    return spark.read.parquet(path).select(
        "sheet_row", "period", "period_type", "target_gmv", "target_revenue",
        "target_profit", "target_orders", "target_delivery_cost",
    )


# Reports -------------------------------------------------------------------------


def write_sales_tracker_report(
    o: DataFrame, t: DataFrame, path: str, as_of: dt.date | str = DEFAULT_AS_OF
) -> None:
    """Store the four-row sales tracker report for ``as_of``, one partition per date.

    Only the partition of that date is replaced, so reports of other dates stay.
    """
    d = to_date(as_of)
    report = sales.sales_tracker_report(o, t, d).withColumn("as_of", F.lit(d))
    write_table(report, path, ["as_of"], dynamic=True)


def sales_tracker_report_run(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{new_location(spark, 'sales_tracker')}/report"
    d = DEFAULT_AS_OF
    write_sales_tracker_report(inputs.orders(spark, folder), inputs.targets(spark, folder), path, d)
    stored = spark.read.parquet(path).where(F.col("as_of") == F.lit(d))
    return stored.select(
        "period", "gmv", "revenue", "orders", "profit", "break_even",
        "target_gmv", "target_revenue", "revenue_change_pct", "gmv_change_pct",
    )


def write_kpi_history(
    o: DataFrame,
    path: str,
    start: dt.date | str = dt.date(2025, 1, 1),
    end: dt.date | str = dt.date(2025, 12, 31),
) -> None:
    """Store the daily KPI backfill, partitioned by the year of the as-of date."""
    history = sales.daily_kpi_backfill(o, start, end).withColumn("as_of_year", F.year("as_of"))
    write_table(history, path, ["as_of_year"], dynamic=True)


def daily_kpi_backfill_run(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{new_location(spark, 'kpi_history')}/history"
    write_kpi_history(inputs.orders(spark, folder), path)
    return spark.read.parquet(path).select(
        "as_of", "period", "gmv", "revenue", "orders", "profit", "break_even"
    )


OUTREACH_FOLDERS = {customers.ACTIVE: "active", customers.AT_RISK: "at_risk",
                    customers.CHURNED: "churned"}


def write_outreach_lists(o: DataFrame, path: str, as_of: dt.date | str = DEFAULT_AS_OF) -> None:
    """Store one list per status: Active and At Risk by days ascending, Churned descending.

    The lists are range-partitioned on (list, days, customer), so every list
    is spread over many tasks yet its part files are in list order.
    """
    p = customers.customer_outreach_lists(o, as_of)
    days = F.when(F.col("status") == customers.CHURNED, -F.col("days_since")).otherwise(
        F.col("days_since")
    )
    folder = F.coalesce(
        *[F.when(F.col("status") == s, F.lit(f)) for s, f in OUTREACH_FOLDERS.items()]
    )
    # The list names sort in list order, so one sort on (list, days, customer)
    # both orders each list and meets the writer's sort on the partition column.
    keys = ["list", "_days", "customer"]
    ranked = p.withColumns({"list": folder, "_days": days})
    spread = ranked.repartitionByRange(*keys).sortWithinPartitions(*keys)
    write_table(spread.drop("_days"), path, ["list"])


def customer_outreach_lists_run(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{new_location(spark, 'outreach')}/lists"
    write_outreach_lists(inputs.orders(spark, folder), path)
    return spark.read.parquet(path).select(
        "customer", "status", "last_order", "days_since", "orders", "revenue", "primary_area"
    )


def write_sales_cube(o: DataFrame, path: str) -> None:
    """Replace the stored sales cube, one partition per cut (see ``operators.cube``).

    The sales per customer are kept in a table of their own until then.
    """
    spark = o.sparkSession
    staging = new_location(spark, "customer-sales")
    write_table(cube.customer_sales(o), staging)
    write_table(cube.sales_cube(spark.read.parquet(staging)), path, ["cut"])
    drop_location(spark, staging)


def read_sales_cut(spark: SparkSession, path: str, dimensions: list[str]) -> DataFrame:
    """The stored sales by ``dimensions``, in any order; ``[]`` gives the totals. Reads that cut only."""
    cut = spark.read.parquet(path).where(F.col("cut") == cube.cut_name(dimensions))
    return cut.select(*dimensions, "orders", *cube.MEASURES, "customers")


def sales_cube_run(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{new_location(spark, 'sales_cube')}/cube"
    write_sales_cube(inputs.orders(spark, folder), path)
    return spark.read.parquet(path).drop("cut")


def write_delivery_summaries(o: DataFrame, path: str) -> None:
    """Store the delivery-time summaries of the days in ``o``, one partition per day.

    Days that ``o`` does not hold stay as they are, so new days can be added
    and a corrected day replaces itself.
    """
    daily = summaries.delivery_summaries(o).repartition("order_date")
    write_table(daily, path, ["order_date"], dynamic=True)


def delivery_time_percentiles_run(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{new_location(spark, 'delivery_summaries')}/days"
    write_delivery_summaries(inputs.orders(spark, folder), path)
    return summaries.delivery_time_percentiles(spark.read.parquet(path))
