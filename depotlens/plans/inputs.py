"""Inputs of the dashboard queries, read from a folder of raw sheet tables.

A folder holds ``order_entries``, ``target_entries``, ``target_exports`` and
``rider_aliases`` as Parquet tables.  The cleaned orders (``o`` in the query
docstrings) and cleaned targets (``t``) are lazy plans over those tables:
Catalyst prunes every raw column a query does not need, and the cleaning is
one narrow stage in front of the query's own aggregation.  A deployment that
stores the cleaned table (see ``plans.jobs.ingest_orders``) reads it with
``spark.read.parquet`` instead and gets partition pruning on year and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotlens.operators.cleaning import clean_orders, clean_targets
from depotlens.sources.sheets import (
    read_order_entries,
    read_rider_aliases,
    read_target_entries,
    table_path,
)

ORDER_ENTRIES = "order_entries"
TARGET_ENTRIES = "target_entries"
TARGET_EXPORTS = "target_exports"
RIDER_ALIASES = "rider_aliases"


def raw_orders(spark: SparkSession, folder: str, tasks: int | None = None) -> DataFrame:
    """The raw orders sheet; ``tasks`` as in ``sources.sheets.read_order_entries``."""
    return read_order_entries(spark, table_path(folder, ORDER_ENTRIES), tasks)


def rider_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return read_rider_aliases(spark, table_path(folder, RIDER_ALIASES))


def raw_targets(spark: SparkSession, folder: str) -> DataFrame:
    return read_target_entries(spark, table_path(folder, TARGET_ENTRIES))


def target_exports(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, TARGET_EXPORTS)).select(
        "export_id", "exported_at", "file_name", "body"
    )


def orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, paid, dated orders."""
    return clean_orders(raw_orders(spark, folder), rider_aliases(spark, folder))


def targets(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned targets, every sheet row kept."""
    return clean_targets(raw_targets(spark, folder))
