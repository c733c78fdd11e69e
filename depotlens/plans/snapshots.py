"""Keep the stored cleaned orders equal to the newest export of the orders sheet.

Staff edit the sheet in place: rows change, move to another month, disappear
or count for the first time.  So every export is cleaned as a whole, and the
months in which it differs from the stored table are written anew; the files
of all other months stay as they are.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.expressions import row_digest
from depotlens.operators.cleaning import ORDER_COLUMNS, clean_orders
from depotlens.sources.sheets import read_orders_csv
from depotlens.sources.sinks import drop_location, new_location, write_table

MONTH = ["year", "month"]


def month_fingerprints(o: DataFrame) -> DataFrame:
    """Per month, a value that any added, removed or changed row alters, in whatever order rows come.

    One partial aggregation to a few numbers per month.  Repeated rows count.
    """
    return o.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(row_digest(ORDER_COLUMNS, 1).cast("decimal(20,0)")).alias("sum"),
        F.sum(row_digest(ORDER_COLUMNS, 2).cast("decimal(20,0)")).alias("check"),
    )


def _fingerprints(o: DataFrame) -> dict[tuple[int, int], tuple]:
    return {(r["year"], r["month"]): tuple(r)[2:] for r in month_fingerprints(o).collect()}


def _in_months(months: list[tuple[int, int]]) -> Column:
    """A condition on ``year`` and ``month`` that prunes partitions."""
    by_year: dict[int, list[int]] = {}
    for year, month in months:
        by_year.setdefault(year, []).append(month)
    return reduce(or_, [(F.col("year") == y) & F.col("month").isin(m) for y, m in by_year.items()])


def refresh_orders(spark: SparkSession, cleaned: DataFrame, path: str) -> list[tuple[int, int]]:
    """Make the orders table at ``path`` equal to ``cleaned``; return the months that were rewritten.

    ``cleaned`` is computed once, into a table of its own that is removed
    afterwards.  Only one line per calendar month reaches the driver.  The
    comparison reads the stored rows themselves, so running again after a
    failure completes the refresh, and running again after a success rewrites
    nothing.  A missing table is made from scratch.  A month that lost its
    last row is overwritten with an empty file.
    """
    staging = new_location(spark, "orders-refresh")
    write_table(cleaned.select(*ORDER_COLUMNS), staging, MONTH)
    staged = spark.read.parquet(staging)
    new = _fingerprints(staged)
    try:
        old = _fingerprints(spark.read.parquet(path))
    except AnalysisException:
        old = {}
    changed = [m for m in new if new[m] != old.get(m)]
    if changed:
        write_table(staged.where(_in_months(changed)), path, MONTH, dynamic=True)
    emptied = [m for m in old if m not in new]
    for year, month in emptied:
        write_table(staged.limit(0).drop(*MONTH), f"{path}/year={year}/month={month}")
    drop_location(spark, staging)
    return sorted(changed + emptied)


def refresh_orders_from_csv(
    spark: SparkSession, export: str, aliases: DataFrame, path: str
) -> list[tuple[int, int]]:
    """``refresh_orders`` with the whole-sheet CSV export in the folder ``export``.

    The export must have a ``sheet_row`` column, the line number that
    identifies a row from one export to the next.
    """
    return refresh_orders(spark, clean_orders(read_orders_csv(spark, export), aliases), path)
