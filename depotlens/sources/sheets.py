"""Scans of the raw sheets: the orders and targets tables and their CSV exports.

Every sheet cell is read as text under a fixed schema; typing happens in the
cleaning operators.  Missing-value tokens become null here, exactly as the
sheet reader of the dashboard does.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.expressions import null_token
from depotlens.sources.schemas import (
    ORDER_ENTRIES_SCHEMA,
    ORDER_HEADERS,
    ORDER_TEXT_COLUMNS,
    RIDER_ALIASES_SCHEMA,
    TARGET_ENTRIES_SCHEMA,
    TARGET_HEADERS,
    TARGET_TEXT_COLUMNS,
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _null_tokens(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select("sheet_row", *[null_token(c).alias(c) for c in columns])


def spread(df: DataFrame, tasks: int, key: str = "sheet_row") -> DataFrame:
    """``df`` in ``tasks`` ranges of ``key``, kept in the session's checkpoint folder if it has one.

    For ingestion of a sheet that was exported as one file with one Parquet
    row group: the scan has a single task then, and Catalyst would push the
    cleaning filters back into it without the checkpoint.  Sheet rows are in
    entry order, so each range holds consecutive dates and writes few month
    partitions.
    """
    ranges = df.repartitionByRange(tasks, key)
    return ranges.checkpoint() if df.sparkSession.sparkContext.getCheckpointDir() else ranges


def read_order_entries(spark: SparkSession, path: str, tasks: int | None = None) -> DataFrame:
    """The orders sheet as a Parquet table of texts, null tokens made null.

    The rows stay in the scan's splits unless ``tasks`` asks for ``spread``.
    """
    raw = spark.read.schema(ORDER_ENTRIES_SCHEMA).parquet(path)
    return _null_tokens(spread(raw, tasks) if tasks else raw, ORDER_TEXT_COLUMNS)


def read_target_entries(spark: SparkSession, path: str) -> DataFrame:
    """The targets sheet as a Parquet table of texts, null tokens made null."""
    raw = spark.read.schema(TARGET_ENTRIES_SCHEMA).parquet(path)
    return _null_tokens(raw, TARGET_TEXT_COLUMNS)


def read_rider_aliases(spark: SparkSession, path: str) -> DataFrame:
    """Known rider misspellings (``spelling``) and the name each maps to (``rider``)."""
    return spark.read.schema(RIDER_ALIASES_SCHEMA).parquet(path).select("spelling", "rider")


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop columns whose header is blank or starts with ``Unnamed``, even if they hold data.

    Spark names a blank CSV header ``_c<N>``; those go too.
    """
    keep = [
        c for c in df.columns
        if c.strip() and not c.strip().startswith("Unnamed") and not re.fullmatch(r"_c[0-9]+", c.strip())
    ]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def strip_headers(df: DataFrame) -> DataFrame:
    """Trim white space from every column name."""
    return df.toDF(*[c.strip() for c in df.columns])


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The CSV files under ``path``, grouped by their first line; empty files are left out.

    One pass over the lines as plain text, of which a line per file is kept.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )
    first = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    # A header that goes on after a line break in quotes is known by its first line only.
    ended = F.length(F.regexp_replace("header", '[^"]', "")) % 2 == 0
    groups = first.groupBy("header", F.when(~ended, F.col("file")).alias("own")).agg(F.sort_array(F.collect_list("file")).alias("files"))
    # Spark gives file paths URL-encoded but takes them plain.
    return [[unquote(f) for f in r["files"]] for r in groups.orderBy("header", "own").collect()]


def _read_sheet_csv(
    spark: SparkSession, path: str, headers: dict[str, str], multi_line: bool
) -> DataFrame:
    """A sheet exported as CSV files, columns bound by their trimmed header names.

    Every file binds by its own header, so the files of a folder may order
    their columns differently or lack some; files with the same header share
    a scan.  Blank and ``Unnamed`` columns are dropped and headers trimmed;
    headers that are absent become typed nulls.  ``sheet_row`` is the column
    of that name where some file has one, else a row number that is stable
    within the scan (no shuffle), not the sheet's own line number.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
    )
    names = {"sheet_row": "sheet_row", **headers}
    sheet = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in names.values()))
    numbered = False
    for files in _files_by_header(spark, path):
        raw = strip_headers(drop_unnamed_columns(reader.csv(files)))
        present = {}
        for name in raw.columns:
            if name in names and names[name] not in present:
                present[names[name]] = F.col(f"`{name}`")
        numbered = numbered or "sheet_row" in present
        part = raw.select(
            *[null_token(present.get(c, F.lit(None).cast("string"))).alias(c) for c in names.values()]
        )
        sheet = sheet.unionByName(part)
    number = F.col("sheet_row").try_cast("bigint") if numbered else F.monotonically_increasing_id()
    return sheet.withColumn("sheet_row", number)


def read_orders_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The orders sheet exported as CSV, in the same form as ``read_order_entries``.

    ``multi_line`` allows quoted comments with line breaks; it makes each file
    a single split, so turn it off for very large single-line exports.
    """
    df = _read_sheet_csv(spark, path, ORDER_HEADERS, multi_line)
    return df.select("sheet_row", *ORDER_TEXT_COLUMNS)


def read_targets_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The targets sheet exported as CSV, in the same form as ``read_target_entries``."""
    df = _read_sheet_csv(spark, path, TARGET_HEADERS, multi_line)
    return df.select("sheet_row", *TARGET_TEXT_COLUMNS)


def profile_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each raw table: its 1-based position, trimmed name and row count.

    The row count of each table is one global aggregate; the column list is
    a literal taken from the schema, so nothing but the count is computed.
    """
    parts = []
    for name, df in sources.items():
        columns = F.array(*[F.lit(c.strip()) for c in df.columns])
        counted = df.agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            counted.select(
                F.lit(name).alias("source"),
                F.posexplode(columns).alias("pos", "column_name"),
                "row_count",
            ).select(
                "source",
                (F.col("pos") + 1).cast("int").alias("position"),
                "column_name",
                "row_count",
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
