"""Keep one profile per customer up to date as order sheet rows arrive.

The stored state has one row per customer: sums, the distinct order dates and
the number of rows per area and per product.  A micro-batch is aggregated to
the same shape and merged into it, so rows counted before are never read
again, however late or out of order new ones come.

Files may arrive twice.  The ``sheet_row`` of every row counted is therefore
stored beside the profiles, one bit each: 64 neighbouring rows share a number,
so that even a sheet of a hundred million rows takes a few megabytes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depotlens.functions.expressions import sum0
from depotlens.operators.cleaning import clean_orders
from depotlens.streaming.orders import read_order_stream

SUMS = ["orders", "quantity", "gmv", "revenue", "profit"]
COUNTS = {"area": "areas", "order_type": "products"}


def customer_state(o: DataFrame) -> DataFrame:
    """One mergeable row per non-null customer of the cleaned orders ``o``.

    Rows are first reduced to one per customer and date, area or product,
    before and after the shuffle, so a customer with a third of all rows
    costs no more than its distinct dates and names.
    """
    keys = ["customer", "order_date", *COUNTS]
    cuts = [["customer", k] for k in keys[1:]]
    parts = o.where("customer is not null").groupingSets(cuts, *keys).agg(
        *[F.grouping(k).alias(f"no_{k}") for k in keys[1:]],
        F.count(F.lit(1)).alias("rows"),
        F.count("order_id").alias("orders"),
        *[sum0(c).alias(c) for c in SUMS[1:]],
    )
    daily = F.col("no_order_date") == 0

    def counts(key: str) -> Column:
        named = (F.col(f"no_{key}") == 0) & F.col(key).isNotNull()
        return F.map_from_entries(F.collect_list(F.when(named, F.struct(key, "rows"))))

    return parts.groupBy("customer").agg(
        F.collect_list(F.when(daily, F.col("order_date"))).alias("days"),
        *[F.sum(F.when(daily, F.col(c))).cast("bigint" if c == "orders" else "decimal(28,4)").alias(c) for c in SUMS],
        *[counts(key).alias(name) for key, name in COUNTS.items()],
    )


def merge_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """The state of all rows behind ``old`` and ``new``, which must not count a row twice."""
    a, b = old.alias("a"), new.alias("b")

    def either(name: str, both: Column) -> Column:
        return F.coalesce(both, F.col(f"a.{name}"), F.col(f"b.{name}")).alias(name)

    def add(_: Column, x: Column, y: Column) -> Column:
        return F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0))

    return a.join(b, F.col("a.customer") == F.col("b.customer"), "full_outer").select(
        either("customer", F.col("a.customer")),
        either("days", F.array_union("a.days", "b.days")),
        *[either(c, (F.col(f"a.{c}") + F.col(f"b.{c}")).cast(new.schema[c].dataType)) for c in SUMS],
        *[either(c, F.map_zip_with(f"a.{c}", f"b.{c}", add)) for c in COUNTS.values()],
    )


def _most_frequent(counts: str) -> Column:
    """The key with the largest count, ties to the smaller key; null for an empty map."""
    ranked = F.transform(F.map_entries(counts), lambda e: F.struct((-e["value"]).alias("n"), e["key"].alias("name")))
    return F.array_min(ranked)["name"]


def profiles_of(state: DataFrame) -> DataFrame:
    """First and last order, order days, totals, main area and main product of every customer."""
    return state.select(
        "customer",
        F.array_min("days").alias("first_order"),
        F.array_max("days").alias("last_order"),
        F.size("days").cast("bigint").alias("order_days"),
        *SUMS,
        _most_frequent("areas").alias("primary_area"),
        _most_frequent("products").alias("main_product"),
    )


# The rows of a sheet in blocks of 64, and the place of a row in its block.
_BLOCK = "shiftright(sheet_row, 6)"
_PLACE = "cast(sheet_row & 63 as int)"


def row_marks(o: DataFrame) -> DataFrame:
    """The sheet rows of ``o`` as one number per block of 64 rows, with a bit for each row."""
    marks = F.expr(f"bit_or(shiftleft(1L, {_PLACE}))").alias("marks")
    return o.groupBy(F.expr(_BLOCK).alias("block")).agg(marks)


def unmarked_rows(o: DataFrame, marks: DataFrame) -> DataFrame:
    """The rows of ``o`` whose ``sheet_row`` has no bit in ``marks``."""
    joined = o.withColumn("block", F.expr(_BLOCK)).join(marks, "block", "left")
    return joined.where(f"marks is null or getbit(marks, {_PLACE}) = 0").drop("block", "marks")


def _slot(dest: str, name: str, batch_id: int) -> str:
    return f"{dest.rstrip('/')}/{name}-{batch_id % 2}"


def add_batch(batch: DataFrame, batch_id: int, dest: str) -> None:
    """Merge the rows of a micro-batch of cleaned orders that are new into the state under ``dest``.

    Batches write to two folders in turn and read the other one, so a batch
    that is repeated after a failure starts from the same state as before.
    """
    spark, marks = batch.sparkSession, row_marks(batch)
    rows = batch.select("sheet_row", "customer", "order_date", *COUNTS, "order_id", *SUMS[1:])
    if batch_id:
        counted = spark.read.parquet(_slot(dest, "rows", batch_id - 1))
        rows = unmarked_rows(rows, counted)
        marks = marks.union(counted).groupBy("block").agg(F.bit_or("marks").alias("marks"))
    state = customer_state(rows.dropDuplicates(["sheet_row"]))
    if batch_id:
        state = merge_states(spark.read.parquet(_slot(dest, "state", batch_id - 1)), state)
    state.write.mode("overwrite").parquet(_slot(dest, "state", batch_id))
    marks.write.mode("overwrite").parquet(_slot(dest, "rows", batch_id))
    current = spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"))
    current.write.mode("overwrite").parquet(f"{dest.rstrip('/')}/current")


def start_customer_profiles(
    spark: SparkSession,
    landing: str,
    aliases: DataFrame,
    dest: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "10 minutes",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start counting arriving order rows, each ``sheet_row`` once, into the profiles at ``dest``.

    ``dest`` and ``checkpoint`` belong together: start both afresh or neither.
    """
    rows = clean_orders(read_order_stream(spark, landing, max_files_per_trigger), aliases)
    writer = (
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: add_batch(batch, batch_id, dest))
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return writer.trigger(**trigger).start()


def read_customer_profiles(spark: SparkSession, dest: str) -> DataFrame | None:
    """The profiles after the last finished batch; None before the first."""
    try:
        batch_id = spark.read.parquet(f"{dest.rstrip('/')}/current").first()["batch_id"]
    except AnalysisException:
        return None
    return profiles_of(spark.read.parquet(_slot(dest, "state", batch_id)))
