"""Rider and delivery operations: network size, durations, on-time share, slots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotlens.functions.expressions import TOTAL, count_if, mean_minutes_round1, pct, sum0
from depotlens.operators.breakdowns import count_orders_by

ON_TIME_LIMIT_MINS = 10

# Times of day by order hour, in display order: (name, first hour, last hour).
TIME_SLOTS = [
    ("Morning", 5, 11),
    ("Afternoon", 12, 16),
    ("Evening", 17, 20),
]
NIGHT = "Night"
UNKNOWN_SLOT = "Unknown"
SLOT_ORDER = [name for name, _, _ in TIME_SLOTS] + [NIGHT]


def network_size(o: DataFrame) -> DataFrame:
    """Exact numbers of distinct non-null riders, areas and stations."""
    return o.agg(
        F.count_distinct("rider").alias("riders"),
        F.count_distinct("area").alias("areas"),
        F.count_distinct("station").alias("stations"),
    )


def avg_durations(o: DataFrame) -> DataFrame:
    """Mean journey, initiation and delivery minutes, each over its own known values."""
    return o.agg(
        F.avg("total_mins").alias("avg_total_mins"),
        F.avg("initiation_mins").alias("avg_initiation_mins"),
        F.avg("delivery_mins").alias("avg_delivery_mins"),
    )


def on_time_rate(o: DataFrame) -> DataFrame:
    """On-time rows as a share of all rows; unknown times count as late."""
    t = o.agg(
        count_if(F.col("on_time")).alias("on_time_orders"),
        F.count(F.lit(1)).alias("orders"),
    )
    return t.select("*", pct("on_time_orders", "orders").alias("on_time_rate"))


def delivery_time_by_area(o: DataFrame) -> DataFrame:
    """Mean start-to-done minutes per area with any known value, slowest first, rounded."""
    g = (
        o.where(F.col("area").isNotNull())
        .groupBy("area")
        .agg(
            F.avg("delivery_mins").alias("mean"),
            mean_minutes_round1("delivery_mins").alias("avg_delivery_mins"),
        )
        .where(F.col("mean").isNotNull())
    )
    return g.orderBy(F.desc("mean"), "area").select("area", "avg_delivery_mins")


def rider_delivery_time(o: DataFrame, limit_mins: float = ON_TIME_LIMIT_MINS) -> DataFrame:
    """Mean delivery minutes per rider, rounded first, fastest first, and the limit test."""
    g = (
        o.where(F.col("rider").isNotNull())
        .groupBy("rider")
        .agg(mean_minutes_round1("delivery_mins").alias("avg_delivery_mins"))
        .where(F.col("avg_delivery_mins").isNotNull())
    )
    return g.select(
        "rider",
        "avg_delivery_mins",
        (F.col("avg_delivery_mins") <= F.lit(float(limit_mins))).alias("within_limit"),
    ).orderBy("avg_delivery_mins", "rider")


def orders_by_rider(o: DataFrame) -> DataFrame:
    """Rows with an order ID per rider after aliases, fewest first."""
    return count_orders_by(o, "rider").orderBy("orders", "rider")


def time_slot(hour) -> F.Column:
    """Morning 5-11, Afternoon 12-16, Evening 17-20, Night otherwise, Unknown for null."""
    h = F.col(hour) if isinstance(hour, str) else hour
    expr = F.when(h.isNull(), F.lit(UNKNOWN_SLOT))
    for name, lo, hi in TIME_SLOTS:
        expr = expr.when(h.between(lo, hi), F.lit(name))
    return expr.otherwise(F.lit(NIGHT))


def add_time_slot(df: DataFrame, hour: str = "order_hour") -> DataFrame:
    """Add ``time_slot`` from the order hour (``Unknown`` when the hour is null)."""
    return df.withColumn("time_slot", time_slot(hour))


def orders_by_time_slot(o: DataFrame) -> DataFrame:
    """Rows per time of day; always four rows, Unknown left out.

    One conditional aggregate gives all four counts, so empty slots are 0
    without a join against the slot list.
    """
    slot = time_slot("order_hour")
    t = o.agg(*[count_if(slot == n).alias(n) for n in SLOT_ORDER])
    rows = F.array(
        *[
            F.struct(
                F.lit(n).alias("time_slot"),
                F.lit(i + 1).alias("sort_order"),
                F.col(n).alias("orders"),
            )
            for i, n in enumerate(SLOT_ORDER)
        ]
    )
    return t.select(F.inline(rows))


def delivery_type_split(o: DataFrame) -> DataFrame:
    """Rows per delivery type present, most first; a null fee counts as Paid."""
    return (
        o.groupBy("delivery_type")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.desc("orders"), "delivery_type")
    )


def delivery_performance(o: DataFrame) -> DataFrame:
    """On-time rate with the mean order-to-completion minutes."""
    t = o.agg(
        count_if(F.col("on_time")).alias("on_time_orders"),
        F.count(F.lit(1)).alias("orders"),
        F.avg("total_mins").alias("avg_total_mins"),
    )
    return t.select(pct("on_time_orders", "orders").alias("on_time_rate"), "avg_total_mins")


def delivery_subsidy(o: DataFrame) -> DataFrame:
    """Free-delivery share, fees minus rider pay, and that as a share of rider pay."""
    t = o.agg(
        count_if(F.col("delivery_type") == "Free").alias("free"),
        F.count(F.lit(1)).alias("rows"),
        sum0("delivery_fee").alias("delivery_fee"),
        sum0("delivery_cost").alias("delivery_cost"),
    )
    profit = F.col("delivery_fee") - F.col("delivery_cost")
    return t.select(
        F.when(F.col("rows") > 0, F.lit(100.0) * F.col("free") / F.col("rows")).alias("free_pct"),
        "delivery_fee",
        "delivery_cost",
        profit.cast(TOTAL).alias("delivery_profit"),
        pct(profit, "delivery_cost").alias("delivery_profit_pct"),
    )


def rider_scorecard(o: DataFrame, limit_mins: float = ON_TIME_LIMIT_MINS) -> DataFrame:
    """Workload, rounded mean delivery minutes, the limit test and on-time share per rider."""
    g = (
        o.where(F.col("rider").isNotNull())
        .groupBy("rider")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("order_id").alias("orders"),
            mean_minutes_round1("delivery_mins").alias("avg_delivery_mins"),
            count_if(F.col("on_time")).alias("on_time_rows"),
        )
    )
    return g.select(
        "rider",
        "rows",
        "orders",
        "avg_delivery_mins",
        (F.col("avg_delivery_mins") <= F.lit(float(limit_mins))).alias("within_limit"),
        pct("on_time_rows", "rows").alias("on_time_rate"),
    ).orderBy("rider")


def rider_shifts(o: DataFrame, gap_hours: int = 2) -> DataFrame:
    """Each rider's working shifts: rows with at most ``gap_hours`` between one and the next.

    Rows within a fixed time slot as long as the gap always share a shift, so
    each rider's rows are first reduced to one per slot with Spark's partial
    aggregation, and only the slots are put in order.  A rider has as many
    slots as the calendar, however many orders there are.
    """
    gap = gap_hours * 3600
    second = F.unix_date("order_date").cast("long") * 86400 + F.col("order_sec")
    rows = o.where("rider is not null and order_sec is not null").select(
        "rider", "on_time", second.alias("second"), F.rint(F.col("delivery_mins") * 60).cast("long").alias("secs")
    )
    slots = rows.groupBy("rider", F.floor(F.col("second") / gap).alias("slot")).agg(
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        F.count(F.lit(1)).alias("orders"),
        count_if(F.col("on_time")).alias("on_time_orders"),
        F.coalesce(F.sum("secs"), F.lit(0)).alias("secs"),
    )
    in_order = Window.partitionBy("rider").orderBy("slot")
    opens = F.coalesce((F.col("first") - F.lag("last").over(in_order) > gap).cast("int"), F.lit(1))
    shifts = slots.withColumn("opens", opens).withColumn("shift", F.sum("opens").over(in_order))

    def moment(c: Column) -> Column:  # from seconds since 1970, without a time zone
        return F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(secs=c)

    return shifts.groupBy("rider", "shift").agg(
        moment(F.min("first")).alias("shift_start"),
        moment(F.max("last")).alias("shift_end"),
        F.sum("orders").alias("orders"),
        F.sum("on_time_orders").alias("on_time_orders"),
        (F.sum("secs") / 60.0).alias("delivery_mins"),
    ).drop("shift")
