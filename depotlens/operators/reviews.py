"""Month-level reviews and approximate distinct counts for very large order volumes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.functions.expressions import count_if, pct, pct_round1, sum0

# Log2 of the HyperLogLog sketch size: 2^14 registers give a relative
# standard error of about 0.8%, so the reports' 5% tolerance is six
# standard errors away.  Small counts are exact (the sketch keeps a list).
SKETCH_LG_K = 14


def distinct_estimate(c: str, lg_k: int = SKETCH_LG_K) -> Column:
    """HyperLogLog estimate of the distinct non-null values of ``c``.

    The sketch is one binary buffer per group, merged across tasks, so the
    cost does not grow with the number of distinct values and partial
    sketches can also be stored and unioned later.
    """
    # Sketches skip empty texts, so hashes are counted instead.
    value = F.col(c)
    return F.coalesce(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), lg_k)).cast("double"), F.lit(0.0)
    )


def approx_network_size(o: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated numbers of distinct customers, riders, areas and stations."""
    return o.agg(
        *[
            distinct_estimate(c, lg_k).alias(n)
            for c, n in [
                ("customer", "customers"),
                ("rider", "riders"),
                ("area", "areas"),
                ("station", "stations"),
            ]
        ]
    )


def approx_customers_by_month(o: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct ordering customers per calendar month, with exact row counts."""
    return (
        o.groupBy("year", "month")
        .agg(
            distinct_estimate("customer", lg_k).alias("customers"),
            F.count(F.lit(1)).alias("orders"),
        )
        .orderBy("year", "month")
    )


def monthly_business_review(o: DataFrame) -> DataFrame:
    """One row per month: sales, customers, reorder rate, on-time rate and free share.

    A first aggregate per (month, customer) carries every measure, so the
    per-month figures and the reorder rate come from one shuffle on the
    month-and-customer key plus a small one on the month.
    """
    per_customer = o.groupBy("year", "month", "customer").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("order_id").alias("orders"),
        sum0("gmv").alias("gmv"),
        sum0("revenue").alias("revenue"),
        sum0("profit").alias("profit"),
        count_if(F.col("on_time")).alias("on_time"),
        count_if(F.col("delivery_type") == "Free").alias("free"),
    )
    named = F.col("customer").isNotNull()
    per_month = per_customer.groupBy("year", "month").agg(
        F.sum("rows").alias("orders"),
        sum0("gmv").alias("gmv"),
        sum0("revenue").alias("revenue"),
        sum0("profit").alias("profit"),
        count_if(named).alias("customers"),
        count_if(named & (F.col("orders") > 1)).alias("reorders"),
        F.sum("on_time").alias("on_time"),
        F.sum("free").alias("free"),
    )
    return per_month.select(
        "year",
        "month",
        F.col("orders").cast("long").alias("orders"),
        "gmv",
        "revenue",
        "profit",
        "customers",
        pct_round1("reorders", "customers").alias("reorder_rate"),
        pct("on_time", "orders").alias("on_time_rate"),
        pct("free", "orders").alias("free_pct"),
    ).orderBy("year", "month")
