"""Data-quality and cohort views the team adds on top of the dashboard.

* ``target_coverage_gaps`` finds order dates whose daily target is missing
  or entered more than once, so the targets sheet can be fixed before any
  target comparison is trusted.
* ``customer_cohort_retention`` follows each month's new customers through
  the later months in which they order again.
* ``area_rider_coverage`` shows, per area and month, how many riders served
  it and how much of the work fell on one rider.

Each aggregates to one row per date, per (cohort, month) or per (area,
month, rider) before any join, so joins have one row per key on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.functions.expressions import month_label, pct
from depotlens.operators.sales import daily_targets

MISSING, REPEATED = "missing", "repeated"


def target_coverage_gaps(o: DataFrame, t: DataFrame) -> DataFrame:
    """Order dates with no ``Daily`` target row, or with more than one.

    ``orders`` counts the date's order rows and ``daily_targets`` its target
    rows of type exactly ``Daily``.
    """
    orders = o.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"))
    targets = (
        daily_targets(t)
        .groupBy(F.col("period").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("daily_targets"))
    )
    joined = orders.join(targets, "order_date", "left").fillna(0, ["daily_targets"])
    issue = F.when(F.col("daily_targets") == 0, F.lit(MISSING)).when(
        F.col("daily_targets") > 1, F.lit(REPEATED)
    )
    return (
        joined.select("order_date", "orders", "daily_targets", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
        .orderBy("order_date")
    )


def customer_cohort_retention(o: DataFrame) -> DataFrame:
    """Share of each first-order month's customers who order in each later month.

    A customer's cohort is the calendar month of their first order.  One row
    per (cohort, month) in which any cohort member ordered, with
    ``months_since`` 0 for the cohort month itself, ``customers`` the members
    ordering that month and ``retention_pct`` their share of the cohort.
    """
    midx = F.col("year") * 12 + F.col("month") - 1
    active = (
        o.where(F.col("customer").isNotNull())
        .select("customer", midx.alias("m"))
        .groupBy("customer", "m")
        .agg(F.lit(1).alias("_one"))
        .drop("_one")
    )
    cohorts = active.groupBy("customer").agg(F.min("m").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(cohorts, "customer")
        .groupBy("cohort", "m")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    j = counts.join(sizes, "cohort")

    def year(c):
        return (F.col(c) / 12).cast("int")

    def month(c):
        return (F.col(c) % 12 + 1).cast("int")

    return j.select(
        year("cohort").alias("cohort_year"),
        month("cohort").alias("cohort_month"),
        month_label(year("cohort"), month("cohort")).alias("cohort_label"),
        (F.col("m") - F.col("cohort")).cast("int").alias("months_since"),
        "cohort_size",
        "customers",
        (F.lit(100.0) * F.col("customers") / F.col("cohort_size")).alias("retention_pct"),
    ).orderBy("cohort_year", "cohort_month", "months_since")


def area_rider_coverage(o: DataFrame) -> DataFrame:
    """Per area and month: riders, the busiest rider and their share, and delivery minutes.

    ``riders`` counts distinct non-null riders; ``top_rider`` has the most
    rows (ties to the smaller name) and ``top_rider_share`` is its share of
    the rows with a rider.  ``avg_delivery_mins`` is the mean start-to-done
    time to one decimal, ties to even, from exact second totals.  Rows are
    first reduced per (area, month, rider), so even a rider or area holding
    a third of all rows is aggregated map-side.
    """
    seconds = F.rint(F.col("delivery_mins") * 60).cast("long")
    per_rider = (
        o.where(F.col("area").isNotNull())
        .groupBy("year", "month", "area", "rider")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(seconds).alias("secs"),
            F.count(seconds).alias("timed"),
        )
    )
    named = F.col("rider").isNotNull()
    rank = F.when(named, F.struct(F.negative("n"), F.col("rider")))
    per_area = per_rider.groupBy("year", "month", "area").agg(
        F.sum("n").alias("rows"),
        F.count("rider").alias("riders"),
        F.min_by(F.struct("rider", "n"), rank).alias("top"),
        F.sum(F.when(named, F.col("n"))).alias("named_rows"),
        F.sum("secs").alias("secs"),
        F.sum("timed").alias("timed"),
    )
    mean = F.when(
        F.col("timed") > 0, F.rint(F.col("secs").cast("double") / (F.col("timed") * 6)) / 10
    )
    return per_area.select(
        "year",
        "month",
        "area",
        F.col("rows").cast("long").alias("rows"),
        "riders",
        F.col("top.rider").alias("top_rider"),
        pct("top.n", "named_rows").alias("top_rider_share"),
        mean.alias("avg_delivery_mins"),
    ).orderBy("year", "month", "area")
