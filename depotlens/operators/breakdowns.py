"""Measure-by-dimension breakdowns: revenue, product and weekday views.

All are grouped aggregates on low-cardinality keys (areas, stations,
products, weekday labels, months), so Spark's partial aggregation collapses
each partition to a handful of rows before the shuffle and a hot key costs
nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotlens.functions.expressions import TOTAL, month_label, pct, pct_round1, ratio, share, sum0

# Sheet weekday abbreviations and their full English names, Sunday first.
WEEKDAY_NAMES = {
    "Sun": "Sunday",
    "Mon": "Monday",
    "Tue": "Tuesday",
    "Wed": "Wednesday",
    "Thu": "Thursday",
    "Fri": "Friday",
    "Sat": "Saturday",
}
WEEKDAY_ORDER = list(WEEKDAY_NAMES.values())
OTHER_WEEKDAY_ORDER = 99


def _lookup(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def add_weekday(df: DataFrame, source: str = "day_label") -> DataFrame:
    """Full weekday name for a sheet abbreviation (other labels kept) and its order.

    The order is Sunday 0 to Saturday 6, and 99 for any other label.
    """
    label = F.col(source)
    weekday = F.coalesce(F.try_element_at(_lookup(WEEKDAY_NAMES), label), label)
    order = F.array_position(F.array(*[F.lit(n) for n in WEEKDAY_ORDER]), weekday).cast("int")
    return df.withColumns(
        {
            "weekday": weekday,
            "weekday_order": F.when(order > 0, order - 1).otherwise(F.lit(OTHER_WEEKDAY_ORDER)),
        }
    )


def sum_by(o: DataFrame, key: str, measure: str, name: str | None = None) -> DataFrame:
    """Sum of ``measure`` (null as 0) per non-null ``key``."""
    return (
        o.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(sum0(measure).alias(name or measure))
    )


def count_orders_by(o: DataFrame, key: str) -> DataFrame:
    """Rows with an order ID per non-null ``key``; not distinct, 0 when all lack one."""
    return o.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("order_id").alias("orders"))


# Revenue view --------------------------------------------------------------


def revenue_summary(o: DataFrame) -> DataFrame:
    """GMV, revenue, rider cost, profit, margin, fees collected and delivery profit."""
    t = o.agg(
        sum0("gmv").alias("gmv"),
        sum0("revenue").alias("revenue"),
        sum0("delivery_cost").alias("delivery_cost"),
        sum0("profit").alias("profit"),
        sum0("delivery_fee").alias("delivery_fee"),
    )
    return t.select(
        "gmv",
        "revenue",
        "delivery_cost",
        "profit",
        pct("profit", "revenue").alias("profit_margin"),
        "delivery_fee",
        (F.col("delivery_fee") - F.col("delivery_cost")).cast(TOTAL).alias("delivery_profit"),
    )


def _by_weekday(o: DataFrame, measure: str) -> DataFrame:
    w = add_weekday(o.where(F.col("day_label").isNotNull()))
    return (
        w.groupBy("weekday", "weekday_order")
        .agg(sum0(measure).alias(measure))
        .orderBy("weekday_order", "weekday")
    )


def gmv_by_weekday(o: DataFrame) -> DataFrame:
    """GMV per weekday label as written, abbreviations expanded, Sunday first."""
    return _by_weekday(o, "gmv")


def volume_by_weekday(o: DataFrame) -> DataFrame:
    """Quantity per weekday label as written, abbreviations expanded, Sunday first."""
    return _by_weekday(o, "quantity")


def gmv_by_product(o: DataFrame) -> DataFrame:
    """GMV per product and its share of the GMV of all non-null products.

    The share's denominator is a window over the already-aggregated result,
    which has one row per product.
    """
    g = sum_by(o, "order_type", "gmv")
    total = F.sum("gmv").over(Window.partitionBy())
    return g.select("order_type", "gmv", pct("gmv", total).alias("share_pct")).orderBy(
        F.desc("gmv"), "order_type"
    )


def gmv_by_area(o: DataFrame) -> DataFrame:
    """GMV per delivery area, largest first."""
    return sum_by(o, "area", "gmv").orderBy(F.desc("gmv"), "area")


def gmv_by_station(o: DataFrame) -> DataFrame:
    """GMV per supplying station, largest first."""
    return sum_by(o, "station", "gmv").orderBy(F.desc("gmv"), "station")


def ltv_by_area(o: DataFrame) -> DataFrame:
    """Lifetime value per area, as the views define it: the total GMV of the area's orders."""
    return sum_by(o, "area", "gmv", "ltv").orderBy(F.desc("ltv"), "area")


def product_revenue_by_month(o: DataFrame) -> DataFrame:
    """Net revenue per calendar month and product; absent pairs are not filled."""
    g = (
        o.where(F.col("order_type").isNotNull())
        .groupBy("year", "month", "order_type")
        .agg(sum0("revenue").alias("revenue"))
    )
    return g.select(
        "year",
        "month",
        month_label("year", "month").alias("month_label"),
        "order_type",
        "revenue",
    ).orderBy("year", "month", "order_type")


# Product view --------------------------------------------------------------


def product_summary(o: DataFrame) -> DataFrame:
    """Order rows, total quantity, GMV per row and quantity per row."""
    t = o.agg(
        F.count(F.lit(1)).alias("orders"),
        sum0("quantity").alias("quantity"),
        sum0("gmv").alias("gmv"),
    )
    return t.select(
        "orders",
        "quantity",
        ratio("gmv", "orders").alias("avg_order_value"),
        ratio("quantity", "orders").alias("avg_quantity"),
    )


def orders_by_area(o: DataFrame) -> DataFrame:
    """Rows with an order ID per area, most first."""
    return count_orders_by(o, "area").orderBy(F.desc("orders"), "area")


def iso_week_year(date: str = "order_date") -> Column:
    """The ISO-8601 week-year of a date: the year of that week's Thursday."""
    d = F.col(date)
    return F.year(F.date_add(d, F.lit(3) - F.weekday(d)))


def weekly_orders_per_customer(o: DataFrame, weeks: int = 8, by_year: bool = False) -> DataFrame:
    """Mean orders per customer in each of the ``weeks`` highest ISO week numbers.

    By default weeks are pooled over years (ISO numbers without their year), and the
    highest week numbers are kept, not the latest weeks.  With ``by_year``
    weeks are keyed by ISO week-year and number, and the latest are kept
    (an ``iso_year`` column is added).  Keeping the top weeks is the report
    itself: it is a top-``weeks`` of an aggregate with one row per week.
    """
    keys = ["week"]
    base = o.where(F.col("customer").isNotNull())
    if by_year:
        base = base.withColumn("iso_year", iso_week_year())
        keys = ["iso_year", "week"]
    per_customer = base.groupBy(*keys, "customer").agg(F.count("order_id").alias("orders"))
    per_week = per_customer.groupBy(*keys).agg(F.avg("orders").alias("avg_orders"))
    top = per_week.orderBy(*[F.desc(k) for k in keys]).limit(weeks)
    label = F.concat(F.lit("WK"), F.col("week").cast("string")).alias("week_label")
    return top.select(*keys, label, "avg_orders").orderBy(*keys)


def monthly_reorder_rate(o: DataFrame) -> DataFrame:
    """Share of each month's customers with more than one order-ID row that month.

    Months whose rows all lack a customer still appear, with rate 0.
    """
    per_customer = o.groupBy("year", "month", "customer").agg(F.count("order_id").alias("orders"))
    named = F.col("customer").isNotNull()
    per_month = per_customer.groupBy("year", "month").agg(
        F.count(F.when(named, F.lit(1))).alias("customers"),
        F.count(F.when(named & (F.col("orders") > 1), F.lit(1))).alias("reorders"),
    )
    return per_month.select(
        "year",
        "month",
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM").alias("month_name"),
        pct_round1("reorders", "customers").alias("reorder_rate"),
    ).orderBy("year", "month")


# Leaders -------------------------------------------------------------------


def leader_by(o: DataFrame, key: str, measure: str = "revenue") -> DataFrame:
    """The non-null ``key`` with the highest ``measure`` sum and its share of the grand total.

    Ties go to the smaller key.  The grand total includes rows whose key is
    null, and the share is null when that total is 0.  Both come from one
    grouped aggregate: the per-key sums, plus the null-key group, are few
    rows, so the final reduction is cheap.
    """
    groups = o.groupBy(key).agg(sum0(measure).alias(measure))
    # Smallest (-measure, key) first: the largest measure, ties to the smaller key.
    rank = F.when(F.col(key).isNotNull(), F.struct(F.negative(measure), F.col(key)))
    t = groups.agg(
        F.min_by(F.struct(F.col(key), F.col(measure)), rank).alias("best"),
        F.sum(measure).alias("total"),
    )
    return t.where(F.col("best").isNotNull()).select(
        F.col(f"best.{key}").alias(key),
        F.col(f"best.{measure}").alias(measure),
        share(F.col(f"best.{measure}"), "total").alias("share_pct"),
    )


def gmv_change_drivers(o: DataFrame) -> DataFrame:
    """Each product's month-to-month GMV change, split into what volume and what price brought.

    The volume effect values the change in quantity at last month's GMV per
    unit; the rest is the price effect.  Without a quantity in both months the
    whole change counts as volume.  A product has a row in every month in
    which anything was sold if it sold in that month or the one before.
    """
    month_number = (F.col("year") * 12 + F.col("month") - 1).alias("m")
    sold = (
        o.where("order_type is not null").groupBy(month_number, "order_type")
        .agg(sum0("gmv").alias("gmv"), sum0("quantity").alias("quantity"))
    )
    zero = F.lit(0).cast(TOTAL)
    now = sold.select("m", "order_type", "gmv", "quantity", zero.alias("prior_gmv"), zero.alias("prior_quantity"))
    then = sold.select(F.col("m") + 1, "order_type", zero, zero, "gmv", "quantity")
    measures = ["prior_gmv", "gmv", "prior_quantity", "quantity"]
    both = now.union(then).groupBy("m", "order_type").agg(*[F.sum(c).cast(TOTAL).alias(c) for c in measures])
    both = both.join(sold.select("m").distinct(), "m", "left_semi")
    change_ = (F.col("gmv") - F.col("prior_gmv")).cast("double")
    comparable = (F.col("quantity") > 0) & (F.col("prior_quantity") > 0)
    price = F.try_divide(F.col("prior_gmv").cast("double"), F.col("prior_quantity").cast("double"))
    volume = F.when(comparable, (F.col("quantity") - F.col("prior_quantity")).cast("double") * price).otherwise(change_)
    return both.select(
        F.floor(F.col("m") / 12).cast("int").alias("year"), (F.col("m") % 12 + 1).cast("int").alias("month"),
        "order_type", *measures, F.round(volume, 2).alias("volume_effect"), F.round(change_ - volume, 2).alias("price_effect"),
    )
