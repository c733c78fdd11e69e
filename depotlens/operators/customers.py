"""Customer retention: recency status, rankings, size bands, areas and history.

Almost everything derives from one per-customer aggregate
(``customer_profile``).  Grouping by customer uses Spark's partial
aggregation, so even a fleet customer holding a third of all rows is reduced
map-side to one partial row per task before the shuffle; no group of rows is
ever collected in one place.  Later steps work on one row per customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotlens.functions.expressions import TOTAL, count_if, month_label, pct, pct_round1, ratio, sum0
from depotlens.functions.periods import DEFAULT_AS_OF, to_date

ACTIVE, AT_RISK, CHURNED = "Active", "At Risk", "Churned"
STATUSES = [ACTIVE, AT_RISK, CHURNED]
# Days since the last order: up to ACTIVE_DAYS is Active, up to AT_RISK_DAYS At Risk.
ACTIVE_DAYS = 30
AT_RISK_DAYS = 60

# Customer size bands by total quantity ever bought: (name, lower bound), largest first.
SIZE_BANDS = [
    ("Extra Large (10L+)", 10),
    ("Large (6-10L)", 6),
    ("Medium (3-6L)", 3),
]
SMALLEST_BAND = "Small (< 3L)"

# Churn-rate bands on the rounded rate: (name, lower bound), highest first.
CHURN_BANDS = [("high", 50), ("medium", 30)]
LOWEST_CHURN_BAND = "low"

WINBACK_RATE = 0.3


def status_of(days: Column) -> Column:
    """Active up to 30 days (negative included), At Risk up to 60, else Churned."""
    return (
        F.when(days <= ACTIVE_DAYS, F.lit(ACTIVE))
        .when(days <= AT_RISK_DAYS, F.lit(AT_RISK))
        .otherwise(F.lit(CHURNED))
    )


def customer_groups(o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One row per customer value, the null customer included, with every per-customer measure.

    ``primary_area`` is the most frequent non-null area, ties to the smaller
    area (``mode`` with deterministic ties), null when all areas are null.
    """
    d = to_date(as_of)
    g = o.groupBy("customer").agg(
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("rows"),
        F.count("order_id").alias("orders"),
        sum0("revenue").alias("revenue"),
        sum0("gmv").alias("gmv"),
        sum0("profit").alias("profit"),
        F.try_divide(sum0("gmv").cast("double"), F.count("gmv")).alias("avg_order_value"),
        sum0("quantity").alias("volume"),
        F.mode("area", deterministic=True).alias("primary_area"),
    )
    days = F.datediff(F.lit(d), F.col("last_order"))
    return g.withColumn("days_since", days).withColumn("status", status_of(F.col("days_since")))


def customer_profile(o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """``customer_groups`` without the null customer: one row per customer."""
    return customer_groups(o, as_of).where(F.col("customer").isNotNull())


def customer_recency(o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Last order, days since and status per non-null customer."""
    return customer_profile(o, as_of).select("customer", "last_order", "days_since", "status")


def status_totals(profile: DataFrame) -> DataFrame:
    """One row: customers and the count of each status."""
    return profile.agg(
        F.count(F.lit(1)).alias("customers"),
        count_if(F.col("status") == ACTIVE).alias("active"),
        count_if(F.col("status") == AT_RISK).alias("at_risk"),
        count_if(F.col("status") == CHURNED).alias("churned"),
    )


def customer_status_counts(o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Customers per status; always three rows."""
    t = status_totals(customer_profile(o, as_of))
    rows = F.array(
        *[
            F.struct(F.lit(s).alias("status"), F.col(c).alias("customers"))
            for s, c in zip(STATUSES, ["active", "at_risk", "churned"])
        ]
    )
    return t.select(F.inline(rows))


def customer_summary(o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Customer counts, GMV per row and profit per customer.

    Both numerators cover every row, those without a customer included, so
    they are summed over all customer groups, the null one too.
    """
    named = F.col("customer").isNotNull()
    t = customer_groups(o, as_of).agg(
        count_if(named).alias("customers"),
        count_if(named & (F.col("status") == ACTIVE)).alias("active"),
        count_if(named & (F.col("status") == CHURNED)).alias("churned"),
        sum0("gmv").alias("gmv"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        sum0("profit").alias("profit"),
    )
    return t.select(
        "customers",
        "active",
        "churned",
        ratio("gmv", "rows").alias("avg_order_value"),
        ratio("profit", "customers").alias("profit_per_customer"),
    )


def _top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``, ranked 1 to ``k`` without gaps.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: each task keeps
    its own top ``k`` and only those reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w))


def top_customers(o: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` customers with the most net revenue, ties to the smaller name."""
    p = customer_profile(o).select("customer", "revenue", "gmv")
    t = _top(p, [F.desc("revenue"), F.asc("customer")], k)
    return t.select("rank", "customer", "revenue", "gmv").orderBy("rank")


def top_avg_order_customers(o: DataFrame, k: int = 8, min_orders: int = 2) -> DataFrame:
    """Highest mean GMV per row among customers with at least ``min_orders`` order-ID rows."""
    p = customer_profile(o).where(F.col("orders") >= min_orders)
    t = _top(p.select("customer", "avg_order_value", "orders"),
             [F.desc("avg_order_value"), F.asc("customer")], k)
    return t.select("rank", "customer", "avg_order_value", "orders").orderBy("rank")


def customer_size_distribution(o: DataFrame) -> DataFrame:
    """Customers per band of total quantity; always four rows."""
    v = F.col("volume")
    band = F.lit(SMALLEST_BAND)
    for name, lower in reversed(SIZE_BANDS):
        band = F.when(v >= lower, F.lit(name)).otherwise(band)
    names = [n for n, _ in SIZE_BANDS] + [SMALLEST_BAND]
    p = customer_profile(o).select(band.alias("band"))
    t = p.agg(*[count_if(F.col("band") == n).alias(f"b{i}") for i, n in enumerate(names)])
    rows = F.array(
        *[
            F.struct(
                F.lit(n).alias("size_group"),
                F.lit(i + 1).alias("sort_order"),
                F.col(f"b{i}").alias("customers"),
            )
            for i, n in enumerate(names)
        ]
    )
    return t.select(F.inline(rows))


def customer_status_list(
    o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, status: str | None = None
) -> DataFrame:
    """Outreach list: status, last order, days since, order-ID rows and net revenue.

    Active and At Risk customers sort by days ascending, Churned descending.
    """
    p = customer_profile(o, as_of)
    if status is not None:
        p = p.where(F.col("status") == status)
    status_order = F.array_position(F.array(*[F.lit(s) for s in STATUSES]), F.col("status"))
    days_key = F.when(F.col("status") == CHURNED, -F.col("days_since")).otherwise(
        F.col("days_since")
    )
    return p.select(
        "customer", "status", "last_order", "days_since", "orders", "revenue"
    ).orderBy(status_order, days_key, "customer")


def customer_primary_area(o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's most frequent area (ties to the smaller) with recency status."""
    return customer_profile(o, as_of).select(
        "customer", "primary_area", "last_order", "days_since", "status"
    )


def customer_outreach_lists(o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Every customer with status, recency, order-ID rows, net revenue and primary area."""
    p = customer_profile(o, as_of)
    status_order = F.array_position(F.array(*[F.lit(s) for s in STATUSES]), F.col("status"))
    days_key = F.when(F.col("status") == CHURNED, -F.col("days_since")).otherwise(
        F.col("days_since")
    )
    return p.select(
        "customer", "status", "last_order", "days_since", "orders", "revenue", "primary_area"
    ).orderBy(status_order, days_key, "customer")


def _area_status(o: DataFrame, as_of) -> DataFrame:
    """Per primary area: customers and each status count; null areas left out."""
    p = customer_profile(o, as_of).where(F.col("primary_area").isNotNull())
    return p.groupBy(F.col("primary_area").alias("area")).agg(
        F.count(F.lit(1)).alias("customers"),
        count_if(F.col("status") == ACTIVE).alias("active"),
        count_if(F.col("status") == AT_RISK).alias("at_risk"),
        count_if(F.col("status") == CHURNED).alias("churned"),
    )


def area_status_counts(o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Customers per (primary area, status) pair that has any, long form."""
    p = customer_profile(o, as_of).where(F.col("primary_area").isNotNull())
    return (
        p.groupBy(F.col("primary_area").alias("area"), "status")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("area", "status")
    )


def area_status_pivot(o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Customers per primary area in Active, At Risk and Churned columns, zero-filled."""
    return _area_status(o, as_of).select("area", "active", "at_risk", "churned").orderBy("area")


def churn_band(rate: Column) -> Column:
    expr = None
    for name, lower in CHURN_BANDS:
        expr = F.when(rate >= lower, F.lit(name)) if expr is None else expr.when(
            rate >= lower, F.lit(name)
        )
    return expr.otherwise(F.lit(LOWEST_CHURN_BAND))


def _rate(n: str) -> Column:
    return pct_round1(n, "customers")


def area_churn_rate(o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Churned share per primary area, rounded, highest first, with its band."""
    a = _area_status(o, as_of).withColumn("churn_rate", _rate("churned"))
    return a.select(
        "area", "customers", "churned", "churn_rate", churn_band(F.col("churn_rate")).alias("band")
    ).orderBy(F.desc("churn_rate"), "area")


def area_churn_summary(o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Status counts with churn and retention rates per primary area, most churned first."""
    a = _area_status(o, as_of)
    return a.select(
        "area",
        "customers",
        "active",
        "at_risk",
        "churned",
        _rate("churned").alias("churn_rate"),
        _rate("active").alias("retention_rate"),
    ).orderBy(F.desc("churned"), "area")


def area_retention_report(o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The churn summary per primary area with the churn band."""
    s = area_churn_summary(o, as_of)
    return s.withColumn("band", churn_band(F.col("churn_rate")))


def customer_health(o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Customer counts by status with each status's share of all customers."""
    t = status_totals(customer_profile(o, as_of))
    return t.select(
        "customers",
        "active",
        "at_risk",
        "churned",
        pct("active", "customers").alias("retention_rate"),
        F.when(F.col("customers") > 0, F.lit(100.0) * F.col("at_risk") / F.col("customers")).alias(
            "at_risk_rate"
        ),
        pct("churned", "customers").alias("churn_rate"),
    )


def winback_estimate(
    o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, rate: float = WINBACK_RATE
) -> DataFrame:
    """Top customer's revenue times churned customers times ``rate``; no row without churn.

    This deliberately overstates: every churned customer is valued like the
    best one.
    """
    p = customer_profile(o, as_of)
    t = p.agg(
        F.max("revenue").alias("top_revenue"),
        count_if(F.col("status") == CHURNED).alias("churned"),
    )
    return t.where(F.col("churned") > 0).select(
        "churned",
        (F.col("top_revenue").cast("double") * F.col("churned") * F.lit(rate)).alias("estimate"),
    )


def customer_status_by_month(o: DataFrame) -> DataFrame:
    """For each month with orders, every customer seen so far classified at month end.

    A customer's status at the end ``e`` of month M depends on its last order
    on or before ``e``.  Rather than pairing every month with all earlier
    orders, each customer's ordering months are reduced to one row with the
    month's last order date; that row speaks for month M and the following
    months up to the customer's next ordering month.  From two months on the
    gap is at least 89 days, so offsets 0 to 2 are enough to find every
    Active and At Risk customer, and Churned is everyone seen so far minus
    those two.  The windows run per customer over its ordering months, and
    the running total over the (small) table of months.
    """
    midx = F.col("year") * 12 + F.col("month") - 1
    months = o.groupBy("year", "month").agg(F.lit(1).alias("_has")).select(
        "year", "month", midx.alias("m")
    )
    cm = (
        o.where(F.col("customer").isNotNull())
        .groupBy("customer", "year", "month")
        .agg(F.max("order_date").alias("last_order"))
        .select("customer", midx.alias("m"), "last_order")
    )
    w = Window.partitionBy("customer").orderBy("m")
    spans = cm.select(
        "customer",
        "m",
        "last_order",
        F.lead("m").over(w).alias("next_m"),
        F.row_number().over(w).alias("nth"),
    )
    firsts = spans.where(F.col("nth") == 1).groupBy("m").agg(F.count(F.lit(1)).alias("new"))
    offsets = spans.select(
        "customer",
        "last_order",
        "next_m",
        F.explode(F.sequence(F.col("m"), F.col("m") + 2)).alias("target"),
    ).where(F.col("next_m").isNull() | (F.col("target") < F.col("next_m")))
    month_end = F.last_day(
        F.make_date((F.col("target") / 12).cast("int"), F.col("target") % 12 + 1, F.lit(1))
    )
    days = F.datediff(month_end, F.col("last_order"))
    recent = offsets.select("target", days.alias("days")).groupBy("target").agg(
        count_if(F.col("days") <= ACTIVE_DAYS).alias("active"),
        count_if((F.col("days") > ACTIVE_DAYS) & (F.col("days") <= AT_RISK_DAYS)).alias("at_risk"),
    )
    joined = (
        months.join(firsts, "m", "left")
        .join(recent.withColumnRenamed("target", "m"), "m", "left")
        .fillna(0, ["new", "active", "at_risk"])
    )
    seen = F.sum("new").over(Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0))
    return joined.select(
        "year",
        "month",
        month_label("year", "month").alias("month_label"),
        F.col("active").cast("long").alias("active"),
        F.col("at_risk").cast("long").alias("at_risk"),
        (seen - F.col("active") - F.col("at_risk")).cast("long").alias("churned"),
    ).orderBy("year", "month")


def referral_results(o: DataFrame) -> DataFrame:
    """Per referral code, the customers it brought in, how many came back and all they bought.

    A code brought a customer when it stands on a row of their first day (the
    earliest row of that day with a code decides).  Customers without such a
    code share the row of the null code.
    """
    coded = F.when(F.col("referral_code") != "", F.struct("order_date", "sheet_row"))
    measures = ["gmv", "revenue", "profit"]
    each = o.where("customer is not null").groupBy("customer").agg(
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"),
        F.min_by(F.struct("order_date", "referral_code"), coded).alias("code"),
        F.count(F.lit(1)).alias("orders"),
        *[sum0(m).alias(m) for m in measures],
    )
    code = F.when(F.col("code.order_date") == F.col("first_day"), F.col("code.referral_code"))
    return each.groupBy(code.alias("referral_code")).agg(
        F.count(F.lit(1)).alias("customers"),
        count_if(F.col("last_day") > F.col("first_day")).alias("returned"),
        F.sum("orders").alias("orders"),
        *[F.sum(m).cast(TOTAL).alias(m) for m in measures],
    )
