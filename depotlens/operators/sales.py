"""Sales tracking: period KPIs, targets, period-over-period comparisons and trends.

Each KPI set is one conditional aggregate over the orders (a single pass with
map-side partial aggregation) whose one-row result is turned into long form
with ``inline``.  Targets are aggregated to one row per period before they
meet the orders, so the join side is three rows by construction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotlens.functions.expressions import TOTAL, change, count_if, month_label, pct, sum0
from depotlens.functions.periods import (
    DEFAULT_AS_OF,
    KPI_PERIODS,
    TARGET_PERIODS,
    Span,
    periods,
    to_date,
)


def since(o: DataFrame, first: dt.date) -> DataFrame:
    """Rows dated on or after ``first``.

    The ``year`` predicate lets a table partitioned by year and month skip
    whole folders; the date predicate is exact.
    """
    return o.where((F.col("year") >= first.year) & (F.col("order_date") >= F.lit(first)))


def _period_measures(name: str, span: Span) -> list:
    inside = span.contains("order_date")

    def within(c):
        return F.when(inside, F.col(c))

    return [
        sum0(within("gmv")).alias(f"{name}__gmv"),
        sum0(within("revenue")).alias(f"{name}__revenue"),
        count_if(inside).alias(f"{name}__orders"),
        sum0(within("profit")).alias(f"{name}__profit"),
        (sum0(within("cogs")) + sum0(within("delivery_cost"))).cast(TOTAL).alias(f"{name}__break_even"),
    ]


KPI_MEASURES = ["gmv", "revenue", "orders", "profit", "break_even"]


def _to_long(one_row: DataFrame, names: list[str], measures: list[str]) -> DataFrame:
    rows = F.array(
        *[
            F.struct(
                F.lit(n).alias("period"),
                *[F.col(f"{n}__{m}").alias(m) for m in measures],
            )
            for n in names
        ]
    )
    return one_row.select(F.inline(rows))


def period_kpis(o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """GMV, revenue, orders, profit and break-even for yesterday, WTD, MTD and YTD.

    Four rows, always present.  WTD, MTD and YTD have no upper bound, so rows
    dated after ``as_of`` count.
    """
    p = periods(as_of)
    first = min(p[n].first for n in KPI_PERIODS)
    aggs = [m for n in KPI_PERIODS for m in _period_measures(n, p[n])]
    return _to_long(since(o, first).agg(*aggs), KPI_PERIODS, KPI_MEASURES)


def sales_summary(o: DataFrame) -> DataFrame:
    """Totals with revenue margin (revenue / GMV) and profit margin (profit / revenue)."""
    t = o.agg(
        sum0("gmv").alias("gmv"),
        sum0("revenue").alias("revenue"),
        sum0("profit").alias("profit"),
        F.count(F.lit(1)).alias("orders"),
    )
    return t.select(
        "*",
        pct("revenue", "gmv").alias("revenue_margin"),
        pct("profit", "revenue").alias("profit_margin"),
    )


def avg_daily_revenue(o: DataFrame) -> DataFrame:
    """Revenue per trading day, counting only dates that have orders."""
    t = o.agg(
        sum0("revenue").alias("revenue"),
        F.count_distinct("order_date").alias("days"),
    )
    return t.select(
        (F.col("revenue").cast("double") / F.greatest(F.col("days"), F.lit(1))).alias(
            "avg_daily_revenue"
        )
    )


def active_customers(o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct customers with an order on or after ``as_of - 30``, future rows included."""
    first = periods(as_of)["last_30_days"].first
    recent = since(o, first).where(F.col("customer").isNotNull())
    return recent.agg(F.count_distinct("customer").alias("active_customers"))


def customer_order_counts(o: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows with an order ID per non-null customer (and ``keys``), not distinct."""
    keys = keys or []
    return (
        o.where(F.col("customer").isNotNull())
        .groupBy(*keys, "customer")
        .agg(F.count("order_id").alias("orders"))
    )


def repeat_rate(o: DataFrame) -> DataFrame:
    """Share of customers with more than one (non-distinct) order ID."""
    t = customer_order_counts(o).agg(
        F.count(F.lit(1)).alias("customers"),
        count_if(F.col("orders") > 1).alias("repeat_customers"),
    )
    return t.select("*", pct("repeat_customers", "customers").alias("repeat_rate"))


def daily_targets(t: DataFrame) -> DataFrame:
    """Target rows of type exactly ``Daily`` with a parsed period."""
    return t.where((F.col("period_type") == "Daily") & F.col("period").isNotNull())


def target_sums(t: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One row: daily GMV and revenue targets summed per period through ``as_of``.

    Columns are ``<period>__target_gmv`` and ``<period>__target_revenue`` for
    ``wtd``, ``mtd`` and ``ytd``.
    """
    d = to_date(as_of)
    p = periods(d)
    aggs = []
    for n in TARGET_PERIODS:
        inside = p[n].closed(d).contains("period")
        aggs.append(sum0(F.when(inside, F.col("target_gmv"))).alias(f"{n}__target_gmv"))
        aggs.append(sum0(F.when(inside, F.col("target_revenue"))).alias(f"{n}__target_revenue"))
    first = min(p[n].first for n in TARGET_PERIODS)
    return daily_targets(t).where(F.col("period").between(F.lit(first), F.lit(d))).agg(*aggs)


def period_targets(t: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Daily GMV and revenue targets summed from each period's start through ``as_of``."""
    return _to_long(target_sums(t, as_of), TARGET_PERIODS, ["target_gmv", "target_revenue"])


def _compare(o: DataFrame, current: Span, prior: Span, measure: str) -> DataFrame:
    first = min(current.first, prior.first)
    t = since(o, first).agg(
        sum0(F.when(current.contains("order_date"), F.col(measure))).alias("current"),
        sum0(F.when(prior.contains("order_date"), F.col(measure))).alias("prior"),
    )
    return t


def week_over_week(o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """WTD revenue against last week's matching span (Monday through ``as_of - 7``)."""
    p = periods(as_of)
    t = _compare(o, p["wtd"], p["last_week_to_date"], "revenue")
    return t.select(
        F.col("current").alias("revenue"),
        F.col("prior").alias("prior_revenue"),
        change("current", "prior").alias("change_pct"),
    )


def month_over_month(o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """MTD revenue against last month's first ``day(as_of)`` days, which may spill over."""
    p = periods(as_of)
    t = _compare(o, p["mtd"], p["last_month_to_date"], "revenue")
    return t.select(
        F.col("current").alias("revenue"),
        F.col("prior").alias("prior_revenue"),
        change("current", "prior").alias("change_pct"),
    )


def _kpis_with_targets(o: DataFrame, t: DataFrame, as_of) -> DataFrame:
    kpis = period_kpis(o, as_of)
    # period_targets has exactly three rows, so broadcasting it is bounded.
    return kpis.join(F.broadcast(period_targets(t, as_of)), "period", "left")


def revenue_vs_target(o: DataFrame, t: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Net revenue against daily revenue targets for WTD, MTD and YTD, as a variance."""
    j = _kpis_with_targets(o, t, as_of).where(F.col("period").isin(TARGET_PERIODS))
    return j.select(
        "period",
        "revenue",
        "target_revenue",
        change("revenue", "target_revenue").alias("change_pct"),
    )


def gmv_vs_target(o: DataFrame, t: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """GMV against daily GMV targets for MTD and YTD, as a variance."""
    j = _kpis_with_targets(o, t, as_of).where(F.col("period").isin("mtd", "ytd"))
    return j.select(
        "period", "gmv", "target_gmv", change("gmv", "target_gmv").alias("change_pct")
    )


def ytd_status(o: DataFrame, t: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """YTD revenue over target: Ahead from 1.0, On Track from 0.8, else At Risk."""
    r = revenue_vs_target(o, t, as_of).where(F.col("period") == "ytd")
    g = F.col("target_revenue").cast("double")
    attainment = F.when(g > 0, F.col("revenue").cast("double") / g)
    status = (
        F.when(g <= 0, F.lit("No Target"))
        .when(attainment >= 1.0, F.lit("Ahead"))
        .when(attainment >= 0.8, F.lit("On Track"))
        .otherwise(F.lit("At Risk"))
    )
    return r.select(attainment.alias("attainment"), status.alias("status"))


def sales_tracker_report(
    o: DataFrame, t: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Four KPI rows with targets and both variances; yesterday has no target."""
    j = _kpis_with_targets(o, t, as_of)
    has_target = F.col("period").isin(TARGET_PERIODS)
    return j.select(
        "period",
        *KPI_MEASURES,
        F.when(has_target, F.col("target_gmv")).alias("target_gmv"),
        F.when(has_target, F.col("target_revenue")).alias("target_revenue"),
        F.when(has_target, change("revenue", "target_revenue")).alias("revenue_change_pct"),
        F.when(has_target, change("gmv", "target_gmv")).alias("gmv_change_pct"),
    )


def revenue_trend(o: DataFrame) -> DataFrame:
    """Net revenue per calendar month with orders, in date order."""
    g = o.groupBy("year", "month").agg(sum0("revenue").alias("revenue"))
    return g.select(
        "year", "month", month_label("year", "month").alias("month_label"), "revenue"
    ).orderBy("year", "month")


def daily_kpi_backfill(
    o: DataFrame,
    start: dt.date | str = dt.date(2025, 1, 1),
    end: dt.date | str = dt.date(2025, 12, 31),
) -> DataFrame:
    """The four KPI cards as they would have read on every day from ``start`` to ``end``.

    For as-of day ``d`` only rows dated on or before ``d`` count.  Instead of
    one scan per day, orders are reduced to daily totals (one row per date),
    and each card is a range sum over those totals, computed with running
    sums over the calendar: yesterday is the day before ``d``; WTD, MTD and
    YTD run from the period start through ``d``.  The calendar windows are
    partitioned by year, so the work is spread over years.
    """
    s, e = to_date(start), to_date(end)
    # The earliest day any card of the range can reach: the day before the
    # start, the Monday of its week, or 1 January of its year.
    first = min(s - dt.timedelta(days=1), s - dt.timedelta(days=s.weekday()), s.replace(month=1, day=1))
    spark = o.sparkSession
    daily = (
        o.where(F.col("year").between(first.year, e.year) & F.col("order_date").between(F.lit(first), F.lit(e)))
        .groupBy("order_date")
        .agg(
            sum0("gmv").alias("gmv"),
            sum0("revenue").alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
            sum0("profit").alias("profit"),
            (sum0("cogs") + sum0("delivery_cost")).cast(TOTAL).alias("break_even"),
        )
    )
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(e))).alias("order_date")
    )

    def zero(c):
        return F.lit(0).cast("long") if c == "orders" else F.lit(0).cast("decimal(28,4)")

    days = calendar.join(daily, "order_date", "left").select(
        "order_date",
        F.year("order_date").alias("y"),
        F.date_trunc("month", "order_date").cast("date").alias("m"),
        F.date_trunc("week", "order_date").cast("date").alias("w"),
        *[F.coalesce(F.col(c), zero(c)).alias(c) for c in KPI_MEASURES],
    )
    running = {
        "ytd": Window.partitionBy("y").orderBy("order_date"),
        "mtd": Window.partitionBy("y", "m").orderBy("order_date"),
        "wtd": Window.partitionBy("w").orderBy("order_date"),
    }
    cols = {}
    for name, w in running.items():
        frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for c in KPI_MEASURES:
            cols[f"{name}__{c}"] = F.sum(c).over(frame).cast("long" if c == "orders" else TOTAL)
    cards = days.select("order_date", *[v.alias(k) for k, v in cols.items()])
    # Yesterday's card is the previous calendar day's totals: an equi-join on
    # the shifted date rather than a window across the whole calendar.
    yesterday = days.select(
        F.date_add("order_date", 1).alias("order_date"),
        *[F.col(c).alias(f"yesterday__{c}") for c in KPI_MEASURES],
    )
    cards = cards.where(F.col("order_date").between(F.lit(s), F.lit(e))).join(
        yesterday, "order_date", "left"
    )
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("period"), *[F.col(f"{n}__{m}").alias(m) for m in KPI_MEASURES])
            for n in KPI_PERIODS
        ]
    )
    return cards.select(F.col("order_date").alias("as_of"), F.inline(rows))


# Targets of each type cover the day, the Monday-to-Sunday week or the month that holds their period.
TARGET_SPANS = {"Daily": "day", "Weekly": "week", "Monthly": "month"}


def target_attainment(o: DataFrame, t: DataFrame) -> DataFrame:
    """Every daily, weekly and monthly target against the sales of the days it covers.

    Targets are summed per type and span before they meet the sales, so
    several targets for one span never multiply its orders.  The orders are
    reduced to one row per day; each day belongs to one span of each type, so
    the comparison is a join on the span's first day.
    """
    def start(c: str, unit: str) -> Column:
        return F.trunc(c, unit) if unit != "day" else F.col(c)

    period_start = F.coalesce(*[F.when(F.col("period_type") == k, start("period", u)) for k, u in TARGET_SPANS.items()])
    names = ["target_gmv", "target_revenue", "target_profit", "target_orders", "target_delivery_cost"]
    wanted = (
        t.withColumn("span_start", period_start).where("span_start is not null")
        .groupBy("period_type", "span_start").agg(*[sum0(c).alias(c) for c in names])
    )
    measures = ["gmv", "revenue", "profit", "delivery_cost"]
    days = o.groupBy("order_date").agg(*[sum0(m).alias(m) for m in measures], F.count(F.lit(1)).alias("orders"))
    spans = F.array(*[
        F.struct(F.lit(k).alias("period_type"), start("order_date", u).alias("span_start"))
        for k, u in TARGET_SPANS.items()
    ])
    actual = (
        days.select(F.inline(spans), *measures, "orders").groupBy("period_type", "span_start")
        .agg(*[F.sum(m).alias(m) for m in [*measures, "orders"]])
    )
    both = wanted.join(actual, ["period_type", "span_start"], "left").select(
        "period_type", "span_start", *names, F.coalesce("orders", F.lit(0)).alias("orders"),
        *[F.coalesce(m, F.lit(0)).cast(TOTAL).alias(m) for m in measures],
    )
    last_day = (
        F.when(F.col("period_type") == "Weekly", F.date_add("span_start", 6))
        .when(F.col("period_type") == "Monthly", F.last_day("span_start"))
        .otherwise(F.col("span_start"))
    )
    return both.select(
        "period_type", "span_start", last_day.alias("span_end"),
        "target_gmv", "gmv", change("gmv", "target_gmv").alias("gmv_change_pct"),
        "target_revenue", "revenue", change("revenue", "target_revenue").alias("revenue_change_pct"),
        "target_profit", "profit", "target_orders", "orders", "target_delivery_cost", "delivery_cost",
    )
