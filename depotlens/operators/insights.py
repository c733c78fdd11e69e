"""Executive insights: totals, month-to-date pace, leaders, KPI cards and the briefing.

The cards and findings combine many scalars.  They come from a few one-row
aggregates (order figures, customer figures, targets, leaders) placed side
by side in a single row, from which every card or finding is one element of
an ``inline`` array, so each aggregate is computed once per query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.functions.expressions import change, pct, share, sum0
from depotlens.functions.periods import DEFAULT_AS_OF, periods, to_date
from depotlens.operators import customers as cust
from depotlens.operators import sales
from depotlens.operators.breakdowns import leader_by
from depotlens.operators.sales import since

GREEN, AMBER, RED, NEUTRAL = "green", "amber", "red", "neutral"


def executive_totals(o: DataFrame) -> DataFrame:
    """Totals over all selected rows, with margins and GMV per row."""
    t = o.agg(
        sum0("gmv").alias("gmv"),
        sum0("revenue").alias("revenue"),
        sum0("profit").alias("profit"),
        F.count(F.lit(1)).alias("orders"),
        sum0("cogs").alias("cogs"),
        sum0("delivery_cost").alias("delivery_cost"),
    )
    return t.select(
        "*",
        pct("profit", "revenue").alias("profit_margin"),
        pct("revenue", "gmv").alias("revenue_margin"),
        (F.col("gmv").cast("double") / F.greatest(F.col("orders"), F.lit(1))).alias(
            "avg_order_value"
        ),
    )


def mtd_performance(o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Month-to-date GMV, revenue, profit, rows and GMV per row; no upper date bound."""
    first = periods(as_of)["mtd"].first
    t = since(o, first).agg(
        sum0("gmv").alias("gmv"),
        sum0("revenue").alias("revenue"),
        sum0("profit").alias("profit"),
        F.count(F.lit(1)).alias("orders"),
    )
    return t.select(
        "*",
        (F.col("gmv").cast("double") / F.greatest(F.col("orders"), F.lit(1))).alias(
            "avg_order_value"
        ),
    )


def gmv_mom_growth(o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """MTD GMV against the whole of last month (a partial month against a full one)."""
    p = periods(as_of)
    mtd, last = p["mtd"], p["last_month"]
    t = since(o, last.first).agg(
        sum0(F.when(mtd.contains("order_date"), F.col("gmv"))).alias("mtd_gmv"),
        sum0(F.when(last.contains("order_date"), F.col("gmv"))).alias("last_month_gmv"),
    )
    return t.select("*", change("mtd_gmv", "last_month_gmv").alias("change_pct"))


def gmv_run_rate(o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Month-end GMV projected from the MTD pace over a 30-day month.

    Today's sales count, but today does not count as a day.
    """
    d = to_date(as_of)
    days = max(d.day - 1, 1)
    t = since(o, periods(d)["mtd"].first).agg(sum0("gmv").alias("mtd_gmv"))
    return t.select((F.col("mtd_gmv").cast("double") / F.lit(days) * F.lit(30)).alias("projected_gmv"))


def top_customer(o: DataFrame) -> DataFrame:
    """The customer with the most net revenue and their share of all revenue."""
    return leader_by(o, "customer")


def top_area(o: DataFrame) -> DataFrame:
    """The area with the most net revenue and its share of all revenue."""
    return leader_by(o, "area")


def top_product(o: DataFrame) -> DataFrame:
    """The product with the most net revenue and its share of all revenue."""
    return leader_by(o, "order_type")


def best_day(o: DataFrame) -> DataFrame:
    """The weekday label, as written, with the most net revenue."""
    return leader_by(o, "day_label").select("day_label", "revenue")


# Shared scalars ------------------------------------------------------------


def order_scalars(o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One row of every order-level figure the cards and findings use.

    One pass over the orders with partial aggregation; the totals cover all
    selected rows, the period sums have no upper date bound.
    """
    p = periods(as_of)

    def within(name: str, c: str) -> Column:
        return F.when(p[name].contains("order_date"), F.col(c))

    t = o.agg(
        sum0("gmv").alias("gmv"),
        sum0("revenue").alias("revenue"),
        sum0("profit").alias("profit"),
        F.count(F.lit(1)).alias("orders"),
        sum0("delivery_fee").alias("delivery_fee"),
        sum0("delivery_cost").alias("delivery_cost"),
        F.count(F.when(F.col("on_time"), F.lit(1))).alias("on_time_orders"),
        F.avg("total_mins").alias("avg_total_mins"),
        F.count(F.when(F.col("delivery_type") == "Free", F.lit(1))).alias("free"),
        sum0(within("mtd", "gmv")).alias("mtd_gmv"),
        sum0(within("ytd", "gmv")).alias("ytd_gmv"),
        sum0(within("last_month", "gmv")).alias("last_month_gmv"),
    )
    c = F.col
    return t.select(
        "*",
        pct("profit", "revenue").alias("profit_margin"),
        pct("revenue", "gmv").alias("revenue_margin"),
        (c("gmv").cast("double") / F.greatest(c("orders"), F.lit(1))).alias("avg_order_value"),
        pct("on_time_orders", "orders").alias("on_time_rate"),
        F.when(c("orders") > 0, F.lit(100.0) * c("free") / c("orders")).alias("free_pct"),
        (c("delivery_fee") - c("delivery_cost")).alias("delivery_profit"),
        change("mtd_gmv", "last_month_gmv").alias("growth_pct"),
    )


def customer_scalars(
    o: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, rate: float = cust.WINBACK_RATE
) -> DataFrame:
    """One row of every customer-level figure: statuses, repeat share, top customer.

    Computed from the per-customer groups, the null customer included so
    that the top customer's share is of all revenue.
    """
    named = F.col("customer").isNotNull()
    rank = F.when(named, F.struct(F.negative("revenue"), F.col("customer")))
    t = cust.customer_groups(o, as_of).agg(
        F.count(F.when(named, F.lit(1))).alias("customers"),
        F.count(F.when(named & (F.col("status") == cust.ACTIVE), F.lit(1))).alias("active"),
        F.count(F.when(named & (F.col("status") == cust.AT_RISK), F.lit(1))).alias("at_risk"),
        F.count(F.when(named & (F.col("status") == cust.CHURNED), F.lit(1))).alias("churned"),
        F.count(F.when(named & (F.col("orders") > 1), F.lit(1))).alias("repeat_customers"),
        F.min_by(F.struct("customer", "revenue"), rank).alias("top"),
        F.sum("revenue").alias("total_revenue"),
    )
    c = F.col
    return t.select(
        "customers",
        "active",
        "at_risk",
        "churned",
        pct("active", "customers").alias("retention_rate"),
        F.when(c("customers") > 0, F.lit(100.0) * c("at_risk") / c("customers")).alias("at_risk_rate"),
        pct("churned", "customers").alias("churn_rate"),
        pct("repeat_customers", "customers").alias("repeat_rate"),
        c("top.customer").alias("top_customer"),
        c("top.revenue").alias("top_revenue"),
        share(c("top.revenue"), "total_revenue").alias("top_share_pct"),
        (c("top.revenue").cast("double") * c("churned") * F.lit(rate)).alias("winback_estimate"),
    )


def one_row(*frames: DataFrame) -> DataFrame:
    """Put one-row results side by side in a single row, without a join.

    Every frame is a global aggregate (exactly one row) or a leader (at most
    one row) with its own columns.  The frames are stacked, each padded with
    nulls for the others' columns, and one global aggregate keeps each
    column's single value; a missing leader leaves its columns null.
    Reading all cards from this row lets Spark compute each aggregate once
    instead of once per card.
    """
    types = {}
    for f in frames:
        for name, dtype in f.dtypes:
            types.setdefault(name, dtype)
    stacked = None
    for f in frames:
        padded = f.select(
            *[F.col(n) if n in f.columns else F.lit(None).cast(t).alias(n) for n, t in types.items()]
        )
        stacked = padded if stacked is None else stacked.unionByName(padded)
    return stacked.agg(*[F.max(n).alias(n) for n in types])


def _rows(fields: list[str], rows: list[list[Column]]) -> Column:
    return F.inline(F.array(*[F.struct(*[v.alias(n) for n, v in zip(fields, r)]) for r in rows]))


# KPI cards ---------------------------------------------------------------

CARD_FIELDS = ["position", "metric", "value", "secondary_value", "signal"]


def _card(position: int, metric: str, value: Column, secondary: Column | None, signal: Column):
    second = secondary if secondary is not None else F.lit(None)
    return [F.lit(position), F.lit(metric), value.cast("double"), second.cast("double"), signal]


def kpi_snapshot(o: DataFrame, t: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The twelve headline KPIs as rows, each with a secondary figure and a signal.

    All cards come from one row holding the order figures, the customer
    figures and the targets, so the orders are aggregated twice in all.
    """
    s = one_row(order_scalars(o, as_of), customer_scalars(o, as_of), sales.target_sums(t, as_of))
    c = F.col
    ytd_change = change("ytd_gmv", "ytd__target_gmv")
    cards = [
        _card(1, "ytd_gmv", c("ytd_gmv"), ytd_change,
              F.when(ytd_change >= 0, F.lit(NEUTRAL)).otherwise(F.lit(RED))),
        _card(2, "total_revenue", c("revenue"), c("revenue_margin"), F.lit(NEUTRAL)),
        _card(3, "profit_margin", c("profit_margin"), c("profit"),
              F.when(c("profit_margin") >= 15, F.lit(GREEN)).otherwise(F.lit(AMBER))),
        _card(4, "active", c("active"), c("retention_rate"), F.lit(GREEN)),
        _card(5, "at_risk", c("at_risk"), c("at_risk_rate"), F.lit(AMBER)),
        _card(6, "churned", c("churned"), c("churn_rate"), F.lit(RED)),
        _card(7, "orders", c("orders"), c("avg_order_value"), F.lit(NEUTRAL)),
        _card(8, "repeat_rate", c("repeat_rate"), None, F.lit(NEUTRAL)),
        _card(9, "on_time_rate", c("on_time_rate"), None,
              F.when(c("on_time_rate") >= 70, F.lit(GREEN)).otherwise(F.lit(RED))),
        _card(10, "avg_total_mins", c("avg_total_mins"), None, F.lit(NEUTRAL)),
        _card(11, "free_pct", c("free_pct"), None,
              F.when(c("free_pct") > 50, F.lit(AMBER)).otherwise(F.lit(NEUTRAL))),
        _card(12, "delivery_profit", c("delivery_profit"), None,
              F.when(c("delivery_profit") >= 0, F.lit(GREEN)).otherwise(F.lit(RED))),
    ]
    return s.select(_rows(CARD_FIELDS, cards)).orderBy("position")


# Briefing ------------------------------------------------------------------

FINDING_FIELDS = ["position", "section", "topic", "signal", "message", "present"]


def _fmt(c: Column, digits: int = 1) -> Column:
    return F.format_number(c.cast("double"), digits)


def _money(c: Column) -> Column:
    return F.concat(F.lit("₦"), F.format_number(c.cast("double"), 0))


def _or_na(c: Column) -> Column:
    return F.coalesce(_fmt(c), F.lit("n/a"))


def _or_none(message: Column, otherwise: str) -> Column:
    """``message``, which is null when its leader is missing, or a fixed text."""
    return F.coalesce(message, F.lit(otherwise))


def _sign(c: Column) -> Column:
    return F.when(c >= 0, F.lit(GREEN)).otherwise(F.lit(RED))


def _finding(position: int, section: str, topic: str, signal: Column, message: Column,
             present: Column | None = None):
    return [F.lit(position), F.lit(section), F.lit(topic), signal, message,
            present if present is not None else F.lit(True)]


def executive_briefing(o: DataFrame, t: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Up to ten rule-based findings, each with a topic, a signal and a message.

    The churn alert appears only when some customer has churned; all other
    findings are always there, and a leader finding without a leader says so.
    All findings come from one row of order figures, customer figures, targets
    and the product and area leaders.
    """
    product = top_product(o).select(
        F.col("order_type").alias("top_product"),
        F.col("revenue").alias("top_product_revenue"),
        F.col("share_pct").alias("top_product_share"),
    )
    area = top_area(o).select(
        F.col("area").alias("top_area"),
        F.col("revenue").alias("top_area_revenue"),
        F.col("share_pct").alias("top_area_share"),
    )
    s = one_row(
        order_scalars(o, as_of), customer_scalars(o, as_of), sales.target_sums(t, as_of), product, area
    )
    c = F.col

    def vs_target(label: str, period: str) -> tuple[Column, Column]:
        pct_change = change(f"{period}_gmv", f"{period}__target_gmv")
        message = F.concat(
            F.lit(f"{label} GMV is "), _money(c(f"{period}_gmv")), F.lit(" against a target of "),
            _money(c(f"{period}__target_gmv")), F.lit(", a variance of "), _fmt(pct_change),
            F.lit("%."),
        )
        return _sign(pct_change), message

    mtd_signal, mtd_message = vs_target("Month-to-date", "mtd")
    ytd_signal, ytd_message = vs_target("Year-to-date", "ytd")
    findings = [
        _finding(1, "financial", "mtd", mtd_signal, mtd_message),
        _finding(2, "financial", "ytd", ytd_signal, ytd_message),
        _finding(
            3, "financial", "growth", _sign(c("growth_pct")),
            F.concat(
                F.lit("Month-to-date GMV of "), _money(c("mtd_gmv")), F.lit(" is "),
                _fmt(c("growth_pct")), F.lit("% against last month's "),
                _money(c("last_month_gmv")), F.lit("."),
            ),
        ),
        _finding(
            4, "customers", "retention",
            F.when(c("retention_rate") >= 50, F.lit(GREEN))
            .when(c("retention_rate") >= 30, F.lit(AMBER))
            .otherwise(F.lit(RED)),
            F.concat(
                _fmt(c("retention_rate")), F.lit("% of "), c("customers").cast("string"),
                F.lit(" customers are active; "), c("at_risk").cast("string"),
                F.lit(" are at risk."),
            ),
        ),
        _finding(
            5, "customers", "churn_alert", F.lit(RED),
            F.concat(
                c("churned").cast("string"),
                F.lit(" customers have churned; winning back 30% could recover about "),
                _money(c("winback_estimate")), F.lit("."),
            ),
            c("churned") > 0,
        ),
        _finding(
            6, "products_areas", "top_customer", F.lit(NEUTRAL),
            _or_none(F.concat(
                F.lit("Top customer "), c("top_customer"), F.lit(" brought "),
                _money(c("top_revenue")), F.lit(" of net revenue ("), _or_na(c("top_share_pct")),
                F.lit("% of all)."),
            ), "No customer has sales yet."),
        ),
        _finding(
            7, "products_areas", "product_mix", F.lit(NEUTRAL),
            _or_none(F.concat(
                c("top_product"), F.lit(" leads products with "), _money(c("top_product_revenue")),
                F.lit(" of net revenue ("), _or_na(c("top_product_share")), F.lit("%)."),
            ), "No product has sales yet."),
        ),
        _finding(
            8, "products_areas", "top_area", F.lit(NEUTRAL),
            _or_none(F.concat(
                c("top_area"), F.lit(" is the top area with "), _money(c("top_area_revenue")),
                F.lit(" of net revenue ("), _or_na(c("top_area_share")), F.lit("%)."),
            ), "No area has sales yet."),
        ),
        _finding(
            9, "operations", "delivery",
            F.when(c("on_time_rate") >= 70, F.lit(GREEN))
            .when(c("on_time_rate") >= 50, F.lit(AMBER))
            .otherwise(F.lit(RED)),
            F.concat(
                _fmt(c("on_time_rate")), F.lit("% of deliveries are on time; the mean journey is "),
                _or_na(c("avg_total_mins")), F.lit(" minutes."),
            ),
        ),
        _finding(
            10, "operations", "subsidy",
            F.when(c("free_pct") > 50, F.lit(AMBER)).otherwise(F.lit(GREEN)),
            F.concat(
                _or_na(c("free_pct")), F.lit("% of deliveries are free; deliveries net "),
                _money(c("delivery_profit")), F.lit(" after rider pay."),
            ),
        ),
    ]
    rows = s.select(_rows(FINDING_FIELDS, findings))
    return rows.where(F.col("present")).drop("present").orderBy("position")
