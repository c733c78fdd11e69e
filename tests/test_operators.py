"""Operators on a small hand-checked order table with as-of date 2025-03-31.

The table is made up for the tests and already clean; expected values were
worked out by hand.  It has a null customer, a null order ID, a null COGS
and a null delivery cost, and an order dated after the as-of date.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from depotlens.operators import breakdowns, customers, insights, sales

AS_OF = dt.date(2025, 3, 31)

ROWS = [
    ("1", "2025-03-30", "Ada", "North", "1.0", "1300", "1000", "100", "0"),
    ("2", "2025-03-31", "Ada", "South", "2.0", "2600", "2000", "100", "200"),
    ("3", "2025-03-01", "Bayo", "North", "6.0", "6000", "5000", "200", "300"),
    ("4", "2025-02-28", "Chi", "South", "3.0", "3000", None, "200", None),
    ("5", "2025-01-30", "Dayo", "South", "10.0", "10000", "8000", None, "0"),
    ("6", "2025-01-29", "Efe", "North", "2.5", "2500", "2000", "100", "100"),
    ("7", "2025-04-02", None, "North", "1.0", "1000", "900", "200", "0"),
    (None, "2024-12-30", "Bayo", "North", "1.0", "1000", "800", "100", "100"),
]


@pytest.fixture(scope="module")
def o(spark):
    df = spark.createDataFrame(
        ROWS,
        "order_id string, d string, customer string, area string, quantity string, gmv string, "
        "cogs string, delivery_cost string, delivery_fee string",
    )
    amount = "decimal(18,4)"
    df = df.select(
        F.monotonically_increasing_id().alias("sheet_row"),
        "order_id",
        F.to_date("d").alias("order_date"),
        "customer",
        "area",
        *[F.col(c).cast(amount).alias(c) for c in ["quantity", "gmv", "cogs", "delivery_cost", "delivery_fee"]],
    )
    df = df.withColumns(
        {
            "year": F.year("order_date"),
            "month": F.month("order_date"),
            "week": F.weekofyear("order_date"),
            "revenue": F.col("gmv") - F.col("cogs"),
            "profit": F.col("gmv") - F.col("cogs") - F.col("delivery_cost"),
        }
    )
    return df.cache()


def test_period_kpis(o):
    got = {r["period"]: r for r in sales.period_kpis(o, AS_OF).collect()}
    expected = {
        "yesterday": (1, 1300, 300, 200, 1100),
        "wtd": (2, 3600, 700, 400, 3200),
        "mtd": (4, 10900, 2000, 1400, 9500),
        "ytd": (7, 26400, 4500, 1800, 19800),
    }
    for period, (orders, gmv, revenue, profit, break_even) in expected.items():
        r = got[period]
        assert (r["orders"], r["gmv"], r["revenue"], r["profit"], r["break_even"]) == (
            orders, Decimal(gmv), Decimal(revenue), Decimal(profit), Decimal(break_even)
        )


def test_recency_statuses(o):
    got = {r["customer"]: (r["days_since"], r["status"]) for r in customers.customer_recency(o, AS_OF).collect()}
    assert got == {
        "Ada": (0, "Active"),
        "Bayo": (30, "Active"),
        "Chi": (31, "At Risk"),
        "Dayo": (60, "At Risk"),
        "Efe": (61, "Churned"),
    }


def test_repeat_rate_counts_order_id_rows(o):
    r = sales.repeat_rate(o).collect()[0]
    assert (r["customers"], r["repeat_customers"], r["repeat_rate"]) == (5, 1, 20.0)


def test_month_over_month_spills_into_this_month(o):
    r = sales.month_over_month(o, AS_OF).collect()[0]
    assert r["prior_revenue"] == Decimal(1000)


def test_mom_growth_uses_whole_last_month(o):
    r = insights.gmv_mom_growth(o, AS_OF).collect()[0]
    assert r["last_month_gmv"] == Decimal(3000)


def test_revenue_summary_delivery_profit(o):
    r = breakdowns.revenue_summary(o).collect()[0]
    assert r["delivery_profit"] == Decimal(-300)


def test_null_cogs_gives_zero_revenue(o):
    got = {r["customer"]: r["revenue"] for r in customers.customer_status_list(o, AS_OF).collect()}
    assert got["Chi"] == Decimal(0)


def test_size_bands(o):
    got = {r["size_group"]: r["customers"] for r in customers.customer_size_distribution(o).collect()}
    assert got == {"Extra Large (10L+)": 1, "Large (6-10L)": 1, "Medium (3-6L)": 2, "Small (< 3L)": 1}


def test_primary_area_tie_goes_to_smaller_area(o):
    got = {r["customer"]: r["primary_area"] for r in customers.customer_primary_area(o, AS_OF).collect()}
    assert got["Ada"] == "North"


def test_status_by_month_matches_hand_values(o):
    got = {
        (r["year"], r["month"]): (r["active"], r["at_risk"], r["churned"])
        for r in customers.customer_status_by_month(o).collect()
    }
    assert got == {
        (2024, 12): (1, 0, 0),
        (2025, 1): (2, 1, 0),
        (2025, 2): (3, 1, 0),
        (2025, 3): (2, 2, 1),
        (2025, 4): (1, 1, 3),
    }


def test_status_counts_add_up(o):
    counts = {r["status"]: r["customers"] for r in customers.customer_status_counts(o, AS_OF).collect()}
    assert counts == {"Active": 2, "At Risk": 2, "Churned": 1}


def test_ltv_equals_gmv_by_area(o):
    ltv = {r["area"]: r["ltv"] for r in breakdowns.ltv_by_area(o).collect()}
    gmv = {r["area"]: r["gmv"] for r in breakdowns.gmv_by_area(o).collect()}
    assert ltv == gmv


def test_leader_share_counts_null_customer_rows(o):
    r = insights.top_customer(o).collect()[0]
    assert r["customer"] == "Dayo"
    assert r["revenue"] == Decimal(2000)
    assert r["share_pct"] == pytest.approx(100 * 2000 / 4700)


def test_empty_input_gives_zeros_or_no_rows(o):
    empty = o.where(F.lit(False))
    assert len(sales.period_kpis(empty, AS_OF).collect()) == 4
    assert insights.top_customer(empty).count() == 0
    assert customers.winback_estimate(empty, AS_OF).count() == 0
    assert [r["customers"] for r in customers.customer_status_counts(empty, AS_OF).collect()] == [0, 0, 0]


def test_results_survive_repartitioning(o):
    a = sorted(tuple(r) for r in customers.customer_status_by_month(o).collect())
    b = sorted(tuple(r) for r in customers.customer_status_by_month(o.repartition(7)).collect())
    assert a == b


def test_iso_week_year_crosses_new_year(spark):
    from depotlens.operators.breakdowns import iso_week_year

    df = spark.createDataFrame([("2025-12-29",), ("2027-01-01",), ("2021-01-03",)], "d string")
    got = [r[0] for r in df.select(F.to_date("d").alias("order_date")).select(iso_week_year()).collect()]
    assert got == [2026, 2026, 2020]


def test_weekly_orders_by_year_keeps_latest_weeks(o):
    got = breakdowns.weekly_orders_per_customer(o, weeks=2, by_year=True).collect()
    assert [(r["iso_year"], r["week"]) for r in got] == [(2025, 13), (2025, 14)]


def test_filter_semantics(o):
    from depotlens.operators.filters import filter_orders

    o = o.withColumn("order_type", F.when(F.col("area") == "North", F.lit("Gas (Lpg)")))
    everything = filter_orders(o, None, None).count()
    assert everything == o.where(F.col("order_type").isNotNull()).count()
    assert filter_orders(o, [], ["x"]).count() == o.count()
    assert filter_orders(o, [3], []).count() == o.count()
