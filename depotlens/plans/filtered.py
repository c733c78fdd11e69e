"""Every dashboard view under one month and product selection, in one stored table.

The selection is stored once and feeds all views, so they agree on it and none
repeats the cleaning or the filter.  The views differ in their columns; in the
table each of their cells is a row of its own.
"""

from __future__ import annotations

import datetime as dt
import inspect
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from depotlens.functions.periods import DEFAULT_AS_OF
from depotlens.operators import breakdowns, customers, filters, insights, operations, sales
from depotlens.operators.filters import DEFAULT_MONTHS, DEFAULT_ORDER_TYPES, filter_orders
from depotlens.plans import inputs
from depotlens.sources.sinks import drop_location, new_location, write_table

# The views and the columns that identify a row of each.
VIEWS: dict[Callable[..., DataFrame], list[str]] = {
    sales.period_kpis: ["period"],
    sales.sales_summary: [],
    sales.avg_daily_revenue: [],
    sales.active_customers: [],
    sales.repeat_rate: [],
    sales.week_over_week: [],
    sales.month_over_month: [],
    sales.revenue_vs_target: ["period"],
    sales.gmv_vs_target: ["period"],
    sales.ytd_status: [],
    sales.revenue_trend: ["year", "month"],
    breakdowns.revenue_summary: [],
    breakdowns.gmv_by_weekday: ["weekday"],
    breakdowns.gmv_by_product: ["order_type"],
    breakdowns.gmv_by_area: ["area"],
    breakdowns.gmv_by_station: ["station"],
    breakdowns.ltv_by_area: ["area"],
    breakdowns.product_revenue_by_month: ["year", "month", "order_type"],
    breakdowns.product_summary: [],
    breakdowns.volume_by_weekday: ["weekday"],
    breakdowns.orders_by_area: ["area"],
    breakdowns.weekly_orders_per_customer: ["week"],
    breakdowns.monthly_reorder_rate: ["year", "month"],
    customers.customer_summary: [],
    customers.customer_status_counts: ["status"],
    customers.top_customers: ["rank"],
    customers.top_avg_order_customers: ["rank"],
    customers.customer_size_distribution: ["size_group"],
    customers.customer_status_by_month: ["year", "month"],
    customers.customer_status_list: ["customer"],
    customers.area_status_pivot: ["area"],
    customers.area_churn_rate: ["area"],
    customers.area_churn_summary: ["area"],
    customers.winback_estimate: [],
    operations.network_size: [],
    operations.avg_durations: [],
    operations.on_time_rate: [],
    operations.delivery_time_by_area: ["area"],
    operations.rider_delivery_time: ["rider"],
    operations.orders_by_rider: ["rider"],
    operations.orders_by_time_slot: ["time_slot"],
    operations.delivery_type_split: ["delivery_type"],
    insights.kpi_snapshot: ["position"],
    insights.executive_briefing: ["position"],
    insights.mtd_performance: [],
    insights.gmv_mom_growth: [],
    insights.gmv_run_rate: [],
    insights.top_customer: [],
    insights.top_product: [],
    insights.top_area: [],
    insights.best_day: [],
}
# Texts that are written for readers rather than compared.
FREE_TEXT = {"message"}


def call_view(fn: Callable[..., DataFrame], o: DataFrame, t: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The view ``fn`` over the orders, with the targets and the as-of date if it takes them."""
    params = inspect.signature(fn).parameters
    return fn(o, **{k: v for k, v in {"t": t, "as_of": as_of}.items() if k in params})


def _cell(name: str, kind: DataType) -> Column:
    number = isinstance(kind, NumericType)
    return F.struct(
        F.lit(name).alias("measure"),
        (F.col(name) if number else F.lit(None)).cast("double").alias("value"),
        (F.lit(None) if number else F.col(name)).cast("string").alias("text"),
    )


def long_form(view: DataFrame, keys: list[str]) -> DataFrame:
    """One row per row and non-key column of ``view``: ``item, measure, value, text``.

    ``item`` joins the key values with ``|``.  Numbers go to ``value``, all
    else to ``text``, and a null cell keeps its row with both null.
    """
    cells = [_cell(f.name, f.dataType) for f in view.schema if f.name not in {*keys, *FREE_TEXT}]
    item = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    return view.select(item.alias("item"), F.inline(F.array(*cells)))


def write_filtered_dashboard(
    o: DataFrame,
    t: DataFrame,
    path: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    months: Sequence[int] | None = DEFAULT_MONTHS,
    order_types: Sequence[str] | None = DEFAULT_ORDER_TYPES,
    at_once: int = 8,
) -> None:
    """Store all views of the selected orders at ``path``, one partition per view.

    The targets are never filtered.  ``at_once`` views are computed side by
    side, since most are too small to fill a cluster alone.
    """
    spark = o.sparkSession
    selection = new_location(spark, "selection")
    write_table(filter_orders(o, months, order_types), selection, ["year", "month"])
    selected = spark.read.parquet(selection)
    # The stored selection is already filtered.
    views = {"filtered_order_count": filters.filtered_order_count(selected, [], [])}
    views = {name: long_form(view, []) for name, view in views.items()}
    for fn, keys in VIEWS.items():
        views[fn.__name__] = long_form(call_view(fn, selected, t, as_of), keys)
    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(lambda v: write_table(v[1], f"{path}/view={v[0]}"), views.items()))
    drop_location(spark, selection)


def read_filtered_dashboard(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("view", "item", "measure", "value", "text")


def filtered_dashboard_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every view of the folder's orders under the dashboard's default selection."""
    path = f"{new_location(spark, 'dashboard')}/views"
    write_filtered_dashboard(inputs.orders(spark, folder), inputs.targets(spark, folder), path)
    return read_filtered_dashboard(spark, path)
