"""The global filter of the dashboard views (the choices it offers and the rows it keeps) and period slices."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotlens.functions.periods import DEFAULT_AS_OF, periods, to_date

DEFAULT_MONTHS = [11, 12]
DEFAULT_ORDER_TYPES = ["Petrol (Pms)", "Gas (Lpg)"]


def filter_options(o: DataFrame) -> DataFrame:
    """Month and product choices, taken from the unfiltered orders.

    Months are pooled over years (value is the full month name, sort_order the
    month number); products are the distinct non-null product texts ranked in
    code-point order.  Both lists are distinct values of low-cardinality
    columns, so the rank window runs over a few rows.
    """
    months = (
        o.select("month", "month_name")
        .distinct()
        .select(
            F.lit("month").alias("dimension"),
            F.col("month_name").alias("value"),
            F.col("month").cast("int").alias("sort_order"),
        )
    )
    products = o.where(F.col("order_type").isNotNull()).select("order_type").distinct()
    ranked = products.select(
        F.lit("order_type").alias("dimension"),
        F.col("order_type").alias("value"),
        F.row_number().over(Window.orderBy("order_type")).cast("int").alias("sort_order"),
    )
    return months.unionByName(ranked).orderBy("dimension", "sort_order")


def filter_orders(
    o: DataFrame,
    months: Sequence[int] | None = DEFAULT_MONTHS,
    order_types: Sequence[str] | None = DEFAULT_ORDER_TYPES,
) -> DataFrame:
    """Rows whose month and product are both selected.

    ``None`` means everything is ticked: all months and every non-null
    product, so null products drop.  An empty list on either side turns off
    both filters, so an emptied selection shows every row.
    """
    if months is not None and len(months) == 0 or order_types is not None and len(order_types) == 0:
        return o
    cond = F.col("order_type").isNotNull()
    if months is not None:
        cond = cond & F.col("month").isin(list(months))
    if order_types is not None:
        cond = cond & F.col("order_type").isin(list(order_types))
    return o.where(cond)


def filtered_order_count(
    o: DataFrame,
    months: Sequence[int] | None = DEFAULT_MONTHS,
    order_types: Sequence[str] | None = DEFAULT_ORDER_TYPES,
) -> DataFrame:
    """Rows left after the filter, repeated rows and null order IDs included."""
    return filter_orders(o, months, order_types).agg(F.count(F.lit(1)).alias("orders"))


def period_orders(
    o: DataFrame, period: str, as_of: dt.date | str = DEFAULT_AS_OF, close_at_as_of: bool = False
) -> DataFrame:
    """Orders of one named period relative to ``as_of``.

    Periods: ``yesterday``, ``wtd``, ``mtd``, ``ytd``, ``last_week_to_date``,
    ``last_month_to_date``, ``last_month`` and ``last_30_days``.  The to-date
    periods are open-ended for orders (future-dated rows count); with
    ``close_at_as_of`` they stop at ``as_of``, as targets do.  The ``year``
    bound lets a table partitioned by year skip folders.
    """
    span = periods(as_of)[period]
    if close_at_as_of and span.last is None:
        span = span.closed(to_date(as_of))
    cond = (F.col("year") >= span.first.year) & span.contains("order_date")
    if span.last is not None:
        cond = cond & (F.col("year") <= span.last.year)
    return o.where(cond)
