"""Sales for every mix of year, month, product and area, totals included."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.functions.expressions import TOTAL, sum0

DIMENSIONS = ["year", "month", "order_type", "area"]
MEASURES = ["quantity", "gmv", "revenue", "profit"]
TOTAL_CUT = "total"
# Rows of customer_sales that a task copies into the cuts.
TASK_ROWS = 50_000


def cut_name(dimensions: list[str]) -> str:
    """The name of the cut by these dimensions, in the cube's own order: ``year-area``, or ``total``."""
    return "-".join(d for d in DIMENSIONS if d in dimensions) or TOTAL_CUT


def customer_sales(o: DataFrame) -> DataFrame:
    """Sales per customer and combination of all dimensions, from which ``sales_cube`` counts."""
    return o.groupBy(*DIMENSIONS, "customer").agg(
        F.count(F.lit(1)).alias("orders"), *[sum0(m).alias(m) for m in MEASURES]
    )


def sales_cube(sales: DataFrame) -> DataFrame:
    """One row per subset of the dimensions and combination of its values, with its ``cut``.

    ``sales`` is a stored table as from ``customer_sales``; its rows are counted
    first.  A dimension outside the subset is null, which means all its values.
    Rows without a product or area are left out of the cuts by that dimension
    and count in all others.  ``customers`` counts distinct customers, so it
    does not add up across rows.

    Customers are dealt to tasks that grow in number, not in size.  Each task
    copies its rows into the 16 subsets and counts its customers there, so only
    one row per combination and task is shuffled after that.
    """
    cuts = [list(c) for n in range(len(DIMENSIONS) + 1) for c in combinations(DIMENSIONS, n)]
    types = {d: sales.schema[d].dataType for d in DIMENSIONS}
    copies = []
    for i, cut in enumerate(cuts):
        values = [(F.col(d) if d in cut else F.lit(None).cast(types[d])).alias(d) for d in DIMENSIONS]
        named = [F.col(d).isNotNull() for d in ("order_type", "area") if d in cut]
        copy = F.struct(F.lit(i).alias("cut"), *values)
        copies.append(F.when(reduce(and_, named), copy) if named else copy)
    tasks = -(-sales.count() // TASK_ROWS) or 1
    dealt = sales.repartition(tasks, "customer")
    copied = dealt.select("customer", "orders", *MEASURES, F.inline(F.array_compact(F.array(*copies))))
    cube = copied.groupBy("cut", *DIMENSIONS).agg(
        F.sum("orders").alias("orders"),
        *[F.sum(m).cast(TOTAL).alias(m) for m in MEASURES],
        F.count_distinct("customer").alias("customers"),
    )
    names = F.array(*[F.lit(cut_name(cut)) for cut in cuts])
    return cube.select(*DIMENSIONS, "orders", *MEASURES, "customers", F.get(names, F.col("cut")).alias("cut"))
