"""Who is likely to order again, learnt from what customers like them did before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotlens.functions.expressions import count_if
from depotlens.functions.periods import to_date

# The last date of the working sheet that leaves a whole horizon to look back on.
FORECAST_AS_OF = dt.date(2025, 10, 31)
HORIZON_DAYS = 60
PAST_SPANS = 6
# A group's own record counts as much as the overall one when it has this many cases.
PRIOR_CASES = 5


def customer_return_forecast(
    o: DataFrame,
    as_of: dt.date | str = FORECAST_AS_OF,
    horizon: int = HORIZON_DAYS,
    spans: int = PAST_SPANS,
) -> DataFrame:
    """Every customer's chance of another order within ``horizon`` days after ``as_of``.

    Customers are grouped by the 30-day steps since their last order and by
    how often they order (powers of two).  The chance is the share of such
    customers who did return in the ``spans`` spans of ``horizon`` days before
    ``as_of``, drawn towards the overall share where cases are few; 0.5 where
    there is no past at all.  Later rows are never read.

    One aggregation gives each customer's order days at the start of every
    span; all after it works on one row per customer and span.
    """
    d = to_date(as_of)
    starts = [F.lit(d - dt.timedelta(days=horizon * k)) for k in range(spans + 1)]
    days = o.where(F.col("customer").isNotNull() & (F.col("order_date") <= starts[0]))
    days = days.select("customer", "order_date").distinct()
    each = days.groupBy("customer").agg(
        F.min("order_date").alias("first"),
        *[F.max(F.when(F.col("order_date") <= s, F.col("order_date"))).alias(f"last_{k}") for k, s in enumerate(starts)],
        *[count_if(F.col("order_date") <= s).alias(f"days_{k}") for k, s in enumerate(starts)],
    )
    # Spans adjoin, so a customer returned in one if more order days are known at its end.
    cases = F.array(*[
        F.struct(
            F.lit(k).alias("span"),
            F.datediff(s, F.col(f"last_{k}")).alias("days_since"),
            F.datediff(s, F.col("first")).alias("age"),
            F.col(f"days_{k}").alias("days"),
            (F.col(f"days_{k - 1}") > F.col(f"days_{k}") if k else F.lit(None).cast("boolean")).alias("returned"),
        )
        for k, s in enumerate(starts)
    ])
    often = F.floor(F.log2(1 + 1800 * F.col("days") / (F.col("age") + 30)))
    cases = each.select("customer", F.inline(cases)).where("days > 0").select(
        "customer", "span", "days_since", "returned",
        F.least(F.floor(F.col("days_since") / 30), F.lit(12)).alias("since_step"), often.alias("often"),
    )
    # A few hundred groups at most, whatever the number of customers.
    groups = cases.groupBy("since_step", "often").agg(
        F.count("returned").alias("cases"), count_if(F.col("returned")).alias("returns")
    )
    everyone = Window.partitionBy()
    overall = F.coalesce(F.try_divide(F.sum("returns").over(everyone), F.sum("cases").over(everyone)), F.lit(0.5))
    chance = (F.col("returns") + PRIOR_CASES * overall) / (F.col("cases") + PRIOR_CASES)
    groups = groups.select("since_step", "often", chance.alias("return_probability"))
    now = cases.where("span = 0").join(groups, ["since_step", "often"])
    return now.select("customer", "days_since", "return_probability")
